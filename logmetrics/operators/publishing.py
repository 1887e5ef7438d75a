"""Messages for output topics: which partition each goes to and its offset there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmetrics.operators.scan import running_count
from logmetrics.sources.topics import ARRIVAL_ORDER, RECORD_KEY

_OUT = ["out_topic", "out_part"]


def same_partition(partitions: int) -> Column:
    """Keep a source partition together; its number need not exist in the output topic."""
    return F.pmod("part_no", F.lit(partitions)).cast("int")


def by_key(key: str, partitions: int) -> Column:
    """Keep messages with an equal ``key`` together."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def number_messages(messages: DataFrame, out_part: Column, published: DataFrame | None = None) -> DataFrame:
    """Add ``out_part`` and ``out_offset`` to ``messages(source, topic, part_no, msg_offset, arrival_ts, out_topic, value)``.

    Offsets run 0, 1, 2 and so on in arrival order within each output partition, and go on
    from ``published(out_topic, out_part, next_offset)``.  They are counted block by block, so a
    busy topic is not one task's work."""
    placed = running_count(messages.withColumn("out_part", out_part), _OUT, ARRIVAL_ORDER, out="_n")
    first = F.lit(0)
    if published is not None:
        placed, first = placed.join(published, _OUT, "left"), F.coalesce("next_offset", F.lit(0))
    offset = (F.col("_n") - 1 + first).cast("long").alias("out_offset")
    return placed.select("source", *RECORD_KEY, *_OUT, offset, "value")
