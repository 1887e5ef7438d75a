"""What a landed topic holds: records, copies, repeated lines and missing offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.functions.values import has_text
from logmetrics.sources.topics import RECORD_KEY


def delivery_audit(rows: DataFrame) -> DataFrame:
    """Per (source, topic, part_no) of ``rows``, which are topic rows with a ``source``.

    ``repeated`` counts records whose non-blank line an earlier record of the source
    has.  Each row also names the offset behind its own; the smallest of those that
    no record has is the first missing one, unless it lies behind the last.  All
    steps sum up before they shuffle, so neither a large partition nor a frequent
    line goes to one task."""
    line = F.when(has_text(F.col("line")), F.sha2("line", 256)).alias("line")
    own = F.struct(F.col("msg_offset").alias("at"), F.lit(1).alias("n"), F.col("arrival_ts").alias("arrival"), line)
    behind = F.struct((F.col("msg_offset") + 1).alias("at"), F.lit(0).alias("n"), F.lit(None).cast("timestamp").alias("arrival"), F.lit(None).cast("string").alias("line"))
    part = ["source", "topic", "part_no"]
    offsets = (
        rows.select(*part, F.inline(F.array(own, behind)))
        .groupBy(*part, "at")
        .agg(F.sum("n").alias("n"), F.max("arrival").alias("arrival"), F.max("line").alias("line"))
    )
    there = F.col("n") > 0
    lines = offsets.groupBy(*part, "line").agg(
        F.count_if(there).alias("records"), F.sum("n").alias("rows"), F.max("arrival").alias("last_arrival"),
        F.min(F.when(there, F.col("at"))).alias("first_offset"), F.max(F.when(there, F.col("at"))).alias("last_offset"),
        F.min(F.when(~there, F.col("at"))).alias("gap"), F.min(F.when(there, F.struct("arrival", "topic", "part_no", "at"))).alias("first"),
    )
    # a line has at most one row per topic partition here
    earliest = F.col("first") == F.min("first").over(Window.partitionBy("source", "line"))
    repeated = F.when(F.col("line").isNotNull(), F.col("records") - earliest.cast("int")).otherwise(0)
    span = F.max("last_offset") - F.min("first_offset") + 1
    return (
        lines.withColumn("repeated", repeated)
        .groupBy(*part)
        .agg(
            F.sum("records").alias("records"), (F.sum("rows") - F.sum("records")).alias("copies"), F.sum("repeated").alias("repeated"),
            F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), (span - F.sum("records")).alias("missing"),
            F.when(F.min("gap") <= F.max("last_offset"), F.min("gap")).alias("first_missing"), F.max("last_arrival").alias("last_arrival"),
        )
    )
