"""Publish a stream's messages to the partitions of their output topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmetrics.operators.publishing import number_messages
from logmetrics.streaming.monitor import run_batches
from logmetrics.streaming.state import StateTable


def run_publisher(
    lines: DataFrame, messages_of: Callable[[DataFrame], DataFrame], out_part: Column, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Land messages under ``out_root``/messages by output topic and partition, each once.

    ``messages_of`` turns topic rows into messages.  The next free offset of every output
    partition is kept, so numbers go on after a restart.  A replayed batch rewrites its own
    files with the same numbers.  No other stream may write to the same output topics."""
    state = StateTable(lines.sparkSession, f"{out_root}/next", "out_topic string, out_part int, next_offset long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = state.before(batch_id)
        numbered = number_messages(messages_of(batch), out_part, before).persist()
        try:
            rows = numbered.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("out_topic", "out_part", "batch_id").parquet(f"{out_root}/messages")
            after = numbered.select("out_topic", "out_part", (F.col("out_offset") + 1).alias("next_offset")).unionByName(before)
            state.after(after.groupBy("out_topic", "out_part").agg(F.max("next_offset").alias("next_offset")), batch_id)
        finally:
            numbered.unpersist()

    return run_batches(lines, handle, f"{out_root}/offsets", checkpoint, available_now)


def read_published(spark: SparkSession, out_root: str) -> DataFrame:
    """All messages landed so far."""
    schema = "source string, topic string, part_no int, msg_offset long, out_offset long, value string, out_topic string, out_part int, batch_id long"
    rows = spark.read.schema(schema).parquet(f"{out_root}/messages")
    return rows.select("source", "topic", "part_no", "msg_offset", "out_topic", "out_part", "out_offset", "value")
