"""Process each record of a stream once, in whatever order its partition arrives.

The ranges of offsets handled so far tell a replayed record from a new one.  A
record that fills a gap, such as one read again after a loss, is new, and no
record is dropped because its partition lags behind the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmetrics.sources.topics import distinct_records
from logmetrics.streaming.state import StateTable

_PARTITION = ["topic", "part_no"]


class OffsetLedger:
    """The ranges of handled offsets per topic partition after each micro-batch.

    Neighbouring offsets share a range, so the ledger has a row per gap, not per
    record.  One task looks at one topic partition's share of a batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.ranges = StateTable(spark, path, "topic string, part_no int, first long, last long")

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records that no earlier batch had, copies collapsed."""
        records = distinct_records(batch)
        if batch_id <= 0:
            return records
        done = self.ranges.before(batch_id).select(*_PARTITION, F.col("first").alias("_at"), F.col("last").alias("_last"))
        both = records.withColumn("_at", F.col("msg_offset")).unionByName(done, allowMissingColumns=True)
        # the last range that begins at or before a record reaches it, or none does
        reached = F.max("_last").over(Window.partitionBy(*_PARTITION).orderBy("_at"))
        new = both.withColumn("_reached", reached).filter("msg_offset is not null and (_reached is null or _reached < msg_offset)")
        return new.select(*batch.columns)

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        """Note the batch's offsets once its outputs are written."""
        here = batch.select(*_PARTITION, F.col("msg_offset").alias("first"), F.col("msg_offset").alias("last"))
        every = here.unionByName(self.ranges.before(batch_id))
        in_order = Window.partitionBy(*_PARTITION).orderBy("first")
        reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        gap = F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1))
        runs = every.withColumn("_gap", gap).withColumn("_run", F.sum("_gap").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        merged = runs.groupBy(*_PARTITION, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        self.ranges.after(merged.drop("_run"), batch_id)
