"""Publish the minute counts of the RPC log as a changelog, while the log is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmetrics.operators.changelog import WINDOW_KEYS, arrivals_per_minute, count_changes
from logmetrics.operators.logs import rpc_measures
from logmetrics.streaming.monitor import _write_batch_partition, run_batches
from logmetrics.streaming.state import StateTable

_KEYS = "w string, c string, m string, window_start timestamp"


def _states(spark: SparkSession, out_root: str) -> tuple[StateTable, StateTable]:
    """Counts already out, and those of the arrival minute that has not ended."""
    published = StateTable(spark, f"{out_root}/published", f"{_KEYS}, calls long")
    return published, StateTable(spark, f"{out_root}/held", f"{_KEYS}, published_at timestamp, n long")


def run_metric_changelog(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the changes of each finished arrival minute to ``out_root``/changes.

    Batches may end within a minute: its counts wait for the next batch.  A record that
    comes after its arrival minute was published counts in the minute still open.  Rows are
    sorted by ``published_at``, a retraction before its addition."""
    published, held = _states(lines.sparkSession, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        waiting = held.before(batch_id)
        open_minute = waiting.agg(F.max("published_at")).first()[0]
        here = arrivals_per_minute(rpc_measures(batch)).withColumn("published_at", F.greatest("published_at", F.lit(open_minute).cast("timestamp")))
        counts = here.unionByName(waiting).groupBy(*WINDOW_KEYS, "published_at").agg(F.sum("n").alias("n")).persist()
        try:
            newest = F.lit(counts.agg(F.max("published_at")).first()[0]).cast("timestamp")
            done, before = counts.filter(F.col("published_at") < newest), published.before(batch_id)
            changes = count_changes(done, published=before).sort("published_at", *WINDOW_KEYS, "is_add")
            _write_batch_partition(changes, f"{out_root}/changes", batch_id)
            added = done.select(*WINDOW_KEYS, F.col("n").alias("calls")).unionByName(before)
            published.after(added.groupBy(*WINDOW_KEYS).agg(F.sum("calls").alias("calls")), batch_id)
            held.after(counts.filter(F.col("published_at") == newest), batch_id)
        finally:
            counts.unpersist()

    return run_batches(lines, handle, f"{out_root}/offsets", checkpoint, available_now)


def read_metric_changelog(spark: SparkSession, out_root: str, with_open_minute: bool = False) -> DataFrame:
    """The changes so far; ``with_open_minute`` adds those of the last minute, once no more input will come."""
    changes = spark.read.parquet(f"{out_root}/changes").drop("batch_id")
    if not with_open_minute:
        return changes
    published, held = _states(spark, out_root)
    return changes.unionByName(count_changes(held.latest(), published=published.latest()))
