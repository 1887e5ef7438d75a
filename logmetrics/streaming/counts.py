"""Running and expiring call counts per endpoint, a value for each record of a stream.

The state is one row per endpoint: its count and when its last record arrived.  Each
micro-batch is counted by the block-wise scans of the batch jobs and starts from that
state, so a busy endpoint's records are spread over tasks.  Counts do not depend
on how the stream is cut into batches, as long as batches come in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmetrics.operators.logs import RPC_KEY_DEFAULTS, log_records, with_defaults
from logmetrics.operators.scan import expiring_count, running_count
from logmetrics.sources.topics import ARRIVAL_ORDER, RECORD_KEY
from logmetrics.streaming.monitor import _write_batch_partition, run_batches
from logmetrics.streaming.state import StateTable

_KEYS = list(RPC_KEY_DEFAULTS)


def continued_counts(records: DataFrame, before: DataFrame, ttl_seconds: float | None = None) -> DataFrame:
    """Add ``running_count`` to ``records``, going on from ``before(w, c, m, calls, last_arrival)``.

    With ``ttl_seconds`` a count restarts at 1 when an endpoint was silent that long."""
    counted = running_count(records, _KEYS, ARRIVAL_ORDER, out="_in_batch")
    carry = F.coalesce("calls", F.lit(0))
    if ttl_seconds is None:
        counted, own = counted.withColumn("_own", F.col("_in_batch")), before.select(*_KEYS, "calls")
    else:
        counted = expiring_count(counted, _KEYS, ARRIVAL_ORDER, "arrival_ts", ttl_seconds, out="_own")
        firsts = records.groupBy(*_KEYS).agg(F.min("arrival_ts").alias("first"))
        silent = F.unix_micros("first") - F.unix_micros("last_arrival")
        own = before.join(firsts, _KEYS).filter(silent < int(round(ttl_seconds * 1_000_000))).select(*_KEYS, "calls")
        # a count that has restarted in this batch owes nothing to earlier ones
        carry = F.when(F.col("_own") == F.col("_in_batch"), carry).otherwise(0)
    total = (F.col("_own") + carry).cast("long")
    return counted.join(own, _KEYS, "left").withColumn("running_count", total).drop("_own", "_in_batch", "calls")


def run_endpoint_counts(
    lines: DataFrame, out_root: str, checkpoint: str, ttl_seconds: float | None = None, available_now: bool = True
) -> StreamingQuery:
    """Write ``running_count`` of every RPC record to ``out_root``/counts.

    With ``ttl_seconds`` counts expire, and endpoints silent for that long leave the state."""
    state = StateTable(lines.sparkSession, f"{out_root}/state", "w string, c string, m string, calls long, last_arrival timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = with_defaults(log_records(batch, _KEYS, timed=False, extra=("arrival_ts",)), RPC_KEY_DEFAULTS)
        before = state.before(batch_id)
        counted = continued_counts(records, before, ttl_seconds).persist()
        try:
            _write_batch_partition(counted.select(*RECORD_KEY, *_KEYS, "running_count"), f"{out_root}/counts", batch_id)
            last = F.max(F.struct(*ARRIVAL_ORDER, "running_count")).alias("last")
            here = counted.groupBy(*_KEYS).agg(last).select(*_KEYS, F.col("last.running_count").alias("calls"), F.col("last.arrival_ts").alias("last_arrival"))
            after = here.unionByName(before.join(here, _KEYS, "left_anti"))
            if ttl_seconds is not None:
                newest = after.agg(F.max("last_arrival")).first()[0]
                after = after.filter(F.unix_micros("last_arrival") + int(round(ttl_seconds * 1_000_000)) > F.unix_micros(F.lit(newest)))
            state.after(after, batch_id)
        finally:
            counted.unpersist()

    return run_batches(lines, handle, f"{out_root}/offsets", checkpoint, available_now)


def read_endpoint_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts written so far, in the columns of the batch jobs."""
    return spark.read.parquet(f"{out_root}/counts").drop("batch_id")
