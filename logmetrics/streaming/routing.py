"""Streaming forms of the event router and of the method-traffic count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmetrics.operators import envelopes as E
from logmetrics.operators.json_records import decode_json
from logmetrics.streaming.monitor import ExactWatermarkMonitor, _write_batch_partition, run_batches


def run_event_router(lines: DataFrame, out_root: str, checkpoint: str, now=None, available_now: bool = True) -> StreamingQuery:
    """Route envelopes per micro-batch: routed values (``routed/``), login rows
    taken before validation (``logins/``) and rejects with a reason
    (``rejects/``), each in the batch's own partition, from one decode."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        clock = F.lit(now).cast("timestamp") if now is not None else F.date_trunc("second", F.current_timestamp())
        decoded = E.decode_envelopes(batch).persist()
        try:
            _write_batch_partition(E.routed(decoded, clock), f"{out_root}/routed", batch_id)
            _write_batch_partition(E.login_rows(decoded, clock), f"{out_root}/logins", batch_id)
            _write_batch_partition(E.rejects(decoded), f"{out_root}/rejects", batch_id)
        finally:
            decoded.unpersist()

    return run_batches(lines, handle, f"{out_root}/offsets", checkpoint, available_now)


TRAFFIC_SQL = "SELECT m, window_start, calls AS number FROM {windows}"


def _traffic_monitor(spark: SparkSession, out_path: str, delay_seconds: float = 10.0) -> ExactWatermarkMonitor:
    return ExactWatermarkMonitor(spark, out_path, _decoded_calls, ["m"], delay_seconds, "60 seconds")


def _decoded_calls(batch: DataFrame) -> DataFrame:
    """JSON method records with a valid time, as calls without latency or outcome."""
    from logmetrics.functions.times import log_time
    from logmetrics.plans.method import _JSON_SCHEMA

    decoded = decode_json(batch, _JSON_SCHEMA).withColumn("event_time", log_time(F.col("ts")))
    none = {"latency": F.lit(0.0), "failed": F.lit(False), "slow": F.lit(False)}
    return decoded.filter(F.col("reason").isNull() & F.col("event_time").isNotNull()).withColumns(none)


def run_method_traffic(
    lines: DataFrame, out_path: str, checkpoint: str, delay_seconds: float = 10.0, available_now: bool = True
) -> StreamingQuery:
    """Count calls per method and 60-second window of the JSON method topic.

    A record is late by the same per-record rule as in the batch job, so the
    counts do not depend on how the stream is cut into batches."""
    monitor = _traffic_monitor(lines.sparkSession, out_path, delay_seconds)
    return run_batches(lines, lambda batch, n: monitor.process(batch, n), f"{out_path}/offsets", checkpoint, available_now)


def read_method_traffic(spark: SparkSession, out_path: str) -> DataFrame:
    """The counts so far: ``m, window_start, number``."""
    return spark.sql(TRAFFIC_SQL, windows=_traffic_monitor(spark, out_path).metrics())
