"""Streaming monitors on Structured Streaming.

:class:`ExactWatermarkMonitor` keeps per-window metrics from a stream of log
records with the lateness rule "a record is late when the largest event time
among earlier records, minus the delay, is at or after its window end".  Spark's
own watermark advances only between micro-batches, so what it drops depends on
batch sizes; here each batch judges its records against the largest event time
of all earlier batches plus the earlier records of its own batch, so the final
metrics are the same for any batching and after restarts.

Every output of a batch is written into that batch's own ``batch_id``
partition with dynamic overwrite, so a batch replayed after a failure rewrites
exactly what it wrote before.  Batches must arrive in arrival order, as files
read in order or topic partitions do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmetrics.operators import alerts as A
from logmetrics.sinks.counters import CounterTable
from logmetrics.sinks.outbox import append_outbox
from logmetrics.sources.topics import RECORD_KEY, TOPIC_SCHEMA
from logmetrics.streaming.offsets import OffsetLedger


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def run_batches(
    lines: DataFrame, handle: Callable[[DataFrame, int], None], ledger_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Give ``handle`` each micro-batch of topic rows without the records that
    earlier batches had."""
    ledger = OffsetLedger(lines.sparkSession, ledger_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = ledger.fresh(batch, batch_id).persist()
        try:
            handle(fresh, batch_id)
            ledger.advance(fresh, batch_id)
        finally:
            fresh.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class ExactWatermarkMonitor:
    """Window metrics of ``measures_of(batch)`` keyed by ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        measures_of: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        delay_seconds: float = 5.0,
        size: str = "1 minute",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.measures_of = measures_of
        self.keys = list(keys)
        self.delay = delay_seconds
        self.size = size

    @property
    def partials_path(self) -> str:
        return f"{self.root}/partials"

    @property
    def maxima_path(self) -> str:
        return f"{self.root}/batch_max"

    def _newest(self, batch_id: int):
        """The largest event time up to and including a batch; each batch leaves one row."""
        return self.spark.read.parquet(f"{self.maxima_path}/{batch_id}").first()[0] if batch_id >= 0 else None

    def process(self, batch: DataFrame, batch_id: int) -> tuple[object, object]:
        """Fold one micro-batch in; returns the watermarks before and after it."""
        from logmetrics.plans.rpc import with_lateness

        measures = self.measures_of(batch)
        carried = self._newest(batch_id - 1)
        marked = with_lateness(measures, self.delay, self.size, carried=carried)
        partial = (
            marked.filter(~F.col("late"))
            .groupBy("window_start", "window_end", *self.keys)
            .agg(
                F.count(F.lit(1)).alias("calls"),
                F.sum("latency").alias("lat_sum"),
                F.count_if("failed").alias("failures"),
                F.count_if("slow").alias("slow"),
            )
        )
        _write_batch_partition(partial, self.partials_path, batch_id)
        top = F.greatest(F.max("event_time"), F.lit(carried).cast("timestamp")).alias("max_event_time")
        measures.agg(top).write.mode("overwrite").parquet(f"{self.maxima_path}/{batch_id}")
        return carried, self._newest(batch_id)

    def metrics(self) -> DataFrame:
        """Current metrics per window and key."""
        p = self.spark.read.parquet(self.partials_path)
        return p.groupBy("window_start", "window_end", *self.keys).agg(
            F.sum("calls").cast("bigint").alias("calls"),
            (F.sum("lat_sum") / F.sum("calls")).alias("avg_latency"),
            F.sum("failures").cast("bigint").alias("failures"),
            F.sum("slow").cast("bigint").alias("slow"),
        )

    def closed_between(self, before, after) -> DataFrame:
        """Metrics of the windows that the watermark closed in one batch: they
        can no longer change, so alerts on them are final."""
        delay = F.expr(f"INTERVAL {int(self.delay * 1_000_000)} MICROSECONDS")
        m = self.metrics()
        if after is None:
            return m.limit(0)
        cond = F.col("window_end") <= F.lit(after).cast("timestamp") - delay
        if before is not None:
            cond = cond & (F.col("window_end") > F.lit(before).cast("timestamp") - delay)
        return m.filter(cond)


def _run_monitor(
    monitor: ExactWatermarkMonitor, lines: DataFrame, checkpoint: str, available_now: bool, out_root: str,
    increments_of: Callable[[DataFrame], DataFrame], alerts_of: Callable[[DataFrame, DataFrame], DataFrame],
) -> StreamingQuery:
    """Keep window metrics, daily counters and the alert outbox from one stream;
    ``alerts_of`` gets a batch and the metrics of the windows that it closed."""
    counters = CounterTable(lines.sparkSession, f"{out_root}/counters")

    def handle(batch: DataFrame, batch_id: int) -> None:
        closed = monitor.closed_between(*monitor.process(batch, batch_id))
        counters.add(increments_of(batch), batch_id)
        append_outbox(alerts_of(batch, closed), f"{out_root}/outbox")

    return run_batches(lines, handle, f"{out_root}/offsets", checkpoint, available_now)


def run_rpc_monitor(
    lines: DataFrame,
    out_root: str,
    checkpoint: str,
    *,
    service: str = "svc",
    recipients: str = "",
    limits: tuple[int, int, int] = A.RPC_LIMITS,
    delay_seconds: float = 5.0,
    available_now: bool = True,
) -> StreamingQuery:
    """The RPC monitor as one streaming query over topic rows.

    Outputs under ``out_root``: minute metrics (``metrics/``), daily counters
    (``counters/``) and the alert outbox (``outbox/``) with error alerts and
    threshold alerts of closed windows."""
    from logmetrics.operators.logs import rpc_measures
    from logmetrics.plans.rpc import WCM, counter_increments_of, error_alerts_of

    monitor = ExactWatermarkMonitor(lines.sparkSession, f"{out_root}/metrics", rpc_measures, WCM, delay_seconds)
    alerts = lambda batch, closed: A.rpc_outbox(error_alerts_of(batch), A.threshold_alerts(closed, WCM, limits), recipients)
    return _run_monitor(monitor, lines, checkpoint, available_now, out_root, lambda batch: counter_increments_of(batch, service), alerts)


def finish_rpc_monitor(spark: SparkSession, out_root: str, recipients: str = "", limits: tuple[int, int, int] = A.RPC_LIMITS) -> None:
    """Close the windows still open when no more input will come: add their threshold
    alerts to the outbox, which keeps those it has."""
    from logmetrics.plans.rpc import WCM, error_alerts_of

    thresholds = A.threshold_alerts(ExactWatermarkMonitor(spark, f"{out_root}/metrics", None, WCM).metrics(), WCM, limits)
    none = error_alerts_of(spark.createDataFrame([], TOPIC_SCHEMA))
    append_outbox(A.rpc_outbox(none, thresholds, recipients), f"{out_root}/outbox")


def read_rpc_monitor(spark: SparkSession, out_root: str) -> DataFrame:
    """The three tables of :func:`run_rpc_monitor` in one shape; ``output`` names the table.

    ``name`` is the counter or the alert's rule, ``at`` the window start or the time of
    the error, ``value`` the calls or the counter's value."""
    from logmetrics.plans.rpc import WCM

    metrics = ExactWatermarkMonitor(spark, f"{out_root}/metrics", None, WCM).metrics()
    counters = CounterTable(spark, f"{out_root}/counters").read().withColumnRenamed("counter", "name")
    outbox = spark.read.parquet(f"{out_root}/outbox").withColumnsRenamed({"rule": "name", "alert_time": "at", "calls": "value"})
    parts = {"metrics": metrics.withColumnsRenamed({"window_start": "at", "calls": "value"}), "counters": counters, "outbox": outbox}
    shape = ["name", "at", *WCM, *RECORD_KEY, "value", "avg_latency", "failures", "slow"]
    found = [df.select(F.lit(output).alias("output"), *(c for c in shape if c in df.columns)) for output, df in parts.items()]
    return found[2].unionByName(found[0], allowMissingColumns=True).unionByName(found[1], allowMissingColumns=True).select("output", *shape)


def run_method_monitor(
    lines: DataFrame,
    out_root: str,
    checkpoint: str,
    *,
    service: str = "api",
    recipients: str = "",
    limits: tuple[int, int, int] = A.METHOD_LIMITS,
    delay_seconds: float = 5.0,
    available_now: bool = True,
) -> StreamingQuery:
    """The method monitor over topic rows, with the outputs of :func:`run_rpc_monitor`;
    its outbox holds algorithm timeouts and threshold alerts of closed windows."""
    from logmetrics.operators.logs import method_measures
    from logmetrics.plans.method import method_counter_increments, timeout_alerts_of

    monitor = ExactWatermarkMonitor(lines.sparkSession, f"{out_root}/metrics", method_measures, ["method"], delay_seconds)
    alerts = lambda batch, closed: A.method_outbox(timeout_alerts_of(batch), A.threshold_alerts(closed, ["method"], limits), recipients)
    return _run_monitor(monitor, lines, checkpoint, available_now, out_root, lambda batch: method_counter_increments(batch, service), alerts)


def run_endpoint_totals(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Call count per endpoint, kept by adding each batch's calls; a batch writes
    its own partition of ``out_path``/calls."""
    from logmetrics.operators.logs import RPC_KEY_DEFAULTS, is_log_line, with_defaults
    from logmetrics.functions.kv import kv_field

    def handle(batch: DataFrame, batch_id: int) -> None:
        keys = [kv_field(F.col("line"), k).alias(k) for k in RPC_KEY_DEFAULTS]
        keyed = with_defaults(batch.filter(is_log_line(F.col("line"))).select(*keys), RPC_KEY_DEFAULTS)
        counts = keyed.groupBy(*RPC_KEY_DEFAULTS).agg(F.count(F.lit(1)).alias("calls"))
        _write_batch_partition(counts, f"{out_path}/calls", batch_id)

    return run_batches(lines, handle, f"{out_path}/offsets", checkpoint, available_now)


def read_endpoint_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Calls per endpoint over all batches so far."""
    return spark.read.parquet(f"{out_path}/calls").groupBy("w", "c", "m").agg(F.sum("calls").alias("calls"))
