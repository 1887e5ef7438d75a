"""Jobs over the RPC call log (``rpc_log``).

Every job takes a session and the folder holding the tables, and returns a
DataFrame; the streaming forms live in :mod:`logmetrics.streaming`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.functions.text import key_label
from logmetrics.functions.times import epoch_millis, epoch_seconds, format_in_zone, local_day, log_time, utc_day
from logmetrics.functions.values import int_or_zero, latency_bucket
from logmetrics.operators import alerts as A
from logmetrics.operators import metrics as M
from logmetrics.operators.logs import (
    FWCM_KEY_DEFAULTS,
    RPC_FIELDS,
    RPC_KEY_DEFAULTS,
    log_fields_table,
    log_records,
    log_rejects,
    rpc_measures,
    with_defaults,
)
from logmetrics.operators.scan import expiring_count, late_flag, prior_max, running_count
from logmetrics.session import prepare
from logmetrics.sources.topics import ARRIVAL_ORDER, RECORD_KEY, distinct_records, read_table
from logmetrics.sources.topics import replay_from_offsets as _replay

WCM = ["w", "c", "m"]
HOST_PREFIXES = ("api-a1", "api-a2", "api-b1", "api-b2", "api-b3", "edge7")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "rpc_log")


# -- parsing -----------------------------------------------------------------

def rpc_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields and event time of every RPC log line with a valid time."""
    return log_fields_table(_raw(spark, tables_dir), RPC_FIELDS)


def rpc_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of RPC records that are not log lines or lack a valid time."""
    return log_rejects(_raw(spark, tables_dir), RPC_FIELDS)


def rpc_call_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per timed record: endpoint key, latency, failed and slow."""
    return rpc_measures(_raw(spark, tables_dir), extra=()).select(
        *RECORD_KEY, "event_time", *WCM, "latency", "failed", "slow"
    )


# -- window metrics ------------------------------------------------------------

def rpc_minute_metrics(spark: SparkSession, tables_dir: str, size: str = "1 minute") -> DataFrame:
    """Calls, mean latency, failures and slow calls per endpoint and minute,
    late records included."""
    return M.window_metrics(rpc_measures(_raw(spark, tables_dir), extra=()), WCM, size)


def fwcm_minute_metrics(spark: SparkSession, tables_dir: str, size: str = "1 minute") -> DataFrame:
    """Minute metrics keyed by caller kind and endpoint."""
    keys = list(FWCM_KEY_DEFAULTS)
    return M.window_metrics(rpc_measures(_raw(spark, tables_dir), FWCM_KEY_DEFAULTS, extra=()), keys, size)


def endpoint_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call metrics per endpoint and UTC day."""
    return M.daily_metrics(rpc_measures(_raw(spark, tables_dir), extra=()), WCM).select(
        "day", *WCM, "calls", "avg_latency", "failures", "slow"
    )


def global_minute_totals(spark: SparkSession, tables_dir: str, size: str = "1 minute") -> DataFrame:
    """Service-wide totals per minute over all endpoints."""
    return M.window_metrics(rpc_measures(_raw(spark, tables_dir), extra=()), [], size)


def sliding_minute_metrics(spark: SparkSession, tables_dir: str, size_seconds: int = 60, slide_seconds: int = 30) -> DataFrame:
    """Endpoint metrics over one-minute windows advancing every 30 seconds."""
    return M.sliding_metrics(rpc_measures(_raw(spark, tables_dir), extra=()), WCM, size_seconds, slide_seconds)


def sliding_day_calls(spark: SparkSession, tables_dir: str, size_seconds: int = 86400, slide_seconds: int = 3600) -> DataFrame:
    """Calls and failures per worker over 24 hours, every hour."""
    return M.sliding_metrics(
        rpc_measures(_raw(spark, tables_dir), extra=()), ["w"], size_seconds, slide_seconds, with_latency=False
    )


def joined_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute metrics in the shape of the relational metrics table."""
    m = rpc_minute_metrics(spark, tables_dir)
    return m.select(
        F.col("window_start").alias("from_time"),
        F.col("window_end").alias("end_time"),
        *WCM,
        key_label(WCM, ",").alias("wcm"),
        F.col("calls").alias("call_count"),
        F.col("failures").alias("fail_count"),
        F.col("avg_latency").alias("avg_time"),
    )


def table_window_metrics(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Minute metrics with printable window labels in zone ``tz``."""
    m = rpc_minute_metrics(spark, tables_dir)
    return m.select(
        format_in_zone(F.col("window_start"), "yyyy-MM-dd HH:mm", tz).alias("from_time"),
        format_in_zone(F.col("window_end"), "yyyy-MM-dd HH:mm", tz).alias("end_time"),
        key_label(WCM, ",").alias("wcm"),
        F.col("calls").alias("total_count"),
        F.col("avg_latency").alias("avg_time"),
        F.col("failures").alias("fail_count"),
        F.col("slow").alias("over_time_count"),
    )


# -- daily counters ------------------------------------------------------------

def _timed_fields(spark: SparkSession, tables_dir: str, fields: Sequence[str]) -> DataFrame:
    return log_records(_raw(spark, tables_dir), fields, extra=())


def _counter_records(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    return with_defaults(log_records(raw, [*WCM, *fields], extra=()), RPC_KEY_DEFAULTS)


def counter_increments_of(raw: DataFrame, service: str = "svc", prefixes: Sequence[str] = HOST_PREFIXES) -> DataFrame:
    """Daily counter increments of a set of RPC records.

    Records are counted once by day, endpoint, outcome, latency bucket and host
    prefix; each of these few rows then adds to every counter it belongs to."""
    recs = _counter_records(raw, ["s", "r", "hostname"])
    day, end = F.date_format("day", "yyyy-MM-dd"), F.when(F.col("ok"), "success").otherwise("fail")
    counts = recs.groupBy(
        utc_day(F.col("event_time")).alias("day"), *WCM, _succeeded().alias("ok"), latency_bucket(_int_latency()).alias("bucket"),
        M.first_prefix(F.col("hostname"), prefixes).alias("prefix"),
    ).agg(F.count(F.lit(1)).alias("value"))
    names = F.array(
        F.concat(F.lit(f"{service}_"), end, F.lit("-"), day),
        F.concat_ws("-", "w", end, day),
        F.concat_ws("-", *WCM, end, day),
        F.concat_ws("-", *WCM, day, F.concat(F.lit("time"), F.col("bucket"))),
        F.when(F.col("prefix").isNotNull(), F.concat_ws("-", F.lit(service), "prefix", day)),
    )
    return counts.select(F.explode(F.array_compact(names)).alias("counter"), "value")


def _succeeded() -> F.Column:
    return F.coalesce(F.col("s") == F.lit("1"), F.lit(False))


def rpc_daily_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successes (``s`` exactly ``1``) and failures per UTC day: overall, per
    worker and per endpoint."""
    recs = _counter_records(_raw(spark, tables_dir), ["s"])
    return M.outcome_levels(recs, WCM, {"all": [], "w": ["w"], "wcm": WCM}, _succeeded())


def _int_latency() -> F.Column:
    return int_or_zero(F.col("r"))


def rpc_latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per UTC day, endpoint and latency bucket (integer ``r``)."""
    recs = _counter_records(_raw(spark, tables_dir), ["r"])
    return M.latency_histogram(recs, WCM, _int_latency()).select("day", *WCM, "bucket", "calls")


def daily_host_counts(spark: SparkSession, tables_dir: str, prefixes: Sequence[str] = HOST_PREFIXES) -> DataFrame:
    """Calls per UTC day for the first configured host prefix that matches."""
    return M.prefix_counts(log_records(_raw(spark, tables_dir), ["hostname"], extra=()), "hostname", prefixes)


def sum_counters(increments: DataFrame) -> DataFrame:
    return increments.groupBy("counter").agg(F.sum("value").cast("bigint").alias("value")).filter(F.col("value") > 0)


def rpc_daily_counters(spark: SparkSession, tables_dir: str, service: str = "svc") -> DataFrame:
    """The RPC service's named daily counters (late records counted)."""
    return sum_counters(counter_increments_of(_raw(spark, tables_dir), service))


def endpoint_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 95th, 99th percentile and largest latency per endpoint and UTC day:
    the slow tail that a mean hides.  Each is a latency that occurred."""
    return M.latency_percentiles(rpc_measures(_raw(spark, tables_dir), extra=()), WCM)


# -- alerts --------------------------------------------------------------------

def error_alerts_of(raw: DataFrame, err_no: str = "500") -> DataFrame:
    fields = log_records(raw, [*WCM, "logid", "s", "err_no", "msg", "hostname"], extra=(), containing=f"err_no={err_no}", where=A.is_error(err_no))
    return A.error_alerts(fields, err_no)


def rpc_error_alerts(spark: SparkSession, tables_dir: str, err_no: str = "500") -> DataFrame:
    """One alert per call that failed with the given error."""
    return error_alerts_of(_raw(spark, tables_dir), err_no)


def rpc_threshold_alerts(spark: SparkSession, tables_dir: str, limits: tuple[int, int, int] = A.RPC_LIMITS) -> DataFrame:
    """At most one alert per endpoint and minute; first rule met wins."""
    return A.threshold_alerts(rpc_minute_metrics(spark, tables_dir), WCM, limits)


def alert_outbox(
    spark: SparkSession, tables_dir: str, recipients: str = "ops@example.invalid", subject: str = "RPC log alert"
) -> DataFrame:
    """Rendered RPC alerts with stable ids, ready for the outbox table."""
    alerts = A.rpc_outbox(rpc_error_alerts(spark, tables_dir), rpc_threshold_alerts(spark, tables_dir), recipients, subject)
    return alerts.drop(*RECORD_KEY, *A.ALERT_METRICS)


# -- host latency --------------------------------------------------------------

def _host_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = with_defaults(_timed_fields(spark, tables_dir, [*WCM, "hostname", "r"]), RPC_KEY_DEFAULTS)
    return recs.select(
        "event_time",
        F.concat_ws("->", *WCM).alias("label"),
        F.coalesce(F.col("hostname"), F.lit("")).alias("host"),
        int_or_zero(F.col("r")).alias("latency"),
    )


def host_latency_local_day(spark: SparkSession, tables_dir: str, tz: str = "+08:00") -> DataFrame:
    """Mean latency and calls per endpoint label and host for each local day."""
    rows = _host_rows(spark, tables_dir)
    return rows.groupBy("label", "host", local_day(F.col("event_time"), tz).alias("local_day")).agg(
        F.avg("latency").alias("avg_latency"), F.count(F.lit(1)).alias("total_num")
    )


HOST_MONITOR_SQL = """
SELECT label, host, avg(latency) AS avg_latency, count(*) AS total_num,
       window.start AS start_time, window.end AS end_time
FROM {view}
GROUP BY label, host, window(event_time, '1 minute')
"""


def sql_host_monitor(spark: SparkSession, tables_dir: str, view: str = "rpc_host_calls") -> DataFrame:
    """Per endpoint label, host and minute: mean latency and calls, in SQL over
    the parsed records registered as a view."""
    _host_rows(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(HOST_MONITOR_SQL.format(view=view))


def hourly_host_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host monitor rows with the hour folder they are stored under."""
    return sql_host_monitor(spark, tables_dir).withColumn("hour_label", F.date_format("start_time", "yyyy-MM-dd--HH"))


# -- arrival-time and running counts ------------------------------------------

def _line_records(spark: SparkSession, tables_dir: str, fields: Sequence[str], extra: Sequence[str] = ("arrival_ts",)) -> DataFrame:
    """Log-line records, time not checked."""
    return log_records(_raw(spark, tables_dir), fields, timed=False, extra=extra)


def arrival_call_counts(spark: SparkSession, tables_dir: str, size: str = "30 seconds") -> DataFrame:
    """Calls and failures per endpoint in tumbling windows of arrival time."""
    recs = with_defaults(_line_records(spark, tables_dir, [*WCM, "s"]), RPC_KEY_DEFAULTS)
    failed = F.coalesce(F.col("s"), F.lit("0")) == F.lit("0")
    return (
        recs.groupBy(F.window("arrival_ts", size).alias("_win"), *WCM)
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(failed).alias("failures"))
        .select(F.col("_win.end").alias("window_end"), *WCM, "calls", "failures")
    )


def endpoint_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of the running call count per endpoint."""
    recs = with_defaults(_line_records(spark, tables_dir, WCM, extra=()), RPC_KEY_DEFAULTS)
    return recs.groupBy(*WCM).agg(F.count(F.lit(1)).alias("calls"))


def running_endpoint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record, the running count of its endpoint in arrival order."""
    recs = with_defaults(_line_records(spark, tables_dir, WCM), RPC_KEY_DEFAULTS)
    return running_count(recs, WCM, ARRIVAL_ORDER).select(*RECORD_KEY, *WCM, "running_count")


def expiring_endpoint_counts(spark: SparkSession, tables_dir: str, ttl_seconds: float = 180.0) -> DataFrame:
    """Running count per endpoint that restarts after ``ttl_seconds`` of arrival
    time without a record of that endpoint."""
    recs = with_defaults(_line_records(spark, tables_dir, WCM), RPC_KEY_DEFAULTS)
    return expiring_count(recs, WCM, ARRIVAL_ORDER, "arrival_ts", ttl_seconds).select(*RECORD_KEY, *WCM, "running_count")


def local_time_epochs(spark: SparkSession, tables_dir: str, offset: str = "+08:00") -> DataFrame:
    """``t`` read as local time at a fixed offset, as epoch ms and seconds."""
    recs = _line_records(spark, tables_dir, ["t"], extra=())
    ts = log_time(F.col("t"), offset)
    return recs.select(*RECORD_KEY, "t", epoch_millis(ts).alias("epoch_ms"), epoch_seconds(ts).alias("epoch_s"))


# -- watermark lateness ------------------------------------------------------

def with_lateness(
    measures: DataFrame, delay_seconds: float, size: str = "1 minute", time_col: str = "event_time", carried=None
) -> DataFrame:
    """Mark records that a streaming window with this watermark delay drops:
    the largest event time among records earlier in arrival order, minus the
    delay, is at or after the record's window end.  ``carried`` is the largest
    event time of earlier micro-batches, when the records are one batch."""
    df = measures.withColumn("_w", F.window(time_col, size))
    df = df.withColumns({"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}).drop("_w")
    df = prior_max(df, time_col, ARRIVAL_ORDER, out="prior_max")
    if carried is not None:
        df = df.withColumn("prior_max", F.greatest("prior_max", F.lit(carried).cast("timestamp")))
    return df.withColumn("late", late_flag(F.col("prior_max"), F.col("window_end"), delay_seconds))


def late_rows_audit(spark: SparkSession, tables_dir: str, delay_seconds: float = 5.0) -> DataFrame:
    """RPC records that a monitor with this watermark delay drops."""
    marked = with_lateness(rpc_measures(_raw(spark, tables_dir)), delay_seconds)
    watermark = F.timestamp_micros(F.unix_micros("prior_max") - F.lit(int(delay_seconds * 1_000_000)))
    return marked.filter("late").select(
        *RECORD_KEY, "arrival_ts", "event_time", "window_start", watermark.alias("watermark")
    )


def _counted_metrics(marked: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        marked.filter(~F.col("late"))
        .groupBy("window_start", "window_end", *keys)
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.avg("latency").alias("avg_latency"),
            F.count_if("failed").alias("failures"),
            F.count_if("slow").alias("slow"),
        )
    )


def rpc_monitor(spark: SparkSession, tables_dir: str, delay_seconds: float = 5.0) -> DataFrame:
    """Minute metrics per endpoint counting only records a 5-second watermark keeps."""
    marked = with_lateness(rpc_measures(_raw(spark, tables_dir)), delay_seconds)
    return _counted_metrics(marked, WCM)


# -- raw record forms ----------------------------------------------------------

def exactly_once_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record once with its insert time (blank lines included)."""
    recs = distinct_records(_raw(spark, tables_dir).select(*RECORD_KEY, "line"))
    return recs.select(*RECORD_KEY, F.col("line").alias("value"), F.current_timestamp().alias("insert_time"))


def replay_from_offsets(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] | None = None,
    starts: Mapping[tuple[str, int], int] | None = None,
    default: str = "earliest",
) -> DataFrame:
    """Records of the listed topics from per-partition start offsets."""
    return _replay(_raw(spark, tables_dir), topics, starts, default)
