"""Jobs over the method log (``method_log``) and its JSON topic (``method_json``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.functions.sql import register_functions
from logmetrics.functions.text import md5_short, md5_upper
from logmetrics.functions.times import log_time, utc_day
from logmetrics.functions.values import int_or_null, int_or_zero, latency_bucket
from logmetrics.operators import alerts as A
from logmetrics.operators import metrics as M
from logmetrics.operators.json_records import decode_json
from logmetrics.operators.logs import METHOD_FIELDS, log_fields_table, log_records, log_rejects, method_measures, with_defaults
from logmetrics.plans.rpc import _counted_metrics, _succeeded, sum_counters, with_lateness
from logmetrics.session import prepare
from logmetrics.sources.topics import RECORD_KEY, distinct_records, name_table, read_table

JSON_MEMBERS = ("m", "ip", "logId", "status", "ts")


def _raw(spark: SparkSession, tables_dir: str, name: str = "method_log") -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, name)


def _timed(spark: SparkSession, tables_dir: str, fields) -> DataFrame:
    return log_records(_raw(spark, tables_dir), fields, strip=True, extra=())


def _timeouts(raw: DataFrame, fields) -> DataFrame:
    """Timed lines that name algorithms, found before anything is shuffled."""
    return log_records(raw, fields, strip=True, extra=(), containing="algorithms=", where=F.col("algorithms").isNotNull())


def method_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of method log lines (after their prefix) with a valid time."""
    return log_fields_table(_raw(spark, tables_dir), METHOD_FIELDS, strip=True)


def method_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of method records without a marker or a valid time."""
    return log_rejects(_raw(spark, tables_dir), METHOD_FIELDS, strip=True)


def method_minute_metrics(spark: SparkSession, tables_dir: str, size: str = "1 minute") -> DataFrame:
    """Calls, mean latency, failures and slow calls per method and minute."""
    return M.window_metrics(method_measures(_raw(spark, tables_dir), extra=()), ["method"], size)


def method_monitor(spark: SparkSession, tables_dir: str, delay_seconds: float = 5.0) -> DataFrame:
    """Minute metrics per method counting only records a 5-second watermark keeps."""
    marked = with_lateness(method_measures(_raw(spark, tables_dir)), delay_seconds)
    return _counted_metrics(marked, ["method"])


def method_daily_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successes (``s`` exactly ``1``) and failures per UTC day, overall and per method."""
    recs = with_defaults(_timed(spark, tables_dir, ["method", "s"]), {"method": "m"})
    return M.outcome_levels(recs, ["method"], {"all": [], "method": ["method"]}, _succeeded())


def method_latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per UTC day, method and latency bucket."""
    recs = with_defaults(_timed(spark, tables_dir, ["method", "r"]), {"method": "m"})
    return M.latency_histogram(recs, ["method"], int_or_zero(F.col("r"))).select("day", "method", "bucket", "calls")


def method_counter_increments(raw: DataFrame, service: str = "api") -> DataFrame:
    """Daily counter increments of a set of method records, counted in one pass."""
    recs = with_defaults(log_records(raw, ["method", "s", "r"], strip=True, extra=()), {"method": "m"})
    day, end = F.date_format("day", "yyyy-MM-dd"), F.when(F.col("ok"), "success").otherwise("fail")
    counts = recs.groupBy(
        utc_day(F.col("event_time")).alias("day"), "method", _succeeded().alias("ok"), latency_bucket(int_or_zero(F.col("r"))).alias("bucket")
    ).agg(F.count(F.lit(1)).alias("value"))
    names = F.array(
        F.concat(F.lit(f"{service}_"), end, F.lit("-"), day),
        F.concat_ws("-", "method", end, day),
        F.concat_ws("-", "method", day, F.concat(F.lit("time"), F.col("bucket"))),
    )
    return counts.select(F.explode(names).alias("counter"), "value")


def method_daily_counters(spark: SparkSession, tables_dir: str, service: str = "api") -> DataFrame:
    """The method service's named daily counters."""
    return sum_counters(method_counter_increments(_raw(spark, tables_dir), service))


def timeout_alerts_of(raw: DataFrame) -> DataFrame:
    return A.timeout_alerts(_timeouts(raw, ["algorithms", "id", "err_msg"]))


def method_timeout_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per method line reporting an algorithm timeout."""
    return timeout_alerts_of(_raw(spark, tables_dir))


def timeout_audit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeout lines as ten-column audit rows for the monitoring table."""
    fields = _timeouts(_raw(spark, tables_dir), ["t", "algorithms", "id", "err_msg", "s", "r", "method"])
    return fields.select(
        *RECORD_KEY,
        F.col("t").alias("time"),
        F.col("algorithms").alias("function_mark"),
        int_or_null(F.coalesce(F.col("s"), F.lit("0")), trim=False).alias("is_success"),
        int_or_null(F.col("r"), trim=False).alias("response_time"),
        F.coalesce(F.col("id"), F.lit("")).alias("work_name"),
        F.coalesce(F.col("err_msg"), F.lit("")).alias("alarm_reason"),
        F.lit(0).alias("type"),
        F.lit("data-app-tob").alias("f"),
        F.lit("tob_tag").alias("c"),
        F.coalesce(F.col("method"), F.lit("m")).alias("m"),
    )


def method_threshold_alerts(spark: SparkSession, tables_dir: str, limits: tuple[int, int, int] = A.METHOD_LIMITS) -> DataFrame:
    """At most one alert per method and minute at the method limits."""
    return A.threshold_alerts(method_minute_metrics(spark, tables_dir), ["method"], limits)


def method_alert_outbox(spark: SparkSession, tables_dir: str, recipients: str = "oncall@example.com") -> DataFrame:
    """Rendered alerts of the method service with stable ids, ready for the outbox table."""
    return A.method_outbox(method_timeout_alerts(spark, tables_dir), method_threshold_alerts(spark, tables_dir), recipients)


def unified_alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error, timeout and threshold alerts of both monitors in one feed."""
    from logmetrics.plans import rpc

    return A.unified_feed(
        rpc.rpc_error_alerts(spark, tables_dir),
        rpc.rpc_threshold_alerts(spark, tables_dir),
        method_timeout_alerts(spark, tables_dir),
        method_threshold_alerts(spark, tables_dir),
    )


def method_log_to_json(spark: SparkSession, tables_dir: str, target_topic: str = "data-api-json") -> DataFrame:
    """Each method log line as a five-member JSON record for the target topic."""
    return json_messages(_raw(spark, tables_dir), target_topic)


def json_messages(raw: DataFrame, target_topic: str = "data-api-json", extra: Sequence[str] = ()) -> DataFrame:
    """The records of :func:`method_log_to_json` from topic rows, with ``extra`` columns."""
    recs = log_records(raw, ["t", "method", "status", "logId", "ip"], strip=True, timed=False, extra=extra)
    value = F.to_json(
        F.struct(
            F.coalesce(F.col("t"), F.lit("")).alias("ts"),
            F.coalesce(F.col("method"), F.lit("")).alias("m"),
            F.coalesce(F.col("status"), F.lit("")).alias("status"),
            F.coalesce(F.col("logId"), F.lit("")).alias("logId"),
            F.coalesce(F.col("ip"), F.lit("")).alias("ip"),
        )
    )
    return recs.select(*RECORD_KEY, *extra, value.alias("value"), F.lit(target_topic).alias("out_topic"))


def value_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 digests of each log id in upper-case and short lower-case form."""
    recs = _timed(spark, tables_dir, ["logId"]).filter(F.col("logId").isNotNull())
    return recs.select(*RECORD_KEY, "logId", md5_upper("logId").alias("digest_upper"), md5_short("logId").alias("digest_short"))


_JSON_SCHEMA = ", ".join(f"{m} string" for m in JSON_MEMBERS)


def _json_events(raw: DataFrame) -> DataFrame:
    dec = decode_json(distinct_records(raw), _JSON_SCHEMA)
    return dec.withColumn("event_time", log_time(F.col("ts"))).withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("event_time").isNull(), F.lit("bad_time")).otherwise(F.col("reason"))
    )


def method_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded JSON method records with a valid event time."""
    return json_calls(_raw(spark, tables_dir, "method_json"))


def json_calls(raw: DataFrame) -> DataFrame:
    """The records of :func:`method_json_records` from topic rows."""
    return _json_events(raw).filter(F.col("reason").isNull()).select(*RECORD_KEY, "arrival_ts", *JSON_MEMBERS, "event_time")


def method_json_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of undecodable or untimed JSON method records."""
    return _json_events(_raw(spark, tables_dir, "method_json")).filter(F.col("reason").isNotNull()).select(*RECORD_KEY, "arrival_ts", "reason", "line")


METHOD_TRAFFIC_SQL = """
SELECT m, window_start(event_time, 60) AS window_start, count(*) AS number
FROM {view}
WHERE NOT late
GROUP BY m, window_start(event_time, 60)
"""


def method_traffic(
    spark: SparkSession, tables_dir: str, delay_seconds: float = 10.0, database: str = "logmetrics", view: str = "method_json_events"
) -> DataFrame:
    """Calls per method per 60-second window, counting what a 10-second watermark keeps.

    The topic becomes the table ``method_json`` of ``database``; its decoded records, with event
    and arrival time, are named ``view`` and counted in SQL."""
    register_functions(prepare(spark))
    events = json_calls(name_table(spark, tables_dir, "method_json", database))
    with_lateness(events, delay_seconds, size="60 seconds").createOrReplaceTempView(view)
    return spark.sql(METHOD_TRAFFIC_SQL.format(view=view))
