"""Raw log records to typed fields and call measures.

A record is one distinct ``(topic, part_no, msg_offset)``.  It is a *log line*
when it holds a non-white-space character and contains the marker ``t=``.  Method
logs carry a free-form prefix, so their body starts at the first marker.  Fields
follow :mod:`logmetrics.functions.kv`; the event time is field ``t`` as a real
``yyyy-MM-dd HH:mm:ss`` UTC time.

Parsing is narrow (no shuffle) and happens before de-duplication, so only the
fields a query keeps are shuffled when copies are collapsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmetrics.functions.kv import kv_field
from logmetrics.functions.times import log_time
from logmetrics.functions.values import finite_double_or_zero, has_text
from logmetrics.sources.topics import RECORD_KEY, distinct_records

RPC_FIELDS = ("t", "f", "w", "c", "m", "logid", "signid", "r", "s", "err_no", "msg", "hostname")
METHOD_FIELDS = ("t", "ip", "method", "id", "message", "status", "logId", "r", "s", "algorithms", "err_msg")
MARKER = "t="


def is_log_line(line: Column, marker: str = MARKER) -> Column:
    """Non-blank and containing the marker anywhere (``host=`` also matches)."""
    return has_text(line) & line.contains(marker)


def strip_prefix(line: Column, marker: str = MARKER) -> Column:
    """The line from the first marker onwards."""
    return F.substr(line, F.instr(line, marker))


def _body(strip: bool, marker: str) -> Column:
    line = F.col("line")
    return strip_prefix(line, marker) if strip else line


def log_records(
    raw: DataFrame,
    fields: Sequence[str],
    *,
    strip: bool = False,
    marker: str = MARKER,
    timed: bool = True,
    extra: Sequence[str] = ("arrival_ts",),
    containing: str = "",
    where: Column | None = None,
) -> DataFrame:
    """Distinct log-line records with the chosen text fields.

    ``where`` tests the fields before copies are collapsed, so only records that
    pass are shuffled; ``containing`` is a text that all their lines hold, which
    spares the others the parse.  Copies are equal, so the result is the same.

    With ``timed`` the records also carry ``event_time`` and those without a
    valid time are left out; otherwise time is not checked."""
    body = _body(strip, marker)
    wanted = list(dict.fromkeys([*fields, *(["t"] if timed else [])]))
    df = raw.filter(is_log_line(F.col("line"), marker) & F.col("line").contains(containing)).select(
        *RECORD_KEY, *extra, *[kv_field(body, f).alias(f) for f in wanted]
    )
    if where is not None:
        df = df.filter(where)
    if not timed:
        return distinct_records(df)
    # The time test runs after de-duplication: there it reads an aggregate
    # result, so Catalyst cannot push it (and the field parse inside it) below
    # the exchange into the scan.
    df = distinct_records(df.withColumn("event_time", log_time(F.col("t"))))
    return df.filter(F.col("event_time").isNotNull()).select(*RECORD_KEY, *extra, "event_time", *fields)


def classify_log_records(
    raw: DataFrame, fields: Sequence[str], *, strip: bool = False, marker: str = MARKER, rejected: bool = False
) -> DataFrame:
    """Every distinct record, or every rejected one, with its fields, ``event_time`` and a ``reason``:
    null when parsed, else ``blank``, ``no_marker``, ``missing_time`` or
    ``bad_time``.  The line is kept for the quarantine table."""
    line = F.col("line")
    body = _body(strip, marker)
    wanted = list(dict.fromkeys(["t", *fields]))
    parsed = F.when(is_log_line(line, marker), F.struct(*[kv_field(body, f).alias(f) for f in wanted]))
    df = raw.select(*RECORD_KEY, "arrival_ts", "line", parsed.alias("_f")).select(
        *RECORD_KEY, "arrival_ts", "line", *[F.col("_f")[f].alias(f) for f in wanted]
    )
    df = df.withColumn("event_time", log_time(F.col("t")))
    reason = (
        F.when(~has_text(line), F.lit("blank"))
        .when(~line.contains(marker), F.lit("no_marker"))
        .when(F.col("t").isNull(), F.lit("missing_time"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )
    df = df.withColumn("reason", reason)
    return distinct_records(df.filter(F.col("reason").isNotNull()) if rejected else df)


def log_fields_table(raw: DataFrame, fields: Sequence[str], *, strip: bool = False) -> DataFrame:
    """Parsed table: ``topic, part_no, msg_offset, event_time`` and the fields."""
    return log_records(raw, fields, strip=strip, timed=True, extra=()).select(*RECORD_KEY, "event_time", *fields)


def log_rejects(raw: DataFrame, fields: Sequence[str], *, strip: bool = False) -> DataFrame:
    """Quarantine rows: records that are not log lines or lack a valid time."""
    return (
        classify_log_records(raw, fields, strip=strip, rejected=True)
        .select(*RECORD_KEY, "arrival_ts", "reason", "line")
    )


def with_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace absent key parts by their default text."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in defaults.items()})


def call_measures(
    df: DataFrame,
    keys: dict[str, str],
    *,
    latency_field: str = "r",
    status_field: str = "s",
    slow_at: float = 5000.0,
) -> DataFrame:
    """Add ``latency`` (decimal text, 0 when unreadable), ``failed`` (status is
    ``0`` or absent) and ``slow`` (latency at or above ``slow_at``); key parts
    default to the given texts."""
    latency = finite_double_or_zero(F.col(latency_field))
    return with_defaults(df, keys).withColumns(
        {
            "latency": latency,
            "failed": F.coalesce(F.col(status_field), F.lit("0")) == F.lit("0"),
        }
    ).withColumn("slow", F.col("latency") >= F.lit(float(slow_at)))


RPC_KEY_DEFAULTS = {"w": "w", "c": "c", "m": "m"}
FWCM_KEY_DEFAULTS = {"f": "f", "w": "w", "c": "c", "m": "m"}


def rpc_measures(raw: DataFrame, keys: dict[str, str] = RPC_KEY_DEFAULTS, extra: Sequence[str] = ("arrival_ts",)) -> DataFrame:
    """Per timed RPC record: key parts and call measures."""
    recs = log_records(raw, [*keys, "r", "s"], extra=extra)
    return call_measures(recs, keys).select(*RECORD_KEY, *extra, "event_time", *keys, "latency", "failed", "slow")


def method_measures(raw: DataFrame, method_default: str = "method", extra: Sequence[str] = ("arrival_ts",)) -> DataFrame:
    """Per timed method record (prefix stripped): method and call measures."""
    recs = log_records(raw, ["method", "r", "s"], strip=True, extra=extra)
    return call_measures(recs, {"method": method_default}).select(
        *RECORD_KEY, *extra, "event_time", "method", "latency", "failed", "slow"
    )
