"""Self-describing event envelopes.

An envelope is a JSON object with ``businessUnit, projectName, protocolName,
version`` and two parallel lists: ``keys`` (comma-separated column names) and
``data`` (tab-separated values).  Splitting keeps empty tokens and empty text
has no tokens.  A value is picked by name from the *last* position of the name
in ``keys``, so a surplus value is never read for an absent name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmetrics.functions.times import log_time, utc_day
from logmetrics.functions.values import has_text, int_or_null, split_keep_empty
from logmetrics.operators.json_records import decode_json
from logmetrics.sources.topics import RECORD_KEY, distinct_records

ENVELOPE_SCHEMA = "businessUnit string, projectName string, protocolName string, version string, keys string, data string"
REQUIRED = ("keys", "data", "businessUnit", "protocolName", "version")
LOGIN_URLS = ("/online/loginTob", "/online/logout")


def decode_envelopes(raw: DataFrame) -> DataFrame:
    """Distinct non-blank records with envelope members, key and value arrays
    and a rejection ``reason`` (``bad_json``, ``missing_field``,
    ``too_few_values``, in that order)."""
    recs = distinct_records(raw).filter(has_text(F.col("line")))
    dec = decode_json(recs, ENVELOPE_SCHEMA)
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    dec = dec.withColumns(
        {
            "key_list": split_keep_empty(F.col("keys"), ","),
            "value_list": split_keep_empty(F.col("data"), "\t"),
        }
    )
    structural = F.when(F.col("reason").isNotNull(), F.col("reason")).when(missing, F.lit("missing_field"))
    dec = dec.withColumn("_pre", structural).withColumns(
        {
            "n_keys": F.when(F.col("_pre").isNull(), F.size("key_list")),
            "n_values": F.when(F.col("_pre").isNull(), F.size("value_list")),
        }
    )
    reason = F.coalesce(F.col("_pre"), F.when(F.col("n_keys") > F.col("n_values"), F.lit("too_few_values")))
    return dec.withColumn("reason", reason).drop("_pre")


def validation(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        *RECORD_KEY,
        F.col("reason").isNull().alias("valid"),
        "reason",
        F.col("n_keys").cast("int"),
        F.col("n_values").cast("int"),
    )


def rejects(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).select(*RECORD_KEY, "arrival_ts", "reason", "line")


def now_text(now: Column) -> Column:
    return F.date_format(now, "yyyy-MM-dd HH:mm:ss")


def routed(decoded: DataFrame, now: Column, extra: Sequence[str] = ()) -> DataFrame:
    """Valid envelopes as ``value`` (time, a tab, then the first ``n_keys``
    values joined by tabs) and ``out_topic`` (``{unit}_{protocol}_v{version}``)."""
    value = F.concat(now_text(now), F.lit("\t"), F.array_join(F.slice("value_list", F.lit(1), F.col("n_keys")), "\t"))
    topic = F.concat(F.col("businessUnit"), F.lit("_"), F.col("protocolName"), F.lit("_v"), F.col("version"))
    return decoded.filter(F.col("reason").isNull()).select(*RECORD_KEY, *extra, value.alias("value"), topic.alias("out_topic"))


def pick(name: str | Column) -> Column:
    """The value at the last position of ``name`` in the key list, or null."""
    name = F.lit(name) if isinstance(name, str) else name
    rev = F.nullif(F.array_position(F.reverse(F.col("key_list")), name), F.lit(0))
    pos = F.size(F.col("key_list")) - rev + F.lit(1)
    return F.try_element_at(F.col("value_list"), pos.cast("int"))


def field_table(decoded: DataFrame, protocol: str, names: Sequence[str]) -> DataFrame:
    """One text column per name for the JSON objects of one protocol, taken
    before the length check."""
    objs = decoded.filter((F.col("reason").isNull() | (F.col("reason") != "bad_json")) & (F.col("protocolName") == F.lit(protocol)))
    return objs.select(*RECORD_KEY, *[pick(n).alias(n) for n in names])


def login_rows(decoded: DataFrame, now: Column, tenant_above: int = 20, urls: Sequence[str] = LOGIN_URLS) -> DataFrame:
    """Login and logout rows of tenants above ``tenant_above`` from
    ``active_users`` objects, whether or not they pass the length check."""
    objs = decoded.filter((F.col("reason").isNull() | (F.col("reason") != "bad_json")) & (F.col("protocolName") == F.lit("active_users")))
    vals = objs.select(
        *RECORD_KEY,
        int_or_null(pick("tid"), trim=False, bits=64).alias("tid"),
        int_or_null(pick("uid"), trim=False, bits=64).alias("uid"),
        pick("visit_url").alias("visit_url"),
        log_time(pick("visit_time")).alias("visit_time"),
    )
    kept = vals.filter(
        F.col("tid").isNotNull()
        & F.col("uid").isNotNull()
        & F.col("visit_time").isNotNull()
        & (F.col("tid") > F.lit(tenant_above))
        & F.col("visit_url").isin(list(urls))
    )
    return kept.select("*", now.alias("created_at"), now.alias("updated_at"))


def warehouse_values(decoded: DataFrame) -> DataFrame:
    """Every value of the valid envelopes with the table and column it belongs to.

    A database per business unit, a table per protocol and version, a column per
    name in ``keys``; an empty name is no column."""
    valid = decoded.filter(F.col("reason").isNull()).select(
        F.col("businessUnit").alias("database_name"), F.concat("protocolName", F.lit("_v"), "version").alias("table_name"),
        *RECORD_KEY, "key_list", "value_list", F.explode(F.array_distinct("key_list")).alias("column_name"),
    )
    named = valid.filter(F.col("column_name") != "")
    return named.select("database_name", "table_name", *RECORD_KEY, "column_name", pick(F.col("column_name")).alias("column_value"))


def tenant_activity(logins: DataFrame) -> DataFrame:
    """Different users, logins and logouts per UTC day of the visit and tenant.

    Visits are summed per user first, so a large tenant is counted by many tasks."""
    login, logout = (F.count_if(F.col("visit_url") == url) for url in LOGIN_URLS)
    users = logins.groupBy(utc_day(F.col("visit_time")).alias("day"), "tid", "uid").agg(login.alias("logins"), logout.alias("logouts"))
    return users.groupBy("day", "tid").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("logins").alias("logins"), F.sum("logouts").alias("logouts")
    )
