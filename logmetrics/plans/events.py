"""Jobs over self-describing event envelopes (``envelopes``)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.operators import envelopes as E
from logmetrics.session import prepare
from logmetrics.sources.topics import read_table

FIELD_TABLE_NAMES = ("uid", "page", "ref", "dwell_ms", "ts")


def clock(now: datetime | str | None) -> Column:
    """The processing-time clock as a column: the given time, or the current
    time to the second."""
    if now is None:
        return F.date_trunc("second", F.current_timestamp())
    return F.lit(now).cast("timestamp")


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return E.decode_envelopes(read_table(spark, tables_dir, "envelopes"))


def envelope_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every envelope record as valid or rejected, with its reason and counts."""
    return E.validation(_decoded(spark, tables_dir))


def envelope_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rows of envelopes that cannot be routed, with the raw text."""
    return E.rejects(_decoded(spark, tables_dir))


def routed_envelopes(spark: SparkSession, tables_dir: str, now: datetime | str | None = None) -> DataFrame:
    """Valid envelopes as a tab-separated value and their destination topic."""
    return E.routed(_decoded(spark, tables_dir), clock(now))


def event_router(spark: SparkSession, tables_dir: str, now: datetime | str | None = None) -> DataFrame:
    """The routed output of the event router; login rows and rejects are its
    side outputs of the stream (:func:`logmetrics.streaming.routing.run_event_router`)."""
    return routed_envelopes(spark, tables_dir, now)


def envelope_field_table(
    spark: SparkSession, tables_dir: str, protocol: str = "page_views", names: Sequence[str] = FIELD_TABLE_NAMES
) -> DataFrame:
    """Named values of one protocol's envelopes as text columns."""
    return E.field_table(_decoded(spark, tables_dir), protocol, names)


def login_events(
    spark: SparkSession,
    tables_dir: str,
    now: datetime | str | None = None,
    tenant_above: int = 20,
    urls: Sequence[str] = E.LOGIN_URLS,
) -> DataFrame:
    """Login and logout rows of tenants above 20 for the relational table."""
    return E.login_rows(_decoded(spark, tables_dir), clock(now), tenant_above, urls)


def event_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of every valid event, with the warehouse table and column it is
    loaded into (:func:`logmetrics.sinks.warehouse.write_event_tables` writes them)."""
    return E.warehouse_values(_decoded(spark, tables_dir))


def tenant_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active users, logins and logouts per tenant."""
    return E.tenant_activity(login_events(spark, tables_dir))
