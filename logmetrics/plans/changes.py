"""Changelogs: publishing an updating table from one, and writing one for growing counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.operators.changelog import arrivals_per_minute, count_changes
from logmetrics.operators.logs import rpc_measures
from logmetrics.session import prepare
from logmetrics.sources.topics import read_table


def upsert_messages(changes: DataFrame) -> DataFrame:
    """Add messages as JSON (``endpoint, window_start, calls``); retractions
    are discarded."""
    value = F.to_json(
        F.struct("endpoint", F.date_format("window_start", "yyyy-MM-dd HH:mm:ss").alias("window_start"), "calls")
    )
    return changes.filter(F.col("is_add")).select("change_seq", value.alias("value"))


def publish_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages to publish for the per-minute call count table."""
    prepare(spark)
    return upsert_messages(read_table(spark, tables_dir, "metric_changes"))


def metric_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each endpoint's minute counts grew: published at the end of every arrival minute,
    the old count withdrawn before the new one is added."""
    prepare(spark)
    return count_changes(arrivals_per_minute(rpc_measures(read_table(spark, tables_dir, "rpc_log"))))
