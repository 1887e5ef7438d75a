"""Last-write-wins key-value table over cache writes (``cache_writes``)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.session import prepare
from logmetrics.sources.topics import read_table


def latest_values(writes: DataFrame, as_of: Column) -> DataFrame:
    """Per key the write with the largest ``seq`` at or before ``as_of``, kept
    when it has no expiry or expires after ``as_of``.  ``max`` over a struct led
    by ``seq`` is decomposable, so a hot key is combined map-side."""
    last = (
        writes.filter(F.col("written_at") <= as_of)
        .groupBy("cache_key")
        .agg(F.max(F.struct("seq", "cache_value", "written_at", "expires_at")).alias("_w"))
        .select("cache_key", "_w.*")
    )
    return last.filter(F.col("expires_at").isNull() | (F.col("expires_at") > as_of))


def latest_cache_values(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """The cache as of ``as_of``; by default as of its latest write."""
    prepare(spark)
    writes = read_table(spark, tables_dir, "cache_writes")
    when = F.lit(as_of).cast("timestamp") if as_of is not None else writes.select(F.max("written_at")).scalar()
    return latest_values(writes, when).select("cache_key", "cache_value", "seq", "written_at", "expires_at")
