"""Changelogs of growing counts: what was published is withdrawn before it is replaced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_KEYS = ["w", "c", "m", "window_start"]


def arrivals_per_minute(measures: DataFrame) -> DataFrame:
    """New calls per endpoint, event minute and the end of the minute they arrived in."""
    minute = lambda c: F.date_trunc("minute", c)
    at = F.timestamp_micros(F.unix_micros(minute(F.col("arrival_ts"))) + F.lit(60_000_000))
    rows = measures.select("w", "c", "m", minute(F.col("event_time")).alias("window_start"), at.alias("published_at"))
    return rows.groupBy(*WINDOW_KEYS, "published_at").agg(F.count(F.lit(1)).alias("n"))


def count_changes(counts: DataFrame, keys: Sequence[str] = WINDOW_KEYS, published: DataFrame | None = None) -> DataFrame:
    """Additions and retractions as the counts ``n`` of each ``published_at`` add up.

    ``published(keys, calls)`` holds what is already out.  A key's first count is only
    added; after that the old count is withdrawn and the new one added.  Few minutes
    add to one key, so a window over them stays small."""
    before = F.lit(0)
    if published is not None:
        counts, before = counts.join(published, list(keys), "left"), F.coalesce("calls", F.lit(0))
    new = (F.sum("n").over(Window.partitionBy(*keys).orderBy("published_at")) + before).cast("long")
    totals = counts.select("published_at", *keys, "n", new.alias("_new"))
    change = lambda is_add, calls: F.struct(F.lit(is_add).alias("is_add"), calls.alias("calls"))
    both = F.array(change(False, F.col("_new") - F.col("n")), change(True, F.col("_new")))
    rows = totals.select("published_at", *keys, F.inline(F.filter(both, lambda c: c["calls"] > 0)))
    return rows.select("published_at", "is_add", *keys, "calls")
