"""Window and daily aggregates over call measures.

All aggregates here are decomposable (counts, sums, means as sum over count,
max over structs), so Spark combines them map-side before the shuffle: a hot
endpoint or minute costs one partial row per task, not one task for the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.functions.times import utc_day
from logmetrics.functions.values import latency_bucket

_WIN = "_win"


def _measure_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("calls"),
        F.avg("latency").alias("avg_latency"),
        F.count_if("failed").alias("failures"),
        F.count_if("slow").alias("slow"),
    ]


def window_metrics(measures: DataFrame, keys: Sequence[str], size: str = "1 minute", time_col: str = "event_time") -> DataFrame:
    """Per tumbling event-time window (aligned to the epoch) and key: calls,
    mean latency (zeros included), failures and slow calls."""
    return (
        measures.groupBy(F.window(time_col, size).alias(_WIN), *keys)
        .agg(*_measure_aggs())
        .select(
            F.col(f"{_WIN}.start").alias("window_start"),
            F.col(f"{_WIN}.end").alias("window_end"),
            *keys,
            "calls",
            "avg_latency",
            "failures",
            "slow",
        )
    )


def daily_metrics(measures: DataFrame, keys: Sequence[str], time_col: str = "event_time") -> DataFrame:
    """Per UTC day and key: calls, mean latency, failures and slow calls."""
    return measures.groupBy(utc_day(F.col(time_col)).alias("day"), *keys).agg(*_measure_aggs())


def sliding_metrics(
    measures: DataFrame,
    keys: Sequence[str],
    size_seconds: int,
    slide_seconds: int,
    time_col: str = "event_time",
    with_latency: bool = True,
) -> DataFrame:
    """Hopping windows of ``size_seconds`` starting every ``slide_seconds`` from
    the epoch.

    Rows are first summed per pane (one slide long), and only the pane sums are
    fanned out to the ``size / slide`` windows that contain them, so the fan-out
    costs pane rows, not input rows."""
    if size_seconds % slide_seconds:
        raise ValueError("size must be a whole number of slides")
    k = size_seconds // slide_seconds
    slide_us = slide_seconds * 1_000_000
    sums = [F.count(F.lit(1)).alias("calls"), F.count_if("failed").alias("failures")]
    if with_latency:
        sums += [F.sum("latency").alias("lat_sum"), F.count_if("slow").alias("slow")]
    panes = measures.groupBy(F.window(time_col, f"{slide_seconds} seconds").start.alias("_pane"), *keys).agg(*sums)
    fanned = panes.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).withColumn(
        "window_start", F.timestamp_micros(F.unix_micros("_pane") - F.col("_i") * F.lit(slide_us))
    )
    out = [F.sum("calls").alias("calls"), F.sum("failures").alias("failures")]
    if with_latency:
        out += [(F.sum("lat_sum") / F.sum("calls")).alias("avg_latency"), F.sum("slow").alias("slow")]
    agg = fanned.groupBy("window_start", *keys).agg(*out)
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_seconds * 1_000_000))
    cols = ["calls", "avg_latency", "failures", "slow"] if with_latency else ["calls", "failures"]
    return agg.select("window_start", end.alias("window_end"), *keys, *[F.col(c).cast("bigint") if c != "avg_latency" else F.col(c) for c in cols])


def outcome_levels(
    records: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, Sequence[str]],
    success: Column,
    time_col: str = "event_time",
) -> DataFrame:
    """Successes and failures per UTC day at several grouping levels.

    ``levels`` maps a level name to the key parts it groups by (the others are
    null).  The finest level is aggregated once from the rows; coarser levels are
    grouping sets over that small aggregate, so the rows are read and shuffled
    once."""
    base = records.groupBy(utc_day(F.col(time_col)).alias("day"), *keys).agg(
        F.count_if(success).alias("successes"), F.count_if(~success).alias("failures")
    )
    all_cols = ["day", *keys]
    sets = [["day", *cols] for cols in levels.values()]
    grouped = base.groupingSets(sets, *all_cols).agg(
        F.sum("successes").alias("successes"), F.sum("failures").alias("failures"), F.grouping_id().alias("_gid")
    )
    n = len(all_cols)
    level = None
    for name, cols in levels.items():
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(all_cols) if c not in ("day", *cols))
        cond = F.col("_gid") == F.lit(gid)
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return grouped.select(level.alias("level"), "day", *keys, F.col("successes").cast("bigint"), F.col("failures").cast("bigint"))


def latency_histogram(records: DataFrame, keys: Sequence[str], latency_ms: Column, edges: tuple[int, int] = (1000, 5000), time_col: str = "event_time") -> DataFrame:
    """Calls per UTC day, key and latency bucket (1, 2 or 3)."""
    return (
        records.groupBy(utc_day(F.col(time_col)).alias("day"), *keys, latency_bucket(latency_ms, edges).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def latency_percentiles(measures: DataFrame, keys: Sequence[str], percents: Sequence[int] = (50, 95, 99), time_col: str = "event_time") -> DataFrame:
    """Per UTC day and key: calls, for each percentage the smallest latency that this
    share of the calls does not exceed, and the largest latency.

    Equal latencies are counted before the shuffle, so a hot key brings only its
    different latencies to one place."""
    group = ["day", *keys]
    counts = measures.groupBy(utc_day(F.col(time_col)).alias("day"), *keys, "latency").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumns(
        {"upto": F.sum("n").over(Window.partitionBy(*group).orderBy("latency")), "calls": F.sum("n").over(Window.partitionBy(*group))}
    )
    at = [F.min(F.when(F.col("upto") * 100 >= F.col("calls") * p, F.col("latency"))).alias(f"p{p}") for p in percents]
    return ranked.groupBy(*group).agg(F.sum("n").alias("calls"), *at, F.max("latency").alias("max_latency"))


def first_prefix(value: Column, prefixes: Sequence[str]) -> Column:
    """The first prefix (in the given order) that ``value`` starts with; null
    when none matches.  Case-sensitive, no trimming."""
    out = None
    for p in prefixes:
        cond = value.startswith(p)
        out = F.when(cond, F.lit(p)) if out is None else out.when(cond, F.lit(p))
    return out


def prefix_counts(records: DataFrame, field: str, prefixes: Sequence[str], time_col: str = "event_time") -> DataFrame:
    """Calls per UTC day for each prefix; unmatched values are not counted."""
    return (
        records.select(utc_day(F.col(time_col)).alias("day"), first_prefix(F.col(field), prefixes).alias("prefix"))
        .filter(F.col("prefix").isNotNull())
        .groupBy("day", "prefix")
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def top_by_count(df: DataFrame, key: str, counted: str, k: int = 3, out: str = "count") -> DataFrame:
    """The ``k`` keys with most non-null ``counted`` values, ties by key
    ascending, with their rank.  The sort runs as a per-partition top-k."""
    top = (
        df.groupBy(key)
        .agg(F.count(counted).alias(out))
        .orderBy(F.col(out).desc(), F.col(key).asc())
        .limit(k)
    )
    # at most k rows remain, so a global window is cheap
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(out).desc(), F.col(key).asc())).cast("int"))
