"""Window metrics from two streams: traffic joined with failures, a row per endpoint
and window, once the window has closed.

Each side is aggregated on its own and both aggregates carry a watermark, so Spark
drops the state of a window when it is out on both sides.  ``write`` takes each batch of
closed windows with its number and must not append a replayed batch twice, as
:class:`logmetrics.sinks.jdbc.TransactionalInsert` and
:func:`logmetrics.sinks.tables.append_batch` do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmetrics.functions.kv import kv_field
from logmetrics.functions.text import key_label
from logmetrics.functions.times import log_time
from logmetrics.operators.logs import RPC_KEY_DEFAULTS, call_measures, is_log_line
from logmetrics.sources.topics import RECORD_KEY

_KEYS = list(RPC_KEY_DEFAULTS)


def streamed_measures(lines: DataFrame, delay: str) -> DataFrame:
    """Call measures of a stream of RPC log lines, each record once.

    Records that come more than ``delay`` behind the newest event time may be dropped."""
    line = F.col("line")
    fields = lines.filter(is_log_line(line)).select(*RECORD_KEY, *[kv_field(line, f).alias(f) for f in ("t", *_KEYS, "r", "s")])
    timed = fields.withColumn("event_time", log_time(F.col("t"))).filter("event_time is not null")
    # copies of a record are equal, so the event time only lets the watermark clear the state
    once = timed.withWatermark("event_time", delay).dropDuplicates([*RECORD_KEY, "event_time"])
    return call_measures(once, RPC_KEY_DEFAULTS)


def join_window_metrics(traffic: DataFrame, outcomes: DataFrame, keys: Sequence[str] = _KEYS, size: str = "1 minute") -> DataFrame:
    """Calls and mean latency of ``traffic`` beside the failures of ``outcomes``, per window and key.

    A window and key that only one of them has gives no row."""
    calls = traffic.groupBy(F.window("event_time", size), *keys).agg(F.count(F.lit(1)).alias("call_count"), F.avg("latency").alias("avg_time"))
    failures = outcomes.groupBy(F.window("event_time", size), *keys).agg(F.count_if("failed").alias("fail_count"))
    return calls.join(failures, ["window", *keys]).select(
        F.col("window.start").alias("from_time"),
        F.col("window.end").alias("end_time"),
        *keys,
        key_label(keys, ",").alias("wcm"),
        "call_count",
        "fail_count",
        "avg_time",
    )


def run_joined_metrics(
    traffic: DataFrame,
    outcomes: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    delay: str = "10 minutes",
    available_now: bool = True,
) -> StreamingQuery:
    """Hand ``write`` the joined metrics of RPC log lines as their windows close.

    Both streams may read the same topic."""
    joined = join_window_metrics(streamed_measures(traffic, delay), streamed_measures(outcomes, delay))
    writer = joined.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
