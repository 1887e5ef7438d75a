"""Order sessions per user as a stream; sessions left open merge with later orders.

A session is written once, when no order can join it any more.  The state has a row for
each open session, not for each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmetrics.operators import orders as O
from logmetrics.streaming.monitor import _write_batch_partition, run_batches
from logmetrics.streaming.state import StateTable

_PARTS = "userId string, first timestamp, last timestamp, n long, amount decimal(38,10)"


def _open_sessions(spark: SparkSession, out_root: str) -> StateTable:
    return StateTable(spark, f"{out_root}/open", _PARTS)


def run_order_sessions(
    lines: DataFrame, out_root: str, checkpoint: str, gap_seconds: int = 12 * 3600, delay_seconds: int = 48 * 3600, available_now: bool = True
) -> StreamingQuery:
    """Write closed sessions to ``out_root``/sessions.

    A session closes when the newest order time is past its end by ``delay_seconds``.  Orders
    that come later than that start a session of their own."""
    spark = lines.sparkSession
    state, clock = _open_sessions(spark, out_root), StateTable(spark, f"{out_root}/clock", "newest timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = O.session_parts(O.decoded_orders(batch), gap_seconds).unionByName(state.before(batch_id))
        runs = O.joined_parts(parts, gap_seconds).persist()
        try:
            times = runs.select(F.col("last").alias("newest")).unionByName(clock.before(batch_id))
            newest = times.agg(F.max("newest").alias("newest")).first()[0]
            clock.after(spark.createDataFrame([(newest,)], clock.schema), batch_id)
            end = F.unix_micros("last") + (gap_seconds + delay_seconds) * 1_000_000
            closed = F.coalesce(end < F.unix_micros(F.lit(newest).cast("timestamp")), F.lit(False))
            _write_batch_partition(O.session_rows(runs.filter(closed), gap_seconds), f"{out_root}/sessions", batch_id)
            state.after(runs.filter(~closed), batch_id)
        finally:
            runs.unpersist()

    return run_batches(lines, handle, f"{out_root}/offsets", checkpoint, available_now)


def read_order_sessions(spark: SparkSession, out_root: str, with_open: bool = False, gap_seconds: int = 12 * 3600) -> DataFrame:
    """Sessions closed so far; ``with_open`` adds the open ones as they stand."""
    closed = spark.read.parquet(f"{out_root}/sessions").drop("batch_id")
    return closed.unionByName(O.session_rows(_open_sessions(spark, out_root).latest(), gap_seconds)) if with_open else closed
