"""The latest order per user and window as a stream, with the user's data.

A window's latest order is written once, when a later order closes the window.
Until then it waits in a small state table, so a batch reads only open windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmetrics.operators import orders as O
from logmetrics.streaming.monitor import _write_batch_partition, run_batches
from logmetrics.streaming.state import StateTable

_ORDER = "userId string, topic string, part_no int, msg_offset long, orderId string, price string, orderTime long"
_COLUMNS = ["userId", "name", "age", "sex", "orderId", "price", "orderTime", "window_start"]


def _open_windows(spark: SparkSession, out_root: str) -> StateTable:
    return StateTable(spark, f"{out_root}/open", _ORDER)


def _latest(orders: DataFrame, size: str) -> DataFrame:
    return O.latest_per_window(orders.withColumn("order_ts", F.timestamp_millis("orderTime")), size)


def run_latest_orders(
    lines: DataFrame,
    read_users: Callable[[], DataFrame],
    out_root: str,
    checkpoint: str,
    size: str = "10 minutes",
    available_now: bool = True,
) -> StreamingQuery:
    """Write the latest order of each closed window to ``out_root``/orders.

    ``read_users`` reads the user table anew for each batch, from files or a
    relational source.  Orders of unknown users are dropped when their window closes."""
    open_windows = _open_windows(lines.sparkSession, out_root)
    clock = StateTable(lines.sparkSession, f"{out_root}/clock", "newest timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        orders = O.decoded_orders(batch)
        earlier = clock.before(batch_id).first()
        kept = O.in_time(orders, size, earlier[0] if earlier else None)
        clock.after(orders.select(F.col("order_ts").alias("newest")).unionByName(clock.before(batch_id)).agg(F.max("newest").alias("newest")), batch_id)
        newest = clock.before(batch_id + 1).first()[0]
        held = open_windows.before(batch_id)
        latest = _latest(kept.select(*held.columns).unionByName(held), size).persist()
        try:
            closed = F.coalesce(F.col("window_end") <= F.lit(newest).cast("timestamp"), F.lit(False))
            _write_batch_partition(O.enrich(latest.filter(closed), read_users()).select(*_COLUMNS), f"{out_root}/orders", batch_id)
            open_windows.after(latest.filter(~closed).select(*held.columns), batch_id)
        finally:
            latest.unpersist()

    return run_batches(lines, handle, f"{out_root}/offsets", checkpoint, available_now)


def read_latest_orders(spark: SparkSession, out_root: str, users: DataFrame | None = None, size: str = "10 minutes") -> DataFrame:
    """Orders of the windows closed so far; with ``users`` also those of open
    windows as they stand, which a later order may still replace."""
    closed = spark.read.parquet(f"{out_root}/orders").select(*_COLUMNS)
    if users is None:
        return closed
    return closed.unionByName(O.enrich(_latest(_open_windows(spark, out_root).latest(), size), users).select(*_COLUMNS))
