"""Window functions for use in SQL text.

They are SQL themselves, so the optimizer inlines them like built-in expressions."""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    "window_start(at TIMESTAMP, seconds INT) RETURNS TIMESTAMP": "timestamp_micros(unix_micros(at) - pmod(unix_micros(at), seconds * 1000000L))",
    "window_label(at TIMESTAMP, zone STRING) RETURNS STRING": (
        "date_format(from_utc_timestamp(to_utc_timestamp(at, current_timezone()), zone), 'yyyy-MM-dd HH:mm')"
    ),
}


def register_functions(spark: SparkSession) -> None:
    """Make these known to the session's SQL: ``window_start``, the start of the window of so many
    seconds (aligned to the epoch) that holds a time, and ``window_label``, a time to the minute
    as the clocks of a zone show it."""
    for head, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {head} RETURN {body}")
