"""Time parsing and labelling.

Log times are ``yyyy-MM-dd HH:mm:ss`` text.  A format guard requires a date and a
time (Spark alone would also take date-only or ISO text), and the strict
``java.time`` resolver rejects impossible values such as 30 February or hour 25.
Parsing appends an explicit offset, so results never depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_time(c: Column | str, offset: str = "+00:00") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text written at a fixed UTC offset, as a timestamp;
    null when absent or not a real time."""
    col = _col(c)
    return F.when(
        col.rlike(LOG_TIME_TEXT),
        F.try_to_timestamp(F.concat(col, F.lit(offset)), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return local_day(ts, "UTC")


def local_day(ts: Column, tz: str) -> Column:
    """Calendar date of a timestamp seen in zone ``tz`` (a region or a fixed offset)."""
    return F.to_date(F.from_utc_timestamp(F.to_utc_timestamp(ts, F.current_timezone()), tz))


def format_in_zone(ts: Column, fmt: str, tz: str = "UTC") -> Column:
    """Format a timestamp as wall-clock text in zone ``tz``."""
    return F.date_format(F.from_utc_timestamp(F.to_utc_timestamp(ts, F.current_timezone()), tz), fmt)
