"""Column expressions used by the operators; all evaluate on the JVM."""

from logmetrics.functions.kv import kv_field, kv_fields
from logmetrics.functions.times import epoch_millis, epoch_seconds, format_in_zone, local_day, log_time, utc_day
from logmetrics.functions.values import (
    finite_double_or_zero,
    has_text,
    int_or_null,
    int_or_zero,
    latency_bucket,
    plain_amount,
    split_keep_empty,
    trimmed,
    zero_amount,
)

__all__ = [
    "epoch_millis",
    "epoch_seconds",
    "finite_double_or_zero",
    "format_in_zone",
    "has_text",
    "int_or_null",
    "int_or_zero",
    "kv_field",
    "kv_fields",
    "latency_bucket",
    "local_day",
    "log_time",
    "plain_amount",
    "split_keep_empty",
    "trimmed",
    "utc_day",
    "zero_amount",
]
