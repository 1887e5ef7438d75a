"""Typed readings of text fields, as JVM column expressions.

Log fields are free text.  Every reading here is guarded by a pattern so that
Spark's lenient casts (``1d`` or ``NaN`` as a double, ``0x10``) never leak
through, and uses ``try_cast`` so ANSI mode never fails a job on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# optional sign, digits with an optional fraction (or a bare fraction), optional exponent
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# optional sign, digits only
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# optional minus sign, digits, optional point followed by digits (money amounts)
PLAIN_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"

_WS = r"^[\s\x00-\x1f]+|[\s\x00-\x1f]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with leading and trailing white space and control characters cut."""
    return F.regexp_replace(_col(c), _WS, "")


def has_text(c: Column | str) -> Column:
    """True when the text holds a character that is not white space."""
    return _col(c).rlike(r"\S")


def finite_double_or_zero(c: Column | str) -> Column:
    """Trimmed decimal text (plain or exponent) as a double; 0 when absent,
    malformed, NaN or infinite.

    One pattern both validates and trims; the range test rejects NaN (which
    Spark orders above every number) and overflow to infinity."""
    body = DECIMAL_TEXT[1:-1]
    v = F.regexp_extract(_col(c), r"^[\s\x00-\x1f]*(" + body + r")[\s\x00-\x1f]*$", 1).try_cast("double")
    return F.coalesce(F.when(v.between(F.lit(-_MAX_DOUBLE), F.lit(_MAX_DOUBLE)), v), F.lit(0.0))


_MAX_DOUBLE = 1.7976931348623157e308


def int_or_null(c: Column | str, trim: bool = True, bits: int = 32) -> Column:
    """Integer text (optional sign, digits only) as int/bigint; null otherwise
    (also on overflow)."""
    t = trimmed(c) if trim else _col(c)
    typ = "int" if bits == 32 else "bigint"
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(typ))


def int_or_zero(c: Column | str, trim: bool = True) -> Column:
    """Trimmed 32-bit integer text; 0 when absent or not such an integer."""
    return F.coalesce(int_or_null(c, trim=trim), F.lit(0))


def plain_amount(c: Column | str, scale: int = 2) -> Column:
    """Plain decimal text (no exponent, comma or spaces) as decimal(20, scale);
    null when not readable."""
    col = _col(c)
    return F.when(col.rlike(PLAIN_DECIMAL_TEXT), col.try_cast(f"decimal(38,{max(scale, 10)})"))


def zero_amount(scale: int = 2) -> Column:
    return F.lit(0).cast(f"decimal(20,{scale})")


def latency_bucket(latency_ms: Column, edges: tuple[int, int] = (1000, 5000)) -> Column:
    """1 for [0, edges[0]), 2 for [edges[0], edges[1]), 3 for everything else."""
    lo, hi = edges
    return (
        F.when((latency_ms >= 0) & (latency_ms < lo), F.lit(1))
        .when((latency_ms >= lo) & (latency_ms < hi), F.lit(2))
        .otherwise(F.lit(3))
    )


def split_keep_empty(c: Column | str, sep_regex: str) -> Column:
    """Split keeping empty tokens; empty text gives no tokens; null stays null."""
    col = _col(c)
    return F.when(col == "", F.array().cast("array<string>")).otherwise(F.split(col, sep_regex, -1))
