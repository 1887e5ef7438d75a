"""Read a relational table in parallel, one query per range of a text key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_ranges(column: str, bounds: Sequence[str]) -> list[str]:
    """SQL conditions that each row meets exactly one of, whatever ``column`` holds.

    The ranges lie below, between and above ``bounds``; rows without a key belong to the
    first.  Only the order of the database matters, so any collation will do."""
    texts = ["'" + b.replace("'", "''") + "'" for b in sorted(set(bounds))]
    if not texts:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(texts[:-1], texts[1:])]
    return [f"{column} < {texts[0]} OR {column} IS NULL", *inner, f"{column} >= {texts[-1]}"]


def digit_bounds(ranges: int) -> list[str]:
    """Bounds that cut decimal keys into ``ranges`` parts of about equal size, by their leading digits.

    Keys of another kind fall into some range too; only the parts' sizes then differ."""
    width = len(str(ranges))
    return [str(10**width * i // ranges).zfill(width) for i in range(1, ranges)]


def read_in_ranges(read: Callable[[str], DataFrame], conditions: Sequence[str]) -> DataFrame:
    """All rows of a source that ``read`` queries with one condition at a time."""
    return reduce(DataFrame.unionAll, map(read, conditions))


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, key: str, bounds: Sequence[str], properties: Mapping[str, str] | None = None
) -> DataFrame:
    """A relational table read by one query per range of ``key``, each a task of its own."""
    return spark.read.jdbc(url, table, predicates=key_ranges(key, bounds), properties=dict(properties or {}))


def user_dimension(users: DataFrame) -> DataFrame:
    """One row per user id; rows that share one are copies.  Ids are compared exactly."""
    return users.groupBy("userid").agg(F.first(F.struct("name", "age", "sex")).alias("user")).select("userid", "user.*")
