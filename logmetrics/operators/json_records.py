"""Decoding JSON records with a declared schema and a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt"


def decode_json(records: DataFrame, schema_ddl: str, line: str = "line") -> DataFrame:
    """Parse ``line`` as one JSON object with the given members.

    Adds one column per member and ``reason``: ``bad_json`` when the text is
    not a single JSON object or a member has the wrong type, else null.  The
    schema is declared, never inferred; member names are case-sensitive."""
    parsed = F.from_json(F.col(line), f"{schema_ddl}, {CORRUPT} string", {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    # the reader stops behind the first value, so the text is read as a list's only value, and as its
    # first of two: text behind the object, a bracket that ends the list early included, changes either count
    listed = lambda end: F.size(F.from_json(F.concat(F.lit("["), F.col(line), F.lit(end)), "array<string>", {"allowSingleQuotes": "false"}))
    one_object = (listed("]") == 1) & (listed(",0]") == 2) & F.col(line).rlike(r"\A[ \t\r\n]*\{")
    df = records.withColumn("_j", parsed)
    names = [f.strip().split(" ")[0] for f in schema_ddl.split(",")]
    bad = F.col("_j").isNull() | F.col(f"_j.{CORRUPT}").isNotNull() | ~F.coalesce(one_object, F.lit(False))
    return df.select(
        "*",
        *[F.col(f"_j.{n}").alias(n) for n in names],
        F.when(bad, F.lit("bad_json")).alias("reason"),
    ).drop("_j")
