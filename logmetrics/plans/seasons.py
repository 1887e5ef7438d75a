"""Ranking players from comma-separated season lines (``season_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmetrics.functions.values import DECIMAL_TEXT, INTEGER_TEXT, trimmed
from logmetrics.operators.metrics import top_by_count
from logmetrics.session import prepare
from logmetrics.sources.topics import read_table

SEASON_SCHEMA = T.StructType(
    [
        T.StructField("season", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("play_num", T.StringType()),
        T.StructField("first_court", T.IntegerType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("assists", T.DoubleType()),
        T.StructField("steals", T.DoubleType()),
        T.StructField("blocks", T.DoubleType()),
        T.StructField("scores", T.DoubleType()),
    ]
)


def parse_season_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split each line on commas into the declared nine fields; lines with
    another field count, a non-integer ``first_court`` or a non-numeric measure
    are left out.  ``season`` is null when empty; ``player`` is kept as written."""
    parts = F.split(F.col(line), ",", -1)
    df = lines.select(parts.alias("_p")).filter(F.size("_p") == len(SEASON_SCHEMA.fields))
    ok = df["_p"][3].rlike(INTEGER_TEXT)
    for i in range(4, 9):
        ok = ok & trimmed(df["_p"][i]).rlike(DECIMAL_TEXT)
    cols = []
    for i, f in enumerate(SEASON_SCHEMA.fields):
        v = df["_p"][i]
        if f.name == "season":
            v = F.nullif(v, F.lit(""))
        elif isinstance(f.dataType, T.DoubleType):
            v = trimmed(v).try_cast("double")
        elif isinstance(f.dataType, T.IntegerType):
            v = v.try_cast("int")
        cols.append(v.alias(f.name))
    typed = df.filter(ok).select(*cols)
    return typed.filter(F.col("first_court").isNotNull())


def read_delimited(spark: SparkSession, path: str, schema: T.StructType = SEASON_SCHEMA, sep: str = ",") -> DataFrame:
    """Read header-less delimited files with a declared schema, dropping
    malformed lines."""
    return spark.read.schema(schema).option("sep", sep).option("mode", "DROPMALFORMED").csv(path)


def player_ranking(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The three players with most non-null seasons, ties by player."""
    prepare(spark)
    seasons = parse_season_lines(read_table(spark, tables_dir, "season_lines"))
    return top_by_count(seasons, "player", "season", k, out="seasons").select("player", "seasons", "rank")
