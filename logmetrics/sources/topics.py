"""Landed message topics.

A topic table holds one row per delivered record: ``topic, part_no, msg_offset,
arrival_ts, line``.  A *record* is one distinct ``(topic, part_no, msg_offset)``;
exact replays of a record are copies of the same row.  The same five columns are
produced by the Kafka and file stream readers, so every operator runs unchanged
on batch tables and streams.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_KEY = ["topic", "part_no", "msg_offset"]
ARRIVAL_ORDER = ["arrival_ts", "topic", "part_no", "msg_offset"]

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("part_no", T.IntegerType(), False),
        T.StructField("msg_offset", T.LongType(), False),
        T.StructField("arrival_ts", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def name_table(spark: SparkSession, tables_dir: str, name: str, database: str) -> DataFrame:
    """Make a table of a tables folder known as ``database.name`` to SQL, and read it.

    The database is created if missing.  The name is a view, so no data is copied; a stored
    table of that name is an error and stays as it is."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    path = table_path(tables_dir, name).replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{path}`")
    return spark.table(f"{database}.{name}")


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic as a batch DataFrame with the topic columns."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic folder read as a stream with a declared schema.

    Files are taken in modification order; ``max_files_per_trigger`` bounds a
    micro-batch."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_offsets_json(
    starts: Mapping[tuple[str, int], int],
    partitions: Mapping[str, int],
    default: str = "earliest",
) -> str:
    """``startingOffsets`` JSON for the Kafka source.

    ``partitions`` gives each topic's partition count, since the source needs
    every partition named; listed partitions start at their offset and the
    others at ``default`` (Kafka's -2 for earliest, -1 for latest).  A start for
    a topic or partition that ``partitions`` does not have is an error."""
    fallback = -2 if default == "earliest" else -1
    out = {t: {str(p): fallback for p in range(n)} for t, n in partitions.items()}
    for (topic, part), off in starts.items():
        if str(part) not in out.get(topic, {}):
            raise ValueError(f"start offset for unknown partition {part} of topic {topic!r}")
        out[topic][str(part)] = int(off)
    return json.dumps(out)


def read_kafka_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Iterable[str],
    starting_offsets: str = "earliest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one topic or a list of topics as one stream of text records.

    Needs the Spark Kafka connector on the class path.  Later runs resume from
    the query checkpoint; ``starting_offsets`` only applies to a new query."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", names)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("part_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("line"),
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record; copies collapse map-side before the shuffle."""
    return df.dropDuplicates(RECORD_KEY)


def replay_from_offsets(
    topic_df: DataFrame,
    topics: Iterable[str] | None = None,
    starts: Mapping[tuple[str, int], int] | None = None,
    default: str = "earliest",
) -> DataFrame:
    """Records of the listed topics whose offset is at or above the start of
    their partition; unlisted partitions start at ``default`` (``earliest``
    keeps all, ``latest`` none).

    The start table has one row per listed partition (a parameter, not data), so
    it is broadcast."""
    if default not in ("earliest", "latest"):
        raise ValueError("default must be 'earliest' or 'latest'")
    spark = topic_df.sparkSession
    df = topic_df
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    rows = [(t, int(p), int(o)) for (t, p), o in (starts or {}).items()]
    start_df = spark.createDataFrame(rows, "topic string, part_no int, start_offset long")
    df = df.join(F.broadcast(start_df), ["topic", "part_no"], "left")
    listed = F.col("start_offset").isNotNull()
    at_or_after = F.col("msg_offset") >= F.col("start_offset")
    keep = (~listed | at_or_after) if default == "earliest" else (listed & at_or_after)
    return distinct_records(df.filter(keep).select("topic", "part_no", "msg_offset", "arrival_ts", "line"))
