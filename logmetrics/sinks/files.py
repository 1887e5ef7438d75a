"""File writers: hourly folders, delimited exports and per-topic folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_hourly(df: DataFrame, path: str, time_col: str = "start_time", label_col: str = "hour_label", mode: str = "append") -> None:
    """Write rows into one folder per hour (``yyyy-MM-dd--HH``, UTC) of ``time_col``."""
    if label_col not in df.columns:
        df = df.withColumn(label_col, F.date_format(time_col, "yyyy-MM-dd--HH"))
    df.write.mode(mode).partitionBy(label_col).parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, mode: str = "overwrite") -> None:
    """Export rows as delimited text files."""
    df.write.mode(mode).option("sep", sep).option("header", header).csv(path)


def write_partitioned_by_topic(df: DataFrame, path: str, topic_col: str = "out_topic", mode: str = "append") -> None:
    """Land ``value`` rows in one folder per destination topic (the file form
    of publishing to topics)."""
    df.select("value", topic_col).write.mode(mode).partitionBy(topic_col).json(path)


def publish_to_kafka(df: DataFrame, bootstrap_servers: str, topic_col: str = "out_topic") -> None:
    """Publish ``value`` to the topic named in each row (Kafka connector needed)."""
    (
        df.select(F.col("value").cast("string"), F.col(topic_col).alias("topic"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
