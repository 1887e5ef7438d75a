"""Messages for output topics, as they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.operators import envelopes as E
from logmetrics.operators.publishing import number_messages, same_partition
from logmetrics.plans.method import json_messages
from logmetrics.session import prepare
from logmetrics.sources.topics import read_table


def method_messages(lines: DataFrame) -> DataFrame:
    """Method log rows as JSON records for their topic."""
    return json_messages(lines, extra=("arrival_ts",)).withColumn("source", F.lit("method_log"))


def event_messages(lines: DataFrame) -> DataFrame:
    """Event envelopes as values for the topic of their protocol.  A value begins with
    the record's arrival time, so that a replay gives the same text."""
    return E.routed(E.decode_envelopes(lines), F.col("arrival_ts"), extra=("arrival_ts",)).withColumn("source", F.lit("envelopes"))


def topic_publisher(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """JSON method records and routed event values with their place in the output topics.

    :func:`logmetrics.streaming.publisher.run_publisher` lands the same messages from streams."""
    prepare(spark)
    messages = method_messages(read_table(spark, tables_dir, "method_log"))
    messages = messages.unionByName(event_messages(read_table(spark, tables_dir, "envelopes")))
    return number_messages(messages, same_partition(partitions))
