"""Jobs over all landed topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.operators.delivery import delivery_audit
from logmetrics.session import prepare
from logmetrics.sources.topics import read_table

TOPIC_TABLES = ("rpc_log", "method_log", "method_json", "envelopes", "order_events")


def topic_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and topic partition: records, copies, repeated lines, missing offsets
    and where a re-read must start."""
    prepare(spark)
    return delivery_audit(reduce(DataFrame.unionByName, (read_table(spark, tables_dir, t).withColumn("source", F.lit(t)) for t in TOPIC_TABLES)))
