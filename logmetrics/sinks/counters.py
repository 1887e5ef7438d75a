"""A table of named counters kept by adding each batch's increments.

Each micro-batch writes its increments, already summed per counter, into its
own ``batch_id`` partition with dynamic partition overwrite.  Replaying a
batch rewrites the same partition, so counters never double.  Reading sums
the partitions per counter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CounterTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Record one batch's ``counter, value`` increments."""
        summed = increments.groupBy("counter").agg(F.sum("value").cast("bigint").alias("value"))
        (
            summed.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        """Current value of every counter with a positive total."""
        return (
            self.spark.read.parquet(self.path)
            .groupBy("counter")
            .agg(F.sum("value").cast("bigint").alias("value"))
            .filter(F.col("value") > 0)
        )
