"""Alert outbox: rendered alerts waiting to be mailed, each written once.

Rows are partitioned by alert day.  A batch appends only ids not yet in the
outbox; the anti join reads just the days present in the batch (partition
pruning), so its cost follows the batch, not the outbox's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def append_outbox(alerts: DataFrame, path: str) -> int:
    """Append alerts whose ``alert_id`` the outbox does not hold; returns the
    number of rows added."""
    spark = alerts.sparkSession
    batch = alerts.dropDuplicates(["alert_id"]).withColumn("alert_day", F.to_date("alert_time"))
    new = batch
    if _exists(spark, path):
        existing = spark.read.parquet(path).select("alert_day", "alert_id")
        days = [r[0] for r in batch.select("alert_day").distinct().collect()]
        existing = existing.filter(F.col("alert_day").isin(days)) if days else existing.limit(0)
        new = batch.join(existing, ["alert_day", "alert_id"], "left_anti")
    # the file list of the outbox is fixed when it is read, so appending to it
    # while this batch is cached cannot change what the anti join saw
    new = new.cache()
    n = new.count()
    if n:
        new.write.mode("append").partitionBy("alert_day").parquet(path)
    new.unpersist()
    return n
