"""Catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Partition columns that tell which batch of which job a row came with.
BATCH_COLUMNS = ("job", "batch_id")


def _full_name(spark: SparkSession, name: str, database: str | None) -> str:
    if not database:
        return name
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return f"{database}.{name}"


def append_table(df: DataFrame, name: str, database: str | None = None) -> None:
    """Append to a named catalog table, creating the database and table if missing.

    Running it again appends the rows again; see :func:`append_batch`."""
    df.write.mode("append").format("parquet").saveAsTable(_full_name(df.sparkSession, name, database))


def append_batch(df: DataFrame, name: str, job: str, batch_id: int, database: str | None = None) -> bool:
    """Append one batch of a job to a catalog table, unless the table has it already.

    The table is partitioned by ``job`` and ``batch_id``, and the catalog lists a partition
    once all its files are in place.  A batch repeated after a failure or by a resumed
    job therefore adds nothing, and one that broke off is written anew.  Columns are
    matched by name.  Says whether the batch was written."""
    spark = df.sparkSession
    full = _full_name(spark, name, database)
    if not spark.catalog.tableExists(full):
        empty = spark.createDataFrame([], df.schema).withColumns({"job": F.lit(job), "batch_id": F.lit(0).cast("long")})
        empty.write.format("parquet").partitionBy(*BATCH_COLUMNS).saveAsTable(full)
    quoted = job.replace("\\", "\\\\").replace("'", "\\'")
    partition = f"PARTITION (job = '{quoted}', batch_id = {int(batch_id)})"
    if not spark.sql(f"SHOW PARTITIONS {full} {partition}").isEmpty():
        return False
    columns = [c for c in spark.table(full).columns if c not in BATCH_COLUMNS]
    # a partition named in full: only its own files are replaced, whatever the overwrite mode
    spark.sql(f"INSERT OVERWRITE {full} {partition} SELECT * FROM {{rows}}", rows=df.select(*columns))
    return True
