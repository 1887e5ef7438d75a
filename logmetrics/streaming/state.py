"""Small tables that a stream carries from one micro-batch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class StateTable:
    """Batch ``n`` reads what batch ``n - 1`` left and writes a folder of its own.

    A replayed batch therefore sees what it saw before, and a restarted stream
    goes on from its last finished batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _read(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{batch_id}")

    def before(self, batch_id: int) -> DataFrame:
        """What the previous batch left; empty for the first."""
        return self._read(batch_id - 1) if batch_id > 0 else self.spark.createDataFrame([], self.schema)

    def after(self, rows: DataFrame, batch_id: int) -> None:
        """Leave ``rows`` to the next batch."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{batch_id}")

    def latest(self) -> DataFrame:
        """What the last batch so far left."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        found = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder)
        return self._read(max(int(f.getPath().getName()) for f in found))
