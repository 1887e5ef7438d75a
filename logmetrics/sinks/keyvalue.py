"""A last-write-wins key-value table kept from a stream of writes.

Each micro-batch writes its newest value per key into one of a few slots, used in turn.
Before a slot is used again, all slots are merged into a base, of which there are two, also used in
turn.  So the table never has more than ``merge_every + 2`` folders, however long it lives, and a
batch that fails and runs again finds all it needs.  Reading takes the newest value of each key, so a
value that lies in two folders does no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_VALUES = ["cache_value", "written_at", "expires_at", "merged_at"]
_SCHEMA = "cache_key string, seq long, cache_value string, written_at timestamp, expires_at timestamp, merged_at timestamp, slot string"


class KeyValueTable:
    """``cache_key, cache_value, seq, written_at, expires_at`` under ``path``; ``seq`` grows with the writes."""

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.merge_every = merge_every

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def _write(self, rows: DataFrame, slot: str, newest: Column) -> None:
        """Replace a slot.  A row without a key notes the time, and replaces the slot even if nothing else does."""
        mark = self.spark.range(1).select(F.lit(None).cast("string").alias("cache_key"), newest.cast("timestamp").alias("written_at"))
        every = rows.unionByName(mark, allowMissingColumns=True).withColumn("slot", F.lit(slot))
        every.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(self.path)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        """The last write of each key, combined on the map side, so a busy key costs little."""
        last = F.max(F.struct("seq", *_VALUES)).alias("last")
        return rows.filter("cache_key is not null").groupBy("cache_key").agg(last).select("cache_key", "last.*")

    def add(self, writes: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of writes; the same batch may come again."""
        own = writes.select("cache_key", "seq", *_VALUES[:3]).withColumn("merged_at", F.lit(None).cast("timestamp"))
        self._write(self._newest(own), f"batch-{batch_id % self.merge_every}", F.lit(own.agg(F.max("written_at")).first()[0]))
        if (batch_id + 1) % self.merge_every == 0:
            self._merge((batch_id + 1) // self.merge_every)

    def _merge(self, number: int) -> None:
        """Write base ``number`` from the one before it and the batches since.

        An expired value hides older ones in the other base, so it stays for one more merge."""
        rows = self._rows().filter(F.col("slot") != f"base-{number % 2}")
        newest = rows.agg(F.max("written_at")).first()[0]
        kept = self._newest(rows).filter("expires_at is null or merged_at is null or expires_at > merged_at")
        self._write(kept.withColumn("merged_at", F.lit(newest).cast("timestamp")), f"base-{number % 2}", F.lit(newest))

    def read(self, as_of: Column | None = None) -> DataFrame:
        """The live values; by default as of the latest write.  Values that were replaced or
        had expired before are gone, so an earlier time gives only what is left."""
        rows = self._rows()
        when = as_of if as_of is not None else F.lit(rows.agg(F.max("written_at")).first()[0])
        live = self._newest(rows).filter(F.col("expires_at").isNull() | (F.col("expires_at") > when))
        return live.select("cache_key", "cache_value", "seq", "written_at", "expires_at")


def run_key_value_table(writes: DataFrame, table: KeyValueTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` from a stream of writes."""
    writer = writes.writeStream.foreachBatch(table.add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
