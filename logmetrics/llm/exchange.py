"""Bring equal 64-bit keys together without a row for each key.

A task packs its keys, with whatever columns go with them, into one row per
bucket.  The buckets are then grouped, so a group has about ``KEYS_PER_BUCKET``
keys at any input size.  Callers keep one row per task of a key that many rows
share, so a frequent key does not fill its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KEYS_PER_BUCKET = 1_000_000
KEYS_PER_PACK = 1_500_000


def bucket_count(docs: DataFrame, keys_per_byte: float) -> int:
    """Buckets for the keys that the texts of ``docs`` give."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * partitions, int(size * keys_per_byte / KEYS_PER_BUCKET) + 1)


def packed_schema(*columns: str) -> str:
    return "bucket int, " + ", ".join(f"{c} binary" for c in columns)


def pack(bucket: np.ndarray, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per bucket with the values of each column, in their order."""
    if not len(bucket):
        return
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    bucket = bucket[order].astype(np.int32)
    bounds = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
    cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
    batch = pa.RecordBatch.from_arrays(
        [pa.array(bucket[bounds[:-1]]), *(cut(x[order]) for x in columns.values())], ["bucket", *columns]
    )
    for lo in range(0, len(batch), 256):
        yield batch.slice(lo, 256)


def unpack(table: pa.Table, **kinds: type) -> list[np.ndarray]:
    """The values of each column over all rows of a bucket."""
    return [np.frombuffer(b"".join(table.column(c).to_pylist()), k) for c, k in kinds.items()]
