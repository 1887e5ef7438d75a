"""The stored key-value table against the batch job and a plain dictionary."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from logmetrics.plans import keyvalue
from logmetrics.sinks.keyvalue import KeyValueTable, run_key_value_table

START = dt.datetime(2026, 3, 2)
SCHEMA = "seq long, cache_key string, cache_value string, written_at timestamp, expires_at timestamp"


def test_stream_equals_batch(spark, sf0001, scratch):
    writes = spark.read.parquet(os.path.join(sf0001, "cache_writes.parquet"))
    table = KeyValueTable(spark, f"{scratch}/table", merge_every=2)
    edges = [*writes.select(F.percentile_approx("seq", [0.2, 0.4, 0.6, 0.8])).first()[0], 2**62]
    low = -1
    for n, high in enumerate(edges):  # each run resumes from the checkpoint
        writes.filter((F.col("seq") > low) & (F.col("seq") <= high)).write.parquet(f"{scratch}/landed/{n}")
        source = spark.readStream.schema(writes.schema).parquet(f"{scratch}/landed/*")
        run_key_value_table(source, table, f"{scratch}/checkpoint").awaitTermination()
        low = high
    text = lambda df: sorted(map(repr, df.collect()))
    assert text(table.read()) == text(keyvalue.latest_cache_values(spark, sf0001))
    assert len([f for f in os.listdir(f"{scratch}/table") if f.startswith("slot=")]) <= 4


def test_expired_values_stay_gone(spark, scratch):
    """Made-up writes with short lives, some batches empty or given twice."""
    rng = random.Random(6)
    table, newest, seq = KeyValueTable(spark, f"{scratch}/table", merge_every=2), {}, 0
    for batch in range(11):
        rows = []
        for _ in range(rng.choice([0, 2, 5])):
            seq += 1
            at = START + dt.timedelta(minutes=seq)
            life = rng.choice([None, 0, 3, 12])
            rows.append((seq, f"k{rng.randrange(6)}", str(seq), at, None if life is None else at + dt.timedelta(minutes=life)))
        for _ in range(rng.choice([1, 2])):
            table.add(spark.createDataFrame(rows, SCHEMA), batch)
        newest |= {r[1]: r for r in rows}
        now = START + dt.timedelta(minutes=seq)
        want = sorted((r[1], r[0]) for r in newest.values() if r[4] is None or r[4] > now)
        assert sorted((r["cache_key"], r["seq"]) for r in table.read().collect()) == want
