"""Streams that carry state between batches: cut anywhere and restarted, they give
what the batch jobs give."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logmetrics.operators.publishing import same_partition
from logmetrics.plans import changes, method, publishing, rpc
from logmetrics.sinks.tables import append_batch
from logmetrics.sources.relational import digit_bounds, key_ranges
from logmetrics.sources.topics import TOPIC_SCHEMA, read_topic_files
from logmetrics.streaming.changelog import read_metric_changelog, run_metric_changelog
from logmetrics.streaming.counts import read_endpoint_counts, run_endpoint_counts
from logmetrics.streaming.joined import run_joined_metrics
from logmetrics.streaming.monitor import read_endpoint_totals, run_endpoint_totals
from logmetrics.streaming.publisher import read_published, run_publisher

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns or df.columns).collect())


def feed(spark, tables_dir, table, scratch, batches, run):
    """Land a table in arrival order, ``batches`` files in all, and restart the stream halfway."""
    raw = spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet")).withColumn("_at", F.unix_micros("arrival_ts"))
    inner = raw.select(F.percentile_approx("_at", [i / batches for i in range(1, batches)])).first()[0] if batches > 1 else []
    edges = [-(2**63), *inner, 2**63 - 1]
    for some in (range(batches // 2), range(batches // 2, batches)):
        for n in some:
            path = f"{scratch}/landed/{n:02d}"
            raw.filter((F.col("_at") > edges[n]) & (F.col("_at") <= edges[n + 1])).drop("_at").coalesce(1).write.parquet(path)
            os.utime(path, (1_700_000_000 + n,) * 2)
            for name in os.listdir(path):  # files are picked up in modification order
                os.utime(os.path.join(path, name), (1_700_000_000 + n,) * 2)
        if some:
            run(read_topic_files(spark, f"{scratch}/landed/*", max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    return f"{scratch}/out"


@pytest.mark.parametrize("batches, ttl", [(1, None), (4, None), (3, 180.0), (6, 180.0)])
def test_counts_for_each_record(spark, sf0001, scratch, batches, ttl):
    out = feed(spark, sf0001, "rpc_log", scratch, batches, lambda lines, out, at: run_endpoint_counts(lines, out, at, ttl))
    batch = rpc.expiring_endpoint_counts(spark, sf0001, ttl) if ttl else rpc.running_endpoint_counts(spark, sf0001)
    assert rows(read_endpoint_counts(spark, out), *batch.columns) == rows(batch)


@pytest.mark.parametrize("batches", [1, 4])
def test_changelog_of_counts(spark, sf0001, scratch, batches):
    out = feed(spark, sf0001, "rpc_log", scratch, batches, run_metric_changelog)
    found = read_metric_changelog(spark, out, with_open_minute=True)
    assert rows(found) == rows(changes.metric_changelog(spark, sf0001))
    signed = F.when(F.col("is_add"), F.col("calls")).otherwise(-F.col("calls"))
    left = found.groupBy("w", "c", "m", "window_start").agg(F.sum(signed).alias("calls"))
    assert rows(left) == rows(rpc.rpc_minute_metrics(spark, sf0001), *left.columns)


def test_joined_window_metrics(spark, scratch):
    """Closed windows go to a table once, although the stream restarts after each file."""
    minute = lambda n: START + dt.timedelta(minutes=n)
    made, at = [], 0
    for n in range(40):  # one endpoint is called every minute, the other every third; each record comes twice
        for name in ["a", *["b"] * (n % 3 == 0)]:
            text = f"t={minute(n):%Y-%m-%d %H:%M:%S}&w={name}&c=c&r={n}.5&s={n % 2}"
            made += [("log", 0, at, minute(n), text)] * 2
            at += 1
    made.append(("log", 0, at, minute(40), "no call"))
    size = len(made) // 4 + 1
    table = f"joined_{os.path.basename(scratch).replace('-', '_')}"
    counts = []
    for n in range(4):
        spark.createDataFrame(made[n * size : (n + 1) * size], TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landed/{n}")
        lines = lambda: read_topic_files(spark, f"{scratch}/landed/*")
        write = lambda batch, number: append_batch(batch, table, "metrics", number)
        run_joined_metrics(lines(), lines(), write, f"{scratch}/checkpoint", delay="5 minutes").awaitTermination()
        counts.append(spark.table(table).count())
    assert 0 < counts[0] < counts[1] < counts[2] < counts[3]
    landed = f"{scratch}/tables/rpc_log.parquet"
    spark.createDataFrame(made, TOPIC_SCHEMA).write.parquet(landed)
    batch = rpc.joined_window_metrics(spark, f"{scratch}/tables")
    closed = batch.filter(F.col("end_time") <= F.lit(minute(34)))  # the newest call, less the delay
    assert rows(spark.table(table), *batch.columns) == rows(closed)


def test_messages_are_numbered_without_gaps(spark, sf0001, scratch):
    batch = publishing.topic_publisher(spark, sf0001, partitions=3)
    found = defaultdict(list)
    for r in batch.collect():
        found[r["out_topic"], r["out_part"]].append(r)
    for (_, part), own in found.items():
        own.sort(key=lambda r: r["out_offset"])
        assert [r["out_offset"] for r in own] == list(range(len(own)))
        assert {r["part_no"] % 3 for r in own} == {part}
        last = {}
        for r in own:  # a source partition keeps its order
            assert last.get((r["topic"], r["part_no"]), -1) < r["msg_offset"]
            last[r["topic"], r["part_no"]] = r["msg_offset"]
    key = ["topic", "part_no", "msg_offset", "out_topic", "value"]
    assert rows(batch.filter("source = 'method_log'"), *key) == rows(method.method_log_to_json(spark, sf0001), *key)
    stream = lambda lines, out, at: run_publisher(lines, publishing.event_messages, same_partition(3), out, at)
    out = feed(spark, sf0001, "envelopes", scratch, 4, stream)
    assert rows(read_published(spark, out)) == rows(batch.filter("source = 'envelopes'"))


def test_records_that_fill_a_gap_count_once(spark, scratch):
    """Offsets 2 to 4 land after 5, and some records twice."""
    batches = [[0, 1, 5], [2, 3, 4], [5, 1, 3, 3], [6, 0]]
    for n, offsets in enumerate(batches):
        made = [("log", 0, o, START + dt.timedelta(seconds=o), f"t=x&w=w{o % 2}&c=c&m=m") for o in offsets]
        spark.createDataFrame(made, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landed/{n}")
        run_endpoint_totals(read_topic_files(spark, f"{scratch}/landed/*"), f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert rows(read_endpoint_totals(spark, f"{scratch}/out"), "w", "calls") == [("w0", 4), ("w1", 3)]


@pytest.mark.parametrize("ranges", [1, 2, 8, 30])
def test_key_ranges_hold_each_row_once(spark, ranges):
    keys = [None, "", " ", "0", "007", "1", "10", "99999999999999999999999", "O'Neill", "é", "a", "A", "5", "50", "-1"]
    users = spark.createDataFrame([(k,) for k in keys], "userid string")
    conditions = key_ranges("userid", digit_bounds(ranges))
    assert len(conditions) == ranges
    found = [r[0] for c in conditions for r in users.filter(c).collect()]
    assert sorted(found, key=repr) == sorted(keys, key=repr)
