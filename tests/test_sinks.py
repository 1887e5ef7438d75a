"""Sinks: round trips, and replaying a batch leaves targets unchanged."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logmetrics.plans import rpc, seasons
from logmetrics.sinks.counters import CounterTable
from logmetrics.sinks.files import write_delimited, write_hourly, write_partitioned_by_topic
from logmetrics.sinks.jdbc import TransactionalInsert
from logmetrics.sinks.outbox import append_outbox
from logmetrics.sinks.tables import append_batch, append_table


def test_counter_replay_is_idempotent(spark, scratch):
    table = CounterTable(spark, os.path.join(scratch, "counters"))
    inc = spark.createDataFrame([("a", 2), ("b", 1), ("a", 1)], "counter string, value long")
    table.add(inc, 0)
    table.add(inc, 0)  # replay of batch 0
    table.add(spark.createDataFrame([("a", 4)], "counter string, value long"), 1)
    assert {r["counter"]: r["value"] for r in table.read().collect()} == {"a": 7, "b": 1}


def test_outbox_replay_adds_nothing(spark, sf0001, scratch):
    alerts = rpc.alert_outbox(spark, sf0001)
    path = os.path.join(scratch, "outbox")
    n = append_outbox(alerts, path)
    assert n == alerts.count() > 0
    assert append_outbox(alerts, path) == 0
    back = spark.read.parquet(path)
    assert back.count() == n and back.select("alert_id").distinct().count() == n
    body = back.filter("rule = 'error'").first()["body"]
    assert body.startswith("<h3>") and "<script" not in body


def test_exactly_once_insert_survives_replays(spark, sf0001):
    url = "jdbc:derby:memory:exactly_once;create=true"
    sink = TransactionalInsert(spark, url, "LOG_RECORDS", {"topic": "VARCHAR(64)", "part_no": "INT", "msg_offset": "BIGINT", "value": "VARCHAR(8000)"})
    recs = rpc.exactly_once_insert(spark, sf0001).select("topic", "part_no", "msg_offset", "value")
    a = recs.filter("part_no < 4")
    b = recs.filter("part_no >= 4")
    sink.write_batch(a, 0)
    sink.write_batch(a, 0)  # replay after a failure
    sink.write_batch(b, 1)
    sink.write_batch(b, 1)
    back = sink.read()
    assert back.count() == recs.count()
    assert back.select("topic", "part_no", "msg_offset").distinct().count() == recs.count()
    assert back.filter(F.col("insert_time").isNull()).count() == 0


def test_hourly_folders_round_trip(spark, sf0001, scratch):
    rows = rpc.hourly_host_monitor(spark, sf0001)
    path = os.path.join(scratch, "hourly")
    write_hourly(rows, path)
    folders = [d for d in os.listdir(path) if d.startswith("hour_label=")]
    assert folders and all(len(d.split("=", 1)[1]) == len("2026-03-02--09") for d in folders)
    back = spark.read.parquet(path)
    assert back.count() == rows.count()
    bad = back.filter(F.date_format("start_time", "yyyy-MM-dd--HH") != F.col("hour_label")).count()
    assert bad == 0


def test_catalog_table_and_csv_export(spark, sf0001, scratch):
    metrics = rpc.table_window_metrics(spark, sf0001)
    append_table(metrics, "window_metrics", database="logmetrics_test")
    assert spark.table("logmetrics_test.window_metrics").count() == metrics.count()
    top = seasons.player_ranking(spark, sf0001)
    out = os.path.join(scratch, "ranking")
    write_delimited(top, out)
    back = spark.read.option("header", True).csv(out)
    assert back.count() == top.count() <= 3


def test_table_append_can_be_repeated(spark):
    batch = lambda *values: spark.createDataFrame([(v, str(v)) for v in values], "n int, text string")
    write = lambda df, job, number: append_batch(df, "repeated", job, number, database="logmetrics_test")
    assert write(batch(1, 2), "it's hourly", 0)
    assert not write(batch(1, 2), "it's hourly", 0)
    assert write(batch(3).select("text", "n"), "it's hourly", 1)  # columns go by name
    assert write(batch(1), "daily", 0)  # another job's batches are its own
    write(batch(), "daily", 1)
    write(batch(), "daily", 1)
    found = spark.table("logmetrics_test.repeated").select("job", "batch_id", "n", "text").collect()
    assert sorted(map(tuple, found)) == [("daily", 0, 1, "1"), ("it's hourly", 0, 1, "1"), ("it's hourly", 0, 2, "2"), ("it's hourly", 1, 3, "3")]


def test_topic_folders(spark, sf0001, scratch):
    from logmetrics.plans import events

    routed = events.routed_envelopes(spark, sf0001, now="2026-03-09 00:00:00")
    path = os.path.join(scratch, "topics")
    write_partitioned_by_topic(routed, path)
    back = spark.read.json(path)
    assert back.count() == routed.count()
    assert back.select("out_topic").distinct().count() == routed.select("out_topic").distinct().count()


def test_event_tables(spark, sf0001, scratch):
    from logmetrics.plans import events
    from logmetrics.sinks.warehouse import write_event_tables

    values = events.event_warehouse_load(spark, sf0001)
    paths = write_event_tables(values, os.path.join(scratch, "warehouse"))
    held = sum(spark.read.parquet(p).count() for p in paths.values())
    assert held == values.select("topic", "part_no", "msg_offset").distinct().count()
    (path,) = [p for (_, table), p in paths.items() if table == "active_users_v1"][:1]
    assert {"record", "tid", "uid", "visit_url"} <= set(spark.read.parquet(path).columns)
