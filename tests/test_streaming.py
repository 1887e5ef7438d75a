"""Stream equals batch: the monitors fed in several micro-batches, with a
restart in between, end with the batch results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logmetrics.plans import rpc
from logmetrics.sources.topics import TOPIC_SCHEMA, read_topic_files
from logmetrics.streaming.monitor import ExactWatermarkMonitor, read_endpoint_totals, run_endpoint_totals, run_rpc_monitor


def _split_by_arrival(spark, tables_dir, out, parts=4, table="rpc_log"):
    """Land a topic table as several files in arrival order, one per micro-batch."""
    raw = spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))
    bounds = raw.select(F.percentile_approx(F.unix_micros("arrival_ts"), [i / parts for i in range(1, parts)]).alias("q")).first()["q"]
    edges = [None, *bounds, None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        part = raw
        if lo is not None:
            part = part.filter(F.unix_micros("arrival_ts") > lo)
        if hi is not None:
            part = part.filter(F.unix_micros("arrival_ts") <= hi)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, f"part={i:02d}"))
        # files are picked up in modification order
        os.utime(os.path.join(out, f"part={i:02d}"), (1_700_000_000 + i, 1_700_000_000 + i))
    return out


def _rows(df, cols):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_rpc_monitor_stream_equals_batch(spark, sf0001, scratch):
    land = _split_by_arrival(spark, sf0001, os.path.join(scratch, "landed"))
    files = [os.path.join(land, d) for d in sorted(os.listdir(land))]
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    # first run sees the first two files, the restarted run the rest
    stage = os.path.join(scratch, "stage")
    os.makedirs(stage)
    for f in files[:2]:
        os.symlink(f, os.path.join(stage, os.path.basename(f)))
    src = read_topic_files(spark, stage + "/*", max_files_per_trigger=1)
    run_rpc_monitor(src, out, ckpt).awaitTermination()
    for f in files[2:]:
        os.symlink(f, os.path.join(stage, os.path.basename(f)))
    src = read_topic_files(spark, stage + "/*", max_files_per_trigger=1)
    run_rpc_monitor(src, out, ckpt).awaitTermination()

    monitor = ExactWatermarkMonitor(spark, os.path.join(out, "metrics"), None, rpc.WCM)
    cols = ["window_start", "w", "c", "m", "calls", "failures", "slow"]
    assert _rows(monitor.metrics(), cols) == _rows(rpc.rpc_monitor(spark, sf0001), cols)

    counters = spark.read.parquet(os.path.join(out, "counters")).groupBy("counter").agg(F.sum("value").alias("value"))
    assert _rows(counters.filter("value > 0"), ["counter", "value"]) == _rows(rpc.rpc_daily_counters(spark, sf0001), ["counter", "value"])

    outbox = spark.read.parquet(os.path.join(out, "outbox"))
    errors = rpc.rpc_error_alerts(spark, sf0001)
    assert outbox.filter("rule = 'error'").count() == errors.count()
    assert outbox.select("alert_id").distinct().count() == outbox.count()


def test_method_monitor_stream_equals_batch(spark, sf0001, scratch):
    from logmetrics.plans import method
    from logmetrics.streaming.monitor import run_method_monitor

    land = _split_by_arrival(spark, sf0001, os.path.join(scratch, "landed"), parts=3, table="method_log")
    stage, out, ckpt = (os.path.join(scratch, x) for x in ("stage", "out", "ckpt"))
    os.makedirs(stage)
    parts = sorted(os.listdir(land))
    for some in (parts[:2], parts[2:]):  # the second run resumes
        for part in some:
            os.symlink(os.path.join(land, part), os.path.join(stage, part))
        run_method_monitor(read_topic_files(spark, stage + "/*", 1), out, ckpt, limits=(3, 2, 2)).awaitTermination()
    monitor = ExactWatermarkMonitor(spark, os.path.join(out, "metrics"), None, ["method"])
    cols = ["window_start", "method", "calls", "failures", "slow"]
    assert _rows(monitor.metrics(), cols) == _rows(method.method_monitor(spark, sf0001), cols)
    counters = spark.read.parquet(os.path.join(out, "counters")).groupBy("counter").agg(F.sum("value").alias("value"))
    assert _rows(counters, ["counter", "value"]) == _rows(method.method_daily_counters(spark, sf0001), ["counter", "value"])
    outbox = spark.read.parquet(os.path.join(out, "outbox"))
    batch = method.method_alert_outbox(spark, sf0001).filter("rule = 'timeout'")
    assert _rows(outbox.filter("rule = 'timeout' and method is null"), ["alert_id", "body"]) == _rows(batch, ["alert_id", "body"])
    assert outbox.filter("method is not null").count() > 0
    assert outbox.select("alert_id").distinct().count() == outbox.count()


def test_endpoint_totals_stream_resumes(spark, sf0001, scratch):
    land = _split_by_arrival(spark, sf0001, os.path.join(scratch, "landed"), parts=3)
    files = [os.path.join(land, d) for d in sorted(os.listdir(land))]
    stage = os.path.join(scratch, "stage")
    os.makedirs(stage)
    out, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    os.symlink(files[0], os.path.join(stage, os.path.basename(files[0])))
    run_endpoint_totals(read_topic_files(spark, stage + "/*", 1), out, ckpt).awaitTermination()
    for f in files[1:]:
        os.symlink(f, os.path.join(stage, os.path.basename(f)))
    run_endpoint_totals(read_topic_files(spark, stage + "/*", 1), out, ckpt).awaitTermination()
    got = _rows(read_endpoint_totals(spark, out), ["w", "c", "m", "calls"])
    assert got == _rows(rpc.endpoint_totals(spark, sf0001), ["w", "c", "m", "calls"])


def test_event_router_stream(spark, sf0001, scratch):
    from logmetrics.plans import events
    from logmetrics.streaming.routing import run_event_router

    land = _split_by_arrival(spark, sf0001, os.path.join(scratch, "env"), parts=3, table="envelopes")
    out, ckpt = os.path.join(scratch, "router"), os.path.join(scratch, "ckpt")
    now = "2026-03-09 00:00:00"
    run_event_router(read_topic_files(spark, land + "/*", 1), out, ckpt, now=now).awaitTermination()
    routed = spark.read.parquet(os.path.join(out, "routed"))
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    logins = spark.read.parquet(os.path.join(out, "logins"))
    cols = ["topic", "part_no", "msg_offset", "value", "out_topic"]
    assert _rows(routed, cols) == _rows(events.routed_envelopes(spark, sf0001, now=now), cols)
    assert routed.count() + rejects.count() == events.envelope_validation(spark, sf0001).count()
    assert logins.count() == events.login_events(spark, sf0001, now=now).count()


@pytest.mark.parametrize("parts", [2, 5])
def test_method_traffic_stream_equals_batch(spark, sf0001, scratch, parts):
    from logmetrics.plans.method import method_traffic
    from logmetrics.streaming.routing import read_method_traffic, run_method_traffic

    land = _split_by_arrival(spark, sf0001, os.path.join(scratch, "mj"), parts=parts, table="method_json")
    out, ckpt = os.path.join(scratch, "traffic"), os.path.join(scratch, "ckpt")
    run_method_traffic(read_topic_files(spark, land + "/*", 1), out, ckpt).awaitTermination()
    cols = ["m", "window_start", "number"]
    key = lambda df: sorted(map(repr, df.select(*cols).collect()))
    assert key(read_method_traffic(spark, out)) == key(method_traffic(spark, sf0001))


def test_lagging_partition_and_replay_are_counted_once(spark, scratch):
    """Made-up calls: partition 1 is hours behind partition 0, and a batch repeats records."""
    line = "t=2026-03-02 10:00:00&w=a&c=b&m=c&r=5&s=1"
    row = lambda part, offset, hour: ("log", part, offset, dt.datetime(2026, 3, 2, hour), line)
    batches = [[row(0, 0, 15), row(0, 1, 15), row(0, 1, 15)], [row(1, 0, 10), row(0, 1, 15), row(1, 1, 10)], [row(1, 1, 10), row(0, 2, 16)]]
    land, out, ckpt = (os.path.join(scratch, x) for x in ("land", "out", "ckpt"))
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(land, str(n)))
        run_endpoint_totals(read_topic_files(spark, land + "/*", 1), out, ckpt).awaitTermination()
    assert [tuple(r) for r in read_endpoint_totals(spark, out).collect()] == [("a", "b", "c", 5)]
