"""Threshold rules, envelopes, late data and orders on small hand-built rows
(all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from logmetrics.operators import envelopes as E
from logmetrics.plans.rpc import with_lateness

TOPIC = "topic string, part_no int, msg_offset long, arrival_ts timestamp, line string"
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _env(spark, lines):
    raw = spark.createDataFrame([("ev", 0, i, T0, ln) for i, ln in enumerate(lines)], TOPIC)
    return E.decode_envelopes(raw)


def test_envelope_cases(spark):
    keys = "tid,uid,visit_url,visit_time"
    lines = [
        '{"businessUnit":"shop","protocolName":"active_users","version":"1","keys":"%s","data":"21\\t5\\t/online/logout\\t2026-03-02 10:00:05"}' % keys,
        '{"businessUnit":"shop","protocolName":"active_users","version":"1","keys":"%s","data":"20\\t5\\t/online/logout\\t2026-03-02 10:00:05"}' % keys,
        '{"businessUnit":"shop","protocolName":"active_users","version":"1","keys":"%s","data":"21\\t5\\t/online/logout\\t2026-03-02 10:00:05\\tX"}' % keys,
        '{"businessUnit":"shop","protocolName":"active_users","version":"1","keys":"%s,extra","data":"21\\t5\\t/online/logout\\t2026-03-02 10:00:05"}' % keys,
        '{"businessUnit":"shop","protocolName":"active_users","version":"1","keys":"tid,visit_url,visit_time","data":"21\\t/online/logout\\t2026-03-02 10:00:05\\t77"}',
        '{"businessUnit":"shop","protocolName":"active_users","version":"1","keys":"","data":""}',
        '{"businessUnit":"shop","protocolName":"active_users","version":"1","data":"1"}',
        '{"businessUnit":"shop","protocolName":"act',
        "   ",
    ]
    dec = _env(spark, lines)
    val = {r["msg_offset"]: (r["valid"], r["reason"], r["n_keys"], r["n_values"]) for r in E.validation(dec).collect()}
    assert val[0] == (True, None, 4, 4)
    assert val[2] == (True, None, 4, 5)
    assert val[3] == (False, "too_few_values", 5, 4)
    assert val[5] == (True, None, 0, 0)
    assert val[6][1] == "missing_field" and val[6][2] is None
    assert val[7][1] == "bad_json"
    assert 8 not in val  # blank lines are not records
    now = F.lit("2026-03-09 00:00:00").cast("timestamp")
    routed = {r["msg_offset"]: (r["value"], r["out_topic"]) for r in E.routed(dec, now).collect()}
    assert routed[0] == ("2026-03-09 00:00:00\t21\t5\t/online/logout\t2026-03-02 10:00:05", "shop_active_users_v1")
    assert routed[2][0].endswith("10:00:05")  # surplus cut
    assert routed[4][0] == "2026-03-09 00:00:00\t21\t/online/logout\t2026-03-02 10:00:05"
    assert routed[5][0] == "2026-03-09 00:00:00\t"
    logins = {r["msg_offset"]: r for r in E.login_rows(dec, now).collect()}
    assert set(logins) == {0, 2, 3}  # tid 20 not above 20; uid missing gives no row, surplus never read as uid
    assert logins[0]["uid"] == 5 and logins[0]["created_at"] == dt.datetime(2026, 3, 9)
    # valid plus rejected equals records
    assert E.validation(dec).count() == 8


def test_late_data_rule(spark):
    # one record per arrival, one-minute windows, 5 s delay: under the
    # arrival-order rule the 00:00:20 record is late once 00:01:10 was seen
    times = ["00:00:50", "00:00:51", "00:00:10", "00:01:10", "00:00:20", "00:00:30", "00:05:00"]
    rows = [("t", 0, i, T0 + dt.timedelta(seconds=i), dt.datetime.fromisoformat("2026-03-02T" + t)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "topic string, part_no int, msg_offset long, arrival_ts timestamp, event_time timestamp")
    marked = with_lateness(df.withColumns({"latency": F.lit(0.0), "failed": F.lit(False), "slow": F.lit(False)}), 5.0)
    late = [r["msg_offset"] for r in marked.filter("late").orderBy("msg_offset").collect()]
    assert late == [4, 5]


def test_json_records_must_be_one_object(spark):
    from logmetrics.operators.json_records import decode_json

    good = ['{"m":"a"}', ' \t{"m":"a"}\n', '{"m":"a","x":{"y":[1,2]}}']
    bad = ['{"m":"a"} {"m":"b"}', '{"m":"a"}x}', "{'m':'a'}", '{"m":"a"},{"m":"b"}', '[{"m":"a"}]', '{"m":', "", "7"]
    bad += ['{"m":"a"}]', '{"m":"a"}] text', '{"m":"a"}],[1', '{"m":"a"},5]']
    df = spark.createDataFrame([(i, line) for i, line in enumerate(good + bad)], "i int, line string")
    got = {r["i"]: r["reason"] for r in decode_json(df, "m string").collect()}
    assert [got[i] for i in range(len(got))] == [None] * len(good) + ["bad_json"] * len(bad)


def test_start_offsets_name_known_partitions():
    import json

    import pytest
    from logmetrics.sources.topics import kafka_offsets_json

    assert json.loads(kafka_offsets_json({("a", 1): 7}, {"a": 2}, "latest")) == {"a": {"0": -1, "1": 7}}
    for start in (("b", 0), ("a", 2)):
        with pytest.raises(ValueError):
            kafka_offsets_json({start: 1}, {"a": 2})


def test_cache_as_of_a_time(spark):
    from logmetrics.plans.keyvalue import latest_values

    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    writes = [(1, "a", "old", at(0), None), (2, "a", "new", at(5), None), (3, "b", "x", at(1), at(3)), (4, "c", "y", at(9), None)]
    df = spark.createDataFrame(writes, "seq long, cache_key string, cache_value string, written_at timestamp, expires_at timestamp")
    held = lambda minute: {r["cache_key"]: r["cache_value"] for r in latest_values(df, F.lit(at(minute))).collect()}
    assert held(2) == {"a": "old", "b": "x"}
    assert held(3) == {"a": "old"}  # expires at this very time
    assert held(9) == {"a": "new", "c": "y"}


def test_delimited_files_without_malformed_lines(spark, scratch):
    import os

    from logmetrics.plans.seasons import read_delimited

    path = os.path.join(scratch, "lines.csv")
    with open(path, "w") as f:
        f.write("2012-13,P1,70,1,30.5,1,2,3,4\n2012-13,P2,70,NA,30.5,1,2,3,4\n,P3,70,0,1,1,2,3,4\n")
    assert [(r["season"], r["player"]) for r in read_delimited(spark, path).collect()] == [("2012-13", "P1"), (None, "P3")]
