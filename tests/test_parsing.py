"""Edge cases of field parsing, time parsing and call measures, on small rows
built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logmetrics.functions.kv import kv_field
from logmetrics.functions.times import log_time
from logmetrics.functions.values import finite_double_or_zero, int_or_zero, latency_bucket
from logmetrics.operators.logs import call_measures, classify_log_records, log_records, strip_prefix


def model_fields(line: str) -> dict[str, str]:
    """Plain-Python statement of the field rule: split on '&' then '=',
    trailing empty pieces dropped, one piece k means k=k, two mean k=v,
    anything else nothing; later tokens win."""
    out: dict[str, str] = {}
    tokens = line.split("&")
    while tokens and tokens[-1] == "":
        tokens.pop()
    for tok in tokens:
        parts = tok.split("=")
        while parts and parts[-1] == "":
            parts.pop()
        if tok == "":
            parts = [""]
        if len(parts) == 1:
            out[parts[0]] = parts[0]
        elif len(parts) == 2:
            out[parts[0]] = parts[1]
    return out


CASES = [
    ("a=1&b=2", {"a": "1", "b": "2"}),
    ("a=", {"a": "a"}),
    ("a", {"a": "a"}),
    ("a==", {"a": "a"}),
    ("a=1=", {"a": "1"}),
    ("a=1=2", {}),
    ("a==1", {}),
    ("=", {}),
    ("a=1&a=2", {"a": "2"}),
    ("a=1&a=2=3", {"a": "1"}),
    ("a=1&&b=2", {"a": "1", "b": "2"}),
    ("a=x%20y", {"a": "x%20y"}),
    ("note=a=b&a=3", {"a": "3"}),
    ("b=1&a=2&", {"a": "2", "b": "1"}),
]


@pytest.mark.parametrize("line,expected", CASES)
def test_field_rule(spark, line, expected):
    row = spark.createDataFrame([(line,)], "line string").select(*[kv_field("line", k).alias(k) for k in ("a", "b")]).first()
    for k in ("a", "b"):
        assert row[k] == expected.get(k), (line, k)
        assert model_fields(line).get(k) == expected.get(k)


def test_field_rule_matches_model_on_random_lines(spark):
    import random

    rnd = random.Random(7)
    alphabet = ["a", "b", "=", "&", "x", "1", ""]
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(3000)]
    got = spark.createDataFrame([(ln,) for ln in lines], "line string").select(
        "line", kv_field("line", "a").alias("a"), kv_field("line", "b").alias("b")
    ).collect()
    for r in got:
        m = model_fields(r["line"])
        assert (r["a"], r["b"]) == (m.get("a"), m.get("b")), r["line"]


def test_log_time_is_strict(spark):
    texts = ["2026-03-02 10:00:05", "2026-02-30 10:00:00", "2026-03-02 25:00:00", "2026-03-02", "2026/03/02 10:00:00",
             "1772500000", "2026-03-02T10:00:00", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(log_time(F.col("t")).alias("ts")).collect()
    assert rows[0]["ts"] == dt.datetime(2026, 3, 2, 10, 0, 5)
    assert all(r["ts"] is None for r in rows[1:])


def test_measures_table(spark):
    # r, s -> latency, slow, failed, bucket (integer reading)
    rows = [("999", "1"), ("1000", "0"), ("5000", None), ("5000.5", "2"), ("-1", "1"), ("abc", "s"),
            (" 26 ", "1"), ("1e3", "1"), ("NaN", "1"), ("Infinity", "1"), ("12ms", "1"), ("", "1")]
    df = spark.createDataFrame(rows, "r string, s string")
    out = call_measures(df.withColumn("w", F.lit(None).cast("string")), {"w": "w"}).select(
        "w", "latency", "slow", "failed", latency_bucket(int_or_zero(F.col("r"))).alias("bucket")
    ).collect()
    assert [r["latency"] for r in out] == [999.0, 1000.0, 5000.0, 5000.5, -1.0, 0.0, 26.0, 1000.0, 0.0, 0.0, 0.0, 0.0]
    assert [r["slow"] for r in out][:5] == [False, False, True, True, False]
    assert [r["failed"] for r in out][:6] == [False, True, True, False, False, False]
    assert [r["bucket"] for r in out][:6] == [1, 2, 3, 1, 3, 1]
    assert {r["w"] for r in out} == {"w"}


def test_strip_prefix_and_marker(spark):
    df = spark.createDataFrame([("INFO attempt=2 - t=2026-03-02 10:00:00&method=q",)], "line string")
    # "attempt=2" already contains the marker, so the body starts inside it and
    # its time token "t=2 - t=..." has three pieces: the line has no valid time
    body = df.select(strip_prefix(F.col("line")).alias("b")).first()["b"]
    assert body == "t=2 - t=2026-03-02 10:00:00&method=q"
    assert df.select(kv_field(strip_prefix(F.col("line")), "t").alias("t")).first()["t"] is None
    clean = spark.createDataFrame([("2026-03-02 10:00:00,001 INFO [x] - t=2026-03-02 10:00:00&method=q",)], "line string")
    assert clean.select(strip_prefix(F.col("line")).alias("b")).first()["b"] == "t=2026-03-02 10:00:00&method=q"


def test_reject_reasons(spark):
    rows = [("a", 0, 1, dt.datetime(2026, 3, 2), "   "), ("a", 0, 2, dt.datetime(2026, 3, 2), "java.lang.Error"),
            ("a", 0, 3, dt.datetime(2026, 3, 2), "w=x&host=y"), ("a", 0, 4, dt.datetime(2026, 3, 2), "t=2026-02-30 00:00:00&w=x"),
            ("a", 0, 5, dt.datetime(2026, 3, 2), "t=2026-03-02 00:00:01&w=x"), ("a", 0, 5, dt.datetime(2026, 3, 2), "t=2026-03-02 00:00:01&w=x")]
    raw = spark.createDataFrame(rows, "topic string, part_no int, msg_offset long, arrival_ts timestamp, line string")
    reasons = {r["msg_offset"]: r["reason"] for r in classify_log_records(raw, ["w"]).collect()}
    assert reasons == {1: "blank", 2: "no_marker", 3: "missing_time", 4: "bad_time", 5: None}
    assert log_records(raw, ["w"]).count() == 1


def test_finite_double(spark):
    vals = ["+5", ".5", "5.", "1e999", "-0", "1d", "0x10"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "r string").select(finite_double_or_zero("r")).collect()]
    assert got == [5.0, 0.5, 5.0, 0.0, -0.0, 0.0, 0.0]
