"""Plan shape: no Python evaluation, pruned scans, pushed filters."""

from __future__ import annotations

import pytest

from logmetrics.plans import events, method, rpc


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [rpc.rpc_minute_metrics, rpc.sliding_day_calls, rpc.rpc_daily_outcomes, rpc.alert_outbox, method.method_traffic,
     events.envelope_validation],
)
def test_no_python_in_plan(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(rpc.rpc_minute_metrics(spark, sf0001))
    assert "ReadSchema: struct<topic:string,part_no:int,msg_offset:bigint,line:string>" in text
    assert "StringContains(line,t=)" in text


def test_minute_metrics_aggregates_partially_before_the_shuffle(spark, sf0001):
    text = plan_text(rpc.rpc_minute_metrics(spark, sf0001))
    assert "partial_count" in text
