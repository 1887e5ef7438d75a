"""Tables and functions known to SQL text."""

from __future__ import annotations

import pytest

from logmetrics.functions.sql import register_functions
from logmetrics.sources.topics import name_table


def test_topic_named_in_a_database(spark, scratch):
    for folder, n in (("first", 3), ("second", 5)):
        spark.range(n).write.parquet(f"{scratch}/{folder}/calls.parquet")
    first = name_table(spark, f"{scratch}/first", "calls", "logmetrics_names")
    assert name_table(spark, f"{scratch}/second", "calls", "logmetrics_names").count() == 5
    assert first.count() == 3  # what was read before stays as it was
    assert spark.sql("SELECT count(*) FROM logmetrics_names.calls").first()[0] == 5


@pytest.mark.parametrize(
    "call, expected",
    [
        ("window_label(TIMESTAMP'2026-03-02 23:30:10Z', 'Asia/Shanghai')", "2026-03-03 07:30"),
        ("string(window_start(TIMESTAMP'1969-12-31 23:59:30Z', 60))", "1969-12-31 23:59:00"),
        ("string(window_start(NULL, 60))", None),
    ],
)
def test_window_functions(spark, call, expected):
    register_functions(spark)
    assert spark.sql(f"SELECT {call}").first()[0] == expected
