"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("rpc_log", "method_log", "method_json", "envelopes", "order_events", "app_users", "season_lines", "cache_writes", "metric_changes")


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if hasattr(v, "as_tuple") or type(v).__name__ == "Decimal":
        return ("f", round(float(v), 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("v", v)


def rows(data) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in data), key=repr)


def assert_same(spark_df, tables_dir: str, sql: str, columns: list[str] | None = None) -> None:
    cols = columns or spark_df.columns
    got = rows(tuple(r) for r in spark_df.select(*cols).collect())
    want = rows(duck(tables_dir, f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})"))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
