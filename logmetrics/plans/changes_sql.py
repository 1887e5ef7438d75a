"""DuckDB reference queries for :mod:`logmetrics.plans.changes`."""

from __future__ import annotations

from logmetrics.plans.sqlparts import measures, rpc_timed

PUBLISH_UPSERTS_SQL = """
SELECT change_seq,
       CAST(json_object('endpoint', endpoint, 'window_start', strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), 'calls', calls) AS VARCHAR) AS value
FROM metric_changes WHERE is_add
"""

METRIC_CHANGELOG_SQL = f"""
WITH {rpc_timed(['w', 'c', 'm', 'r', 's'])},
meas AS (SELECT {measures({'w': 'w', 'c': 'c', 'm': 'm'})} FROM timed),
arrived AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, arrival_ts) + INTERVAL 1 MINUTE AS published_at, w, c, m,
         time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, count(*) AS n
  FROM meas GROUP BY ALL),
totals AS (SELECT *, sum(n) OVER (PARTITION BY w, c, m, window_start ORDER BY published_at) AS calls FROM arrived)
SELECT published_at, true AS is_add, w, c, m, window_start, CAST(calls AS BIGINT) AS calls FROM totals
UNION ALL
SELECT published_at, false, w, c, m, window_start, CAST(calls - n AS BIGINT) FROM totals WHERE calls > n
"""
