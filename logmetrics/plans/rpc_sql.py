"""DuckDB reference queries for the RPC log jobs of :mod:`logmetrics.plans.rpc`,
over views named after the tables."""

from __future__ import annotations

from logmetrics.plans.sqlparts import RPC_FIELDS_SQL_COLUMNS, int_or_zero, is_log_line, kv, log_time, measures, records, rpc_timed

_WCM = {"w": "w", "c": "c", "m": "m"}
_MEAS = f"meas AS (SELECT {measures(_WCM)} FROM timed)"
_MEAS_CTE = f"WITH {rpc_timed(['w', 'c', 'm', 'r', 's'])}, {_MEAS}"

RPC_LOG_FIELDS_SQL = f"""
WITH {rpc_timed(RPC_FIELDS_SQL_COLUMNS)}
SELECT topic, part_no, msg_offset, event_time, {', '.join('"' + c + '"' for c in RPC_FIELDS_SQL_COLUMNS)} FROM timed
"""

RPC_CALL_MEASURES_SQL = f"""
{_MEAS_CTE}
SELECT topic, part_no, msg_offset, event_time, w, c, m, latency, failed, slow FROM meas
"""

RPC_MINUTE_METRICS_SQL = f"""
{_MEAS_CTE}
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       w, c, m, count(*) AS calls, avg(latency) AS avg_latency,
       count(*) FILTER (WHERE failed) AS failures, count(*) FILTER (WHERE slow) AS slow
FROM meas GROUP BY ALL
"""

FWCM_MINUTE_METRICS_SQL = f"""
WITH {rpc_timed(['f', 'w', 'c', 'm', 'r', 's'])},
meas AS (SELECT {measures({'f': 'f', **_WCM})} FROM timed)
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       f, w, c, m, count(*) AS calls, avg(latency) AS avg_latency,
       count(*) FILTER (WHERE failed) AS failures, count(*) FILTER (WHERE slow) AS slow
FROM meas GROUP BY ALL
"""

ENDPOINT_DAILY_METRICS_SQL = f"""
{_MEAS_CTE}
SELECT CAST(event_time AS DATE) AS day, w, c, m, count(*) AS calls, avg(latency) AS avg_latency,
       count(*) FILTER (WHERE failed) AS failures, count(*) FILTER (WHERE slow) AS slow
FROM meas GROUP BY ALL
"""

GLOBAL_MINUTE_TOTALS_SQL = f"""
{_MEAS_CTE}
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS calls, avg(latency) AS avg_latency,
       count(*) FILTER (WHERE failed) AS failures, count(*) FILTER (WHERE slow) AS slow
FROM meas GROUP BY ALL
"""

SLIDING_MINUTE_METRICS_SQL = f"""
{_MEAS_CTE},
win AS (SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) - INTERVAL 30 SECOND * k AS window_start
        FROM meas, (VALUES (0), (1)) AS ks(k))
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, w, c, m, count(*) AS calls,
       avg(latency) AS avg_latency, count(*) FILTER (WHERE failed) AS failures, count(*) FILTER (WHERE slow) AS slow
FROM win GROUP BY ALL
"""

SLIDING_DAY_CALLS_SQL = f"""
{_MEAS_CTE},
win AS (SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) - INTERVAL 1 HOUR * k AS window_start
        FROM meas, range(24) AS ks(k))
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, w, count(*) AS calls,
       count(*) FILTER (WHERE failed) AS failures
FROM win GROUP BY ALL
"""

RPC_DAILY_OUTCOMES_SQL = f"""
WITH {rpc_timed(['w', 'c', 'm', 's'])},
d AS (SELECT CAST(event_time AS DATE) AS day, coalesce(w, 'w') AS w, coalesce(c, 'c') AS c, coalesce(m, 'm') AS m,
             coalesce(s = '1', false) AS ok FROM timed)
SELECT 'all' AS level, day, NULL AS w, NULL AS c, NULL AS m, count(*) FILTER (WHERE ok) AS successes, count(*) FILTER (WHERE NOT ok) AS failures FROM d GROUP BY day
UNION ALL
SELECT 'w', day, w, NULL, NULL, count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM d GROUP BY day, w
UNION ALL
SELECT 'wcm', day, w, c, m, count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM d GROUP BY day, w, c, m
"""

_BUCKET = f"CASE WHEN {int_or_zero()} BETWEEN 0 AND 999 THEN 1 WHEN {int_or_zero()} BETWEEN 1000 AND 4999 THEN 2 ELSE 3 END"

RPC_LATENCY_HISTOGRAM_SQL = f"""
WITH {rpc_timed(['w', 'c', 'm', 'r'])}
SELECT CAST(event_time AS DATE) AS day, coalesce(w, 'w') AS w, coalesce(c, 'c') AS c, coalesce(m, 'm') AS m,
       {_BUCKET} AS bucket, count(*) AS calls
FROM timed GROUP BY ALL
"""

DAILY_HOST_COUNTS_SQL = f"""
WITH {rpc_timed(['hostname'])},
p AS (SELECT CAST(event_time AS DATE) AS day,
             CASE WHEN starts_with(hostname, 'api-a1') THEN 'api-a1' WHEN starts_with(hostname, 'api-a2') THEN 'api-a2'
                  WHEN starts_with(hostname, 'api-b1') THEN 'api-b1' WHEN starts_with(hostname, 'api-b2') THEN 'api-b2'
                  WHEN starts_with(hostname, 'api-b3') THEN 'api-b3' WHEN starts_with(hostname, 'edge7') THEN 'edge7' END AS prefix
      FROM timed)
SELECT day, prefix, count(*) AS calls FROM p WHERE prefix IS NOT NULL GROUP BY ALL
"""

RPC_ERROR_ALERTS_SQL = f"""
WITH {rpc_timed(['w', 'c', 'm', 'logid', 's', 'err_no', 'msg', 'hostname'])}
SELECT topic, part_no, msg_offset, event_time, coalesce(w, 'w') AS w, coalesce(c, 'c') AS c, coalesce(m, 'm') AS m,
       coalesce(logid, '') AS logid, err_no, coalesce(msg, '') AS msg, coalesce(hostname, '') AS hostname
FROM timed WHERE coalesce(s, '0') = '0' AND err_no = '500'
"""

RPC_THRESHOLD_ALERTS_SQL = f"""
WITH mm AS ({RPC_MINUTE_METRICS_SQL})
SELECT window_start, window_end, w, c, m, calls, failures, slow, avg_latency,
       CASE WHEN calls >= 3000 THEN 'calls' WHEN failures >= 100 THEN 'failures' WHEN slow >= 100 THEN 'slow' END AS reason
FROM mm WHERE calls >= 3000 OR failures >= 100 OR slow >= 100
"""

JOINED_WINDOW_METRICS_SQL = f"""
WITH mm AS ({RPC_MINUTE_METRICS_SQL})
SELECT window_start AS from_time, window_end AS end_time, w, c, m, w || ',' || c || ',' || m AS wcm,
       calls AS call_count, failures AS fail_count, avg_latency AS avg_time FROM mm
"""

TABLE_WINDOW_METRICS_SQL = f"""
WITH mm AS ({RPC_MINUTE_METRICS_SQL})
SELECT strftime(window_start, '%Y-%m-%d %H:%M') AS from_time, strftime(window_end, '%Y-%m-%d %H:%M') AS end_time,
       w || ',' || c || ',' || m AS wcm, calls AS total_count, avg_latency AS avg_time, failures AS fail_count,
       slow AS over_time_count FROM mm
"""

_HOST_ROWS = f"""
WITH {rpc_timed(['w', 'c', 'm', 'hostname', 'r'])},
h AS (SELECT event_time, coalesce(w, 'w') || '->' || coalesce(c, 'c') || '->' || coalesce(m, 'm') AS label,
             coalesce(hostname, '') AS host, {int_or_zero()} AS latency FROM timed)
"""

HOST_LATENCY_LOCAL_DAY_SQL = f"""
{_HOST_ROWS}
SELECT label, host, CAST(event_time + INTERVAL 8 HOUR AS DATE) AS local_day, avg(latency) AS avg_latency, count(*) AS total_num
FROM h GROUP BY ALL
"""

SQL_HOST_MONITOR_SQL = f"""
{_HOST_ROWS}
SELECT label, host, avg(latency) AS avg_latency, count(*) AS total_num,
       time_bucket(INTERVAL 1 MINUTE, event_time) AS start_time,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS end_time
FROM h GROUP BY label, host, start_time, end_time
"""

HOURLY_HOST_MONITOR_SQL = f"""
WITH s AS ({SQL_HOST_MONITOR_SQL})
SELECT *, strftime(start_time, '%Y-%m-%d--%H') AS hour_label FROM s
"""

_LINES = (
    f"rec AS ({records('rpc_log')}), "
    f"lines AS (SELECT topic, part_no, msg_offset, arrival_ts, coalesce({kv('w')}, 'w') AS w, coalesce({kv('c')}, 'c') AS c, "
    f"coalesce({kv('m')}, 'm') AS m, {kv('s')} AS s, {kv('t')} AS t FROM rec WHERE {is_log_line()})"
)

ARRIVAL_CALL_COUNTS_SQL = f"""
WITH {_LINES}
SELECT time_bucket(INTERVAL 30 SECOND, CAST(arrival_ts AS TIMESTAMP)) + INTERVAL 30 SECOND AS window_end, w, c, m,
       count(*) AS calls, count(*) FILTER (WHERE coalesce(s, '0') = '0') AS failures
FROM lines GROUP BY ALL
"""

ENDPOINT_TOTALS_SQL = f"""
WITH {_LINES}
SELECT w, c, m, count(*) AS calls FROM lines GROUP BY ALL
"""

RUNNING_ENDPOINT_COUNTS_SQL = f"""
WITH {_LINES}
SELECT topic, part_no, msg_offset, w, c, m,
       row_number() OVER (PARTITION BY w, c, m ORDER BY arrival_ts, topic, part_no, msg_offset) AS running_count
FROM lines
"""

EXPIRING_ENDPOINT_COUNTS_SQL = f"""
WITH {_LINES},
g AS (SELECT *, CASE WHEN arrival_ts - lag(arrival_ts) OVER k >= INTERVAL 3 MINUTE THEN 1 ELSE 0 END AS gap
      FROM lines WINDOW k AS (PARTITION BY w, c, m ORDER BY arrival_ts, topic, part_no, msg_offset)),
r AS (SELECT *, sum(gap) OVER (PARTITION BY w, c, m ORDER BY arrival_ts, topic, part_no, msg_offset ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT topic, part_no, msg_offset, w, c, m,
       row_number() OVER (PARTITION BY w, c, m, run ORDER BY arrival_ts, topic, part_no, msg_offset) AS running_count
FROM r
"""

LOCAL_TIME_EPOCHS_SQL = f"""
WITH {_LINES},
e AS (SELECT topic, part_no, msg_offset, t, {log_time('t')} - INTERVAL 8 HOUR AS ts FROM lines)
SELECT topic, part_no, msg_offset, t, epoch_ms(ts) AS epoch_ms, CAST(epoch(ts) AS BIGINT) AS epoch_s FROM e
"""

_LATE = f"""
{_MEAS_CTE},
o AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
             max(event_time) OVER (ORDER BY arrival_ts, topic, part_no, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
      FROM meas),
l AS (SELECT *, coalesce(watermark >= window_start + INTERVAL 1 MINUTE, false) AS late FROM o)
"""

LATE_ROWS_AUDIT_SQL = f"""
{_LATE}
SELECT topic, part_no, msg_offset, arrival_ts, event_time, window_start, watermark FROM l WHERE late
"""

RPC_MONITOR_SQL = f"""
{_LATE}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, w, c, m, count(*) AS calls,
       avg(latency) AS avg_latency, count(*) FILTER (WHERE failed) AS failures, count(*) FILTER (WHERE slow) AS slow
FROM l WHERE NOT late GROUP BY ALL
"""

REPLAY_FROM_OFFSETS_SQL = f"""
{records('rpc_log')}
"""

RPC_DAILY_COUNTERS_SQL = f"""
WITH o AS ({RPC_DAILY_OUTCOMES_SQL}), h AS ({RPC_LATENCY_HISTOGRAM_SQL}), p AS ({DAILY_HOST_COUNTS_SQL}),
inc AS (
  SELECT CASE level WHEN 'all' THEN 'svc_success-' || strftime(day, '%Y-%m-%d')
                    WHEN 'w' THEN w || '-success-' || strftime(day, '%Y-%m-%d')
                    ELSE w || '-' || c || '-' || m || '-success-' || strftime(day, '%Y-%m-%d') END AS counter, successes AS value FROM o
  UNION ALL
  SELECT CASE level WHEN 'all' THEN 'svc_fail-' || strftime(day, '%Y-%m-%d')
                    WHEN 'w' THEN w || '-fail-' || strftime(day, '%Y-%m-%d')
                    ELSE w || '-' || c || '-' || m || '-fail-' || strftime(day, '%Y-%m-%d') END, failures FROM o
  UNION ALL
  SELECT w || '-' || c || '-' || m || '-' || strftime(day, '%Y-%m-%d') || '-time' || bucket, calls FROM h
  UNION ALL
  SELECT 'svc-' || prefix || '-' || strftime(day, '%Y-%m-%d'), calls FROM p)
SELECT counter, CAST(sum(value) AS BIGINT) AS value FROM inc GROUP BY counter HAVING sum(value) > 0
"""

ENDPOINT_LATENCY_PERCENTILES_SQL = f"""
{_MEAS_CTE}
SELECT CAST(event_time AS DATE) AS day, w, c, m, count(*) AS calls, quantile_disc(latency, 0.5) AS p50,
       quantile_disc(latency, 0.95) AS p95, quantile_disc(latency, 0.99) AS p99, max(latency) AS max_latency
FROM meas GROUP BY ALL
"""
