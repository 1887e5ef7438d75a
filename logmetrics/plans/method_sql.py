"""DuckDB reference queries for :mod:`logmetrics.plans.method`."""

from __future__ import annotations

from logmetrics.plans.rpc_sql import RPC_ERROR_ALERTS_SQL, RPC_THRESHOLD_ALERTS_SQL
from logmetrics.plans.sqlparts import METHOD_FIELDS_SQL_COLUMNS, int_or_zero, is_log_line, kv, latency, log_time, method_timed, records

_COLS = ", ".join('"' + c + '"' for c in METHOD_FIELDS_SQL_COLUMNS)

METHOD_LOG_FIELDS_SQL = f"""
WITH {method_timed(METHOD_FIELDS_SQL_COLUMNS)}
SELECT topic, part_no, msg_offset, event_time, {_COLS} FROM timed
"""

_MEAS = f"""
WITH {method_timed(['method', 'r', 's'])},
meas AS (SELECT topic, part_no, msg_offset, arrival_ts, event_time, coalesce(method, 'method') AS method,
                {latency()} AS latency, coalesce(s, '0') = '0' AS failed, {latency()} >= 5000 AS slow FROM timed)
"""

METHOD_MINUTE_METRICS_SQL = f"""
{_MEAS}
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end, method,
       count(*) AS calls, avg(latency) AS avg_latency, count(*) FILTER (WHERE failed) AS failures,
       count(*) FILTER (WHERE slow) AS slow
FROM meas GROUP BY ALL
"""

METHOD_MONITOR_SQL = f"""
{_MEAS},
o AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
             max(event_time) OVER (ORDER BY arrival_ts, topic, part_no, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM meas)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, method, count(*) AS calls,
       avg(latency) AS avg_latency, count(*) FILTER (WHERE failed) AS failures, count(*) FILTER (WHERE slow) AS slow
FROM o WHERE NOT coalesce(prior - INTERVAL 5 SECOND >= window_start + INTERVAL 1 MINUTE, false) GROUP BY ALL
"""

METHOD_DAILY_OUTCOMES_SQL = f"""
WITH {method_timed(['method', 's'])},
d AS (SELECT CAST(event_time AS DATE) AS day, coalesce(method, 'm') AS method, coalesce(s = '1', false) AS ok FROM timed)
SELECT 'all' AS level, day, NULL AS method, count(*) FILTER (WHERE ok) AS successes, count(*) FILTER (WHERE NOT ok) AS failures FROM d GROUP BY day
UNION ALL
SELECT 'method', day, method, count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM d GROUP BY day, method
"""

METHOD_LATENCY_HISTOGRAM_SQL = f"""
WITH {method_timed(['method', 'r'])}
SELECT CAST(event_time AS DATE) AS day, coalesce(method, 'm') AS method,
       CASE WHEN {int_or_zero()} BETWEEN 0 AND 999 THEN 1 WHEN {int_or_zero()} BETWEEN 1000 AND 4999 THEN 2 ELSE 3 END AS bucket,
       count(*) AS calls
FROM timed GROUP BY ALL
"""

METHOD_DAILY_COUNTERS_SQL = f"""
WITH o AS ({METHOD_DAILY_OUTCOMES_SQL}), h AS ({METHOD_LATENCY_HISTOGRAM_SQL}),
inc AS (
  SELECT CASE WHEN level = 'all' THEN 'api_success-' || strftime(day, '%Y-%m-%d') ELSE method || '-success-' || strftime(day, '%Y-%m-%d') END AS counter, successes AS value FROM o
  UNION ALL
  SELECT CASE WHEN level = 'all' THEN 'api_fail-' || strftime(day, '%Y-%m-%d') ELSE method || '-fail-' || strftime(day, '%Y-%m-%d') END, failures FROM o
  UNION ALL
  SELECT method || '-' || strftime(day, '%Y-%m-%d') || '-time' || bucket, calls FROM h)
SELECT counter, CAST(sum(value) AS BIGINT) AS value FROM inc GROUP BY counter HAVING sum(value) > 0
"""

METHOD_TIMEOUT_ALERTS_SQL = f"""
WITH {method_timed(['algorithms', 'id', 'err_msg'])}
SELECT topic, part_no, msg_offset, event_time, algorithms, coalesce(id, '') AS id, coalesce(err_msg, '') AS err_msg
FROM timed WHERE algorithms IS NOT NULL
"""

TIMEOUT_AUDIT_ROWS_SQL = f"""
WITH {method_timed(['algorithms', 'id', 'err_msg', 's', 'r', 'method'])}
SELECT topic, part_no, msg_offset, t AS time, algorithms AS function_mark,
       CASE WHEN regexp_full_match(coalesce(s, '0'), '[+-]?[0-9]+') THEN TRY_CAST(coalesce(s, '0') AS INTEGER) END AS is_success,
       CASE WHEN regexp_full_match(r, '[+-]?[0-9]+') THEN TRY_CAST(r AS INTEGER) END AS response_time,
       coalesce(id, '') AS work_name, coalesce(err_msg, '') AS alarm_reason, 0 AS type, 'data-app-tob' AS f,
       'tob_tag' AS c, coalesce(method, 'm') AS m
FROM timed WHERE algorithms IS NOT NULL
"""

METHOD_THRESHOLD_ALERTS_SQL = f"""
WITH mm AS ({METHOD_MINUTE_METRICS_SQL})
SELECT window_start, window_end, method, calls, failures, slow, avg_latency,
       CASE WHEN calls >= 5000 THEN 'calls' WHEN failures >= 100 THEN 'failures' WHEN slow >= 200 THEN 'slow' END AS reason
FROM mm WHERE calls >= 5000 OR failures >= 100 OR slow >= 200
"""

_JSON_MEMBERS = ", ".join(
    f"coalesce({kv(n, 'body')}, '') AS {a}" for n, a in [("t", "ts"), ("method", "m"), ("status", "status"), ("logId", "logId"), ("ip", "ip")]
)

METHOD_LOG_TO_JSON_SQL = f"""
WITH rec AS ({records('method_log')}),
body AS (SELECT topic, part_no, msg_offset, substr(line, strpos(line, 't=')) AS body FROM rec WHERE {is_log_line()}),
p AS (SELECT topic, part_no, msg_offset, {_JSON_MEMBERS} FROM body)
SELECT topic, part_no, msg_offset, CAST(json_object('ts', ts, 'm', m, 'status', status, 'logId', logId, 'ip', ip) AS VARCHAR) AS value,
       'data-api-json' AS out_topic
FROM p
"""

VALUE_DIGESTS_SQL = f"""
WITH {method_timed(['logId'])}
SELECT topic, part_no, msg_offset, logId, upper(md5(logId)) AS digest_upper,
       CASE WHEN ltrim(md5(logId), '0') = '' THEN '0' ELSE ltrim(md5(logId), '0') END AS digest_short
FROM timed WHERE logId IS NOT NULL
"""

_JSON = f"""
rec AS ({records('method_json')}),
j AS (SELECT *, json_extract_string(line, '$.m') AS m, json_extract_string(line, '$.ip') AS ip,
             json_extract_string(line, '$.logId') AS logId, json_extract_string(line, '$.status') AS status,
             json_extract_string(line, '$.ts') AS ts
      FROM rec WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
ev AS (SELECT *, {log_time('ts')} AS event_time FROM j WHERE {log_time('ts')} IS NOT NULL)
"""

METHOD_JSON_RECORDS_SQL = f"""
WITH {_JSON}
SELECT topic, part_no, msg_offset, arrival_ts, m, ip, logId, status, ts, event_time FROM ev
"""

METHOD_TRAFFIC_SQL = f"""
WITH {_JSON},
o AS (SELECT *, time_bucket(INTERVAL 60 SECOND, event_time) AS window_start,
             max(event_time) OVER (ORDER BY arrival_ts, topic, part_no, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM ev)
SELECT m, window_start, count(*) AS number FROM o
WHERE NOT coalesce(prior - INTERVAL 10 SECOND >= window_start + INTERVAL 60 SECOND, false)
GROUP BY m, window_start
"""

UNIFIED_ALERT_FEED_SQL = f"""
WITH e AS ({RPC_ERROR_ALERTS_SQL}),
rt AS ({RPC_THRESHOLD_ALERTS_SQL}),
mt AS ({METHOD_TIMEOUT_ALERTS_SQL}),
mh AS ({METHOD_THRESHOLD_ALERTS_SQL})
SELECT 'rpc' AS source, 'error' AS rule, event_time AS alert_time, w || ',' || c || ',' || m AS key_label, CAST(NULL AS BIGINT) AS calls FROM e
UNION ALL SELECT 'rpc', reason, window_start, w || ',' || c || ',' || m, calls FROM rt
UNION ALL SELECT 'method', 'timeout', event_time, algorithms, NULL FROM mt
UNION ALL SELECT 'method', reason, window_start, method, calls FROM mh
"""
