"""DuckDB reference query for :mod:`logmetrics.plans.delivery`."""

from __future__ import annotations

from logmetrics.plans.delivery import TOPIC_TABLES

_ROWS = " UNION ALL ".join(f"SELECT '{t}' AS source, * FROM {t}" for t in TOPIC_TABLES)

TOPIC_DELIVERY_AUDIT_SQL = f"""
WITH landed AS ({_ROWS}),
rec AS (SELECT source, topic, part_no, msg_offset, any_value(line) AS line, max(arrival_ts) AS arrival_ts, count(*) AS n FROM landed GROUP BY 1, 2, 3, 4),
seen AS (SELECT *, lead(msg_offset) OVER (PARTITION BY source, topic, part_no ORDER BY msg_offset) AS following,
                regexp_matches(line, '\\S') AND row_number() OVER (PARTITION BY source, line ORDER BY arrival_ts, topic, part_no, msg_offset) > 1 AS again
         FROM rec)
SELECT source, topic, part_no, count(*) AS records, sum(n) - count(*) AS copies, count(*) FILTER (WHERE again) AS repeated,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing,
       min(msg_offset + 1) FILTER (WHERE following > msg_offset + 1) AS first_missing, max(arrival_ts) AS last_arrival
FROM seen GROUP BY 1, 2, 3
"""
