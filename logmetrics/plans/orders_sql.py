"""DuckDB reference queries for :mod:`logmetrics.plans.orders`."""

from __future__ import annotations

from logmetrics.plans.sqlparts import records

_ORDERS = f"""
rec AS ({records('order_events')}),
j AS (SELECT * FROM rec WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
o AS (SELECT topic, part_no, msg_offset, arrival_ts, json_extract_string(line, '$.userId') AS userId,
             json_extract_string(line, '$.orderId') AS orderId, json_extract_string(line, '$.price') AS price,
             CASE WHEN json_type(line, '$.orderTime') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.orderTime') AS BIGINT) END AS orderTime
      FROM j),
d AS (SELECT *, make_timestamp(orderTime * 1000) AS order_ts FROM o WHERE userId IS NOT NULL AND orderTime IS NOT NULL),
u AS (SELECT DISTINCT userid AS user_key, name, age, sex FROM app_users)
"""

_AMOUNT = "CAST(coalesce(sum(CASE WHEN regexp_full_match(price, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(price AS DECIMAL(38,10)) END), 0) AS DECIMAL(20,2))"

DECODE_ORDERS_SQL = f"""
WITH {_ORDERS}
SELECT topic, part_no, msg_offset, arrival_ts, userId, orderId, price, orderTime, order_ts FROM d
"""

ENRICH_ORDERS_SQL = f"""
WITH {_ORDERS}
SELECT topic, part_no, msg_offset, userId, name, age, sex, orderId, price, orderTime FROM d JOIN u ON u.user_key = d.userId
"""

LATEST_ORDER_PER_WINDOW_SQL = f"""
WITH {_ORDERS},
r AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, order_ts) AS window_start,
             row_number() OVER (PARTITION BY userId, time_bucket(INTERVAL 10 MINUTE, order_ts)
                                ORDER BY orderTime DESC, topic, part_no, msg_offset) AS rn
      FROM d)
SELECT userId, window_start, window_start + INTERVAL 10 MINUTE AS window_end, topic, part_no, msg_offset, orderId, price, orderTime
FROM r WHERE rn = 1
"""

USER_DIMENSION_LOAD_SQL = "SELECT DISTINCT userid, name, age, sex FROM app_users"

LATEST_ORDERS_SQL = f"""
WITH {_ORDERS},
l AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, order_ts) AS window_start,
             max(orderTime) OVER (ORDER BY arrival_ts, topic, part_no, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM d),
k AS (SELECT * FROM l WHERE NOT coalesce(prior >= epoch_ms(window_start + INTERVAL 10 MINUTE), false)),
r AS (SELECT *, row_number() OVER (PARTITION BY userId, window_start ORDER BY orderTime DESC, topic, part_no, msg_offset) AS rn FROM k)
SELECT userId, name, age, sex, orderId, price, orderTime, window_start FROM r JOIN u ON u.user_key = r.userId WHERE rn = 1
"""

ARRIVAL_USER_AMOUNTS_SQL = f"""
WITH {_ORDERS}
SELECT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, userId, count(*) AS orders, {_AMOUNT} AS amount FROM d GROUP BY ALL
"""

USER_ORDER_SESSIONS_SQL = f"""
WITH {_ORDERS},
g AS (SELECT *, CASE WHEN order_ts - lag(order_ts) OVER (PARTITION BY userId ORDER BY order_ts) > INTERVAL 12 HOUR THEN 1 ELSE 0 END AS brk FROM d),
s AS (SELECT *, sum(brk) OVER (PARTITION BY userId ORDER BY order_ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT userId, min(order_ts) AS session_start, max(order_ts) + INTERVAL 12 HOUR AS session_end,
       max(order_ts) + INTERVAL 12 HOUR - INTERVAL 1 MILLISECOND AS row_time, count(*) AS orders, {_AMOUNT} AS amount
FROM s GROUP BY userId, sid
"""
