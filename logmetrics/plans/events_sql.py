"""DuckDB reference queries for :mod:`logmetrics.plans.events` (the jobs that
do not depend on the processing-time clock)."""

from __future__ import annotations

from logmetrics.plans.sqlparts import INTEGER_TEXT, log_time, records

_DECODED = f"""
rec AS (SELECT * FROM ({records('envelopes')}) WHERE regexp_matches(line, '\\S')),
j AS (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS obj FROM rec),
f AS (SELECT *,
        CASE WHEN obj THEN json_extract_string(line, '$.keys') END AS keys,
        CASE WHEN obj THEN json_extract_string(line, '$.data') END AS data,
        CASE WHEN obj THEN json_extract_string(line, '$.businessUnit') END AS bu,
        CASE WHEN obj THEN json_extract_string(line, '$.protocolName') END AS protocol,
        CASE WHEN obj THEN json_extract_string(line, '$.version') END AS version
      FROM j),
c AS (SELECT *,
        CASE WHEN keys = '' THEN [] ELSE string_split(keys, ',') END AS klist,
        CASE WHEN data = '' THEN [] ELSE string_split(data, chr(9)) END AS vlist,
        CASE WHEN NOT obj THEN 'bad_json'
             WHEN keys IS NULL OR data IS NULL OR bu IS NULL OR protocol IS NULL OR version IS NULL THEN 'missing_field' END AS pre
      FROM f),
v AS (SELECT *,
        CASE WHEN pre IS NULL THEN len(klist) END AS n_keys,
        CASE WHEN pre IS NULL THEN len(vlist) END AS n_values,
        coalesce(pre, CASE WHEN len(klist) > len(vlist) THEN 'too_few_values' END) AS reason
      FROM c)
"""

ENVELOPE_VALIDATION_SQL = f"""
WITH {_DECODED}
SELECT topic, part_no, msg_offset, reason IS NULL AS valid, reason, n_keys, n_values FROM v
"""

ENVELOPE_REJECTS_SQL = f"""
WITH {_DECODED}
SELECT topic, part_no, msg_offset, arrival_ts, reason, line FROM v WHERE reason IS NOT NULL
"""


def _pick(name: str) -> str:
    # last position of the name in the key list, then the value there
    last = f"list_last(list_filter(range(1, len(klist) + 1), lambda i: klist[i] = '{name}'))"
    return f"CASE WHEN {last} IS NOT NULL AND {last} <= len(vlist) THEN vlist[{last}] END"


ENVELOPE_FIELD_TABLE_SQL = f"""
WITH {_DECODED}
SELECT topic, part_no, msg_offset, {', '.join(f'{_pick(n)} AS "{n}"' for n in ('uid', 'page', 'ref', 'dwell_ms', 'ts'))}
FROM v WHERE obj AND protocol = 'page_views'
"""

EVENT_WAREHOUSE_LOAD_SQL = f"""
WITH {_DECODED},
named AS (SELECT *, unnest(list_distinct(list_filter(klist, lambda k: k <> ''))) AS column_name FROM v WHERE reason IS NULL)
SELECT bu AS database_name, protocol || '_v' || version AS table_name, topic, part_no, msg_offset, column_name,
       vlist[list_last(list_filter(range(1, len(klist) + 1), lambda i: klist[i] = column_name))] AS column_value
FROM named
"""

TENANT_ACTIVE_USERS_SQL = f"""
WITH {_DECODED},
picked AS (SELECT {', '.join(f'{_pick(n)} AS {n}' for n in ('tid', 'uid', 'visit_url', 'visit_time'))} FROM v WHERE obj AND protocol = 'active_users'),
typed AS (SELECT CASE WHEN regexp_full_match(tid, '{INTEGER_TEXT}') THEN TRY_CAST(tid AS BIGINT) END AS tid,
                 CASE WHEN regexp_full_match(uid, '{INTEGER_TEXT}') THEN TRY_CAST(uid AS BIGINT) END AS uid,
                 visit_url, {log_time('visit_time')} AS visit_time FROM picked)
SELECT CAST(visit_time AS DATE) AS day, tid, count(DISTINCT uid) AS active_users,
       count(*) FILTER (WHERE visit_url = '/online/loginTob') AS logins, count(*) FILTER (WHERE visit_url = '/online/logout') AS logouts
FROM typed
WHERE tid > 20 AND uid IS NOT NULL AND visit_time IS NOT NULL AND visit_url IN ('/online/loginTob', '/online/logout')
GROUP BY ALL
"""
