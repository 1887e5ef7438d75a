"""Building blocks of the DuckDB reference queries.

The reference queries restate each job's rule in plain SQL over the raw
tables, so a test can compare the Spark job with an independent computation.
Fields are found by splitting tokens (not by the Spark job's pattern), which
makes the comparison a real check of the parser.
"""

from __future__ import annotations

TIME_TEXT = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_TEXT = "[+-]?[0-9]+"


def kv(name: str, line: str = "line") -> str:
    """Field ``name`` of a ``k=v&...`` line: the last token that is ``name``
    (with trailing ``=`` signs) or ``name=value`` with a value free of ``=``."""
    n = len(name) + 2
    t = "rtrim(x, '=')"
    return (
        f"list_last(list_transform(list_filter(string_split({line}, '&'), "
        f"lambda x: {t} = '{name}' OR (starts_with({t}, '{name}=') AND length({t}) >= {n} "
        f"AND strpos(substr({t}, {n}), '=') = 0)), "
        f"lambda x: CASE WHEN {t} = '{name}' THEN '{name}' ELSE substr({t}, {n}) END))"
    )


def log_time(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{TIME_TEXT}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"


def latency(col: str = "r") -> str:
    v = f"TRY_CAST(trim({col}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({col}), '{DECIMAL_TEXT}') AND isfinite({v}) THEN {v} ELSE 0.0 END"


def int_or_zero(col: str = "r") -> str:
    return f"coalesce(CASE WHEN regexp_full_match(trim({col}), '{INTEGER_TEXT}') THEN TRY_CAST(trim({col}) AS INTEGER) END, 0)"


def is_log_line(col: str = "line") -> str:
    return f"(regexp_matches({col}, '\\S') AND contains({col}, 't='))"


def records(table: str) -> str:
    return f"SELECT DISTINCT topic, part_no, msg_offset, arrival_ts, line FROM {table}"


def fields(names: list[str] | tuple[str, ...], line: str = "line") -> str:
    return ", ".join(f"{kv(n, line)} AS \"{n}\"" for n in names)


def rpc_timed(names: list[str] | tuple[str, ...]) -> str:
    """CTEs ``rec``, ``parsed`` and ``timed`` over ``rpc_log``."""
    cols = list(dict.fromkeys(["t", *names]))
    return (
        f"rec AS ({records('rpc_log')}), "
        f"parsed AS (SELECT topic, part_no, msg_offset, arrival_ts, {fields(cols)} FROM rec WHERE {is_log_line()}), "
        f"timed AS (SELECT *, {log_time('t')} AS event_time FROM parsed WHERE {log_time('t')} IS NOT NULL)"
    )


def method_timed(names: list[str] | tuple[str, ...]) -> str:
    """CTEs over ``method_log`` with the prefix before the first ``t=`` cut."""
    cols = list(dict.fromkeys(["t", *names]))
    return (
        f"rec AS ({records('method_log')}), "
        f"body AS (SELECT topic, part_no, msg_offset, arrival_ts, substr(line, strpos(line, 't=')) AS body FROM rec WHERE {is_log_line()}), "
        f"parsed AS (SELECT topic, part_no, msg_offset, arrival_ts, {fields(cols, 'body')} FROM body), "
        f"timed AS (SELECT *, {log_time('t')} AS event_time FROM parsed WHERE {log_time('t')} IS NOT NULL)"
    )


def measures(keys: dict[str, str]) -> str:
    """Select list of call measures over ``timed``."""
    ks = ", ".join(f"coalesce(\"{k}\", '{v}') AS \"{k}\"" for k, v in keys.items())
    return (
        f"topic, part_no, msg_offset, arrival_ts, event_time, {ks}, {latency()} AS latency, "
        f"coalesce(s, '0') = '0' AS failed, {latency()} >= 5000 AS slow"
    )

RPC_FIELDS_SQL_COLUMNS = ("t", "f", "w", "c", "m", "logid", "signid", "r", "s", "err_no", "msg", "hostname")
METHOD_FIELDS_SQL_COLUMNS = ("t", "ip", "method", "id", "message", "status", "logId", "r", "s", "algorithms", "err_msg")
