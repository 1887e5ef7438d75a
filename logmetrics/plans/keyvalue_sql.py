"""DuckDB reference query for :mod:`logmetrics.plans.keyvalue` (as of the latest write)."""

LATEST_CACHE_VALUES_SQL = """
WITH a AS (SELECT max(written_at) AS as_of FROM cache_writes),
r AS (SELECT w.*, row_number() OVER (PARTITION BY cache_key ORDER BY seq DESC) AS rn
      FROM cache_writes w, a WHERE w.written_at <= a.as_of)
SELECT cache_key, cache_value, seq, written_at, expires_at FROM r, a
WHERE rn = 1 AND (expires_at IS NULL OR expires_at > a.as_of)
"""
