"""DuckDB reference query for :mod:`logmetrics.plans.seasons`."""

PLAYER_RANKING_SQL = """
WITH p AS (SELECT string_split(line, ',') AS f FROM season_lines),
ok AS (SELECT f[1] AS season, f[2] AS player FROM p
       WHERE len(f) = 9 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
         AND regexp_full_match(trim(f[5]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(trim(f[6]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(trim(f[7]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(trim(f[8]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND regexp_full_match(trim(f[9]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')),
c AS (SELECT player, count(nullif(season, '')) AS seasons FROM ok GROUP BY player)
SELECT player, seasons, CAST(row_number() OVER (ORDER BY seasons DESC, player) AS INTEGER) AS rank
FROM c ORDER BY seasons DESC, player LIMIT 3
"""
