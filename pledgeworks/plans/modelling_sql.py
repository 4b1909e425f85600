"""Reference SQL (DuckDB) for the modelling jobs whose result is exact."""

from .reference_sql import PREPARED_CTES

# Modelling rows: prepared campaigns with both USD amounts, pledge on a log10(1 + x) scale.
_ROWS = """model_rows AS (
  SELECT *, log10(1 + pledged_usd) AS pledged_log FROM prepared
  WHERE goal_usd IS NOT NULL AND pledged_usd IS NOT NULL)"""

RANK_LEVELS_SQL = f"""
WITH {PREPARED_CTES}, {_ROWS},
long AS (SELECT 'main_category' AS column_name, CAST(main_category AS VARCHAR) AS level, pledged_log FROM model_rows
         UNION ALL
         SELECT 'country', CAST(country AS VARCHAR), pledged_log FROM model_rows),
means AS (SELECT column_name, level, count(*) AS n, avg(pledged_log) AS mean_pledged_log
          FROM long GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY mean_pledged_log, level COLLATE "C") AS INTEGER)
  AS position FROM means
"""
