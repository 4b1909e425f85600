"""Reference SQL (DuckDB) for the exploration reports in :mod:`.explore`.

Each constant is a complete query over the views ``campaigns`` and
``fx_rates``; tests compare it with the Spark report of the same name.
"""

from .reference_sql import PREPARED_CTES, median_ci_sql

_BOOL = ["orig_name", "name_lcase", "name_ucase", "name_spec_char", "diff_cat", "diff_month", "diff_quarter"]
_INT = ["name_nb_word", "start_wday", "end_wday", "start_day", "end_day", "start_month", "end_month",
        "start_quarter", "end_quarter"]
_LABEL = ["main_category", "true_category", "country", "currency"]


def _bin5(c: str, hi: int) -> str:
    return (f"CASE WHEN {c} > 0 AND {c} <= {hi} THEN '(' || CAST(CAST(ceil({c} / 5.0) * 5 - 5 AS BIGINT) AS VARCHAR)"
            f" || ',' || CAST(CAST(ceil({c} / 5.0) * 5 AS BIGINT) AS VARCHAR) || ']' END")


def _dims_cte(carry: str) -> str:
    parts = [f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS level, {carry} FROM prepared" for d in _BOOL + _INT]
    parts += [f"SELECT 'name_nb_char', {_bin5('name_nb_char', 100)}, {carry} FROM prepared",
              f"SELECT 'time_span', {_bin5('time_span', 95)}, {carry} FROM prepared"]
    parts += [f"SELECT '{d}', {d}, {carry} FROM prepared" for d in _LABEL]
    parts += [f"SELECT 'launch_quarter', strftime(date_trunc('quarter', start_date), '%Y-%m-%d'), {carry} FROM prepared"]
    return "dims AS (\n  " + "\n  UNION ALL ".join(parts) + "\n)"


SEGMENT_PROFILE_SQL = f"""
WITH {PREPARED_CTES},
{_dims_cte('goal_reached, goal_usd, pledged_usd')},
counts AS (
  SELECT dimension, level, count(*) AS n, count(*) FILTER (WHERE goal_reached) AS n_reached,
         count(*) FILTER (WHERE NOT goal_reached) AS n_missed
  FROM dims GROUP BY ALL
),
gl AS (SELECT dimension, level, goal_usd AS v FROM dims),
pl AS (SELECT dimension, level, pledged_usd AS v FROM dims),
{median_ci_sql('gl', ['dimension', 'level'], 'v', 'g_')},
{median_ci_sql('pl', ['dimension', 'level'], 'v', 'p_')}
SELECT c.dimension, c.level, c.n, c.n_reached, c.n_missed,
  g.median AS goal_median, g.ci_low AS goal_ci_low, g.ci_high AS goal_ci_high,
  p.median AS pledged_median, p.ci_low AS pledged_ci_low, p.ci_high AS pledged_ci_high
FROM counts c
LEFT JOIN g_picked g ON g.dimension = c.dimension AND g.level IS NOT DISTINCT FROM c.level
LEFT JOIN p_picked p ON p.dimension = c.dimension AND p.level IS NOT DISTINCT FROM c.level
"""

SEGMENT_COUNTS_SQL = f"""
WITH {PREPARED_CTES},
{_dims_cte('goal_reached')}
SELECT dimension, level, goal_reached, count(*) AS n FROM dims GROUP BY ALL
"""

BINOMIAL_RANKS_SQL = f"""
WITH {PREPARED_CTES},
{_dims_cte('goal_usd, pledged_usd')},
sizes AS (
  SELECT DISTINCT n FROM (
    SELECT count(goal_usd) AS n FROM dims GROUP BY dimension, level
    UNION ALL SELECT count(pledged_usd) FROM dims GROUP BY dimension, level) WHERE n > 5
),
pmf AS (
  SELECT n, k, exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) - n * ln(2)) AS p
  FROM sizes, LATERAL (SELECT unnest(range(0, n + 1)) AS k)
),
cdf AS (SELECT n, k, sum(p) OVER (PARTITION BY n ORDER BY k) AS c FROM pmf)
SELECT n, min(k) FILTER (WHERE c >= 0.025) AS lo, min(k) FILTER (WHERE c >= 0.975) AS hi FROM cdf GROUP BY n
"""


def _long_money(keys: str) -> str:
    return (f"long_m AS (SELECT {keys}, 'goal_usd' AS measure, goal_usd AS value FROM prepared "
            f"UNION ALL SELECT {keys}, 'pledged_usd', pledged_usd FROM prepared)")


MEDIAN_CI_MAIN_CATEGORY_SQL = f"""
WITH {PREPARED_CTES},
{_long_money('main_category')},
{median_ci_sql('long_m', ['main_category', 'measure'], 'value')}
SELECT main_category, measure, n, median, ci_low, ci_high FROM picked
"""

MEDIAN_CI_ORIG_NAME_SQL = f"""
WITH {PREPARED_CTES},
{_long_money('orig_name')},
{median_ci_sql('long_m', ['orig_name', 'measure'], 'value')}
SELECT orig_name, CASE WHEN measure = 'goal_usd' THEN 'median_goal' ELSE 'median_pledged' END AS type,
       n AS nb, median, ci_low AS l_err, ci_high AS u_err FROM picked
"""

GLOBAL_STATS_SQL = f"""
WITH {PREPARED_CTES},
long_s AS (
  SELECT 'goal_usd' AS measure, goal_usd AS v FROM prepared
  UNION ALL SELECT 'pledged_usd', pledged_usd FROM prepared
  UNION ALL SELECT 'time_span', CAST(time_span AS DOUBLE) FROM prepared
  UNION ALL SELECT 'name_nb_char', CAST(name_nb_char AS DOUBLE) FROM prepared
  UNION ALL SELECT 'name_nb_word', CAST(name_nb_word AS DOUBLE) FROM prepared
)
SELECT measure, count(v) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean, median(v) AS median,
       stddev_samp(v) AS sd
FROM long_s WHERE v IS NOT NULL GROUP BY measure
"""

THRESHOLD_COUNTS_SQL = f"""
WITH {PREPARED_CTES},
t AS (
  SELECT 'pledged_zero' AS threshold, count(*) FILTER (WHERE pledged_usd = 0) AS n, count(pledged_usd) AS n_valid FROM prepared
  UNION ALL SELECT 'pledged_upto_1', count(*) FILTER (WHERE pledged_usd > 0 AND pledged_usd <= 1), count(pledged_usd) FROM prepared
  UNION ALL SELECT 'pledged_over_1e6', count(*) FILTER (WHERE pledged_usd > 1e6), count(pledged_usd) FROM prepared
  UNION ALL SELECT 'goal_upto_100', count(*) FILTER (WHERE goal_usd <= 100), count(goal_usd) FROM prepared
  UNION ALL SELECT 'goal_over_1e6', count(*) FILTER (WHERE goal_usd > 1e6), count(goal_usd) FROM prepared
)
SELECT threshold, n, n_valid, 100.0 * n / n_valid AS pct FROM t
"""

NUMERIC_SUMMARY_SQL = f"""
WITH {PREPARED_CTES},
long_s AS (SELECT 'goal_usd' AS measure, goal_usd AS v FROM prepared
           UNION ALL SELECT 'pledged_usd', pledged_usd FROM prepared)
SELECT measure, count(v) AS n, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long_s WHERE v IS NOT NULL GROUP BY measure
"""

STATE_OUTCOME_CROSSTAB_SQL = f"""
WITH {PREPARED_CTES},
x AS (
  SELECT k.state, k.pledged * r.rate >= k.goal * r.rate AS goal_reached
  FROM kept_all k LEFT JOIN rates r ON r.month = date_trunc('month', k.deadline) AND r.currency = k.currency
)
SELECT state, count(*) FILTER (WHERE goal_reached) AS n_reached, count(*) FILTER (WHERE NOT goal_reached) AS n_missed,
       count(*) FILTER (WHERE goal_reached IS NULL) AS n_unknown
FROM x GROUP BY state
"""

_DECADE = """CASE WHEN {c} >= 1 AND {c} <= 10 THEN 1 WHEN {c} > 10 AND {c} <= 100 THEN 2
  WHEN {c} > 100 AND {c} <= 1e3 THEN 3 WHEN {c} > 1e3 AND {c} <= 1e4 THEN 4 WHEN {c} > 1e4 AND {c} <= 1e5 THEN 5
  WHEN {c} > 1e5 AND {c} <= 1e6 THEN 6 WHEN {c} > 1e6 AND {c} <= 1e7 THEN 7 WHEN {c} > 1e7 AND {c} <= 1e8 THEN 8 END"""

SUCCESS_RATE_BY_GOAL_DECADE_SQL = f"""
WITH {PREPARED_CTES},
r AS (SELECT goal_reached, {_DECADE.format(c='goal_usd')} AS goal_decade FROM prepared WHERE goal_reached IS NOT NULL)
SELECT 'all' AS scope, CAST(NULL AS INTEGER) AS goal_decade, count(*) AS n,
       100.0 * count(*) FILTER (WHERE goal_reached) / count(*) AS pct_reached FROM r
UNION ALL
SELECT 'decade', goal_decade, count(*), 100.0 * count(*) FILTER (WHERE goal_reached) / count(*) FROM r GROUP BY goal_decade
"""

GROUPED_MEDIAN_SQL = f"""
WITH {PREPARED_CTES}
SELECT main_category, goal_reached, count(*) AS n, median(goal_usd) AS goal_median,
       median(pledged_usd) AS pledged_median
FROM prepared GROUP BY ALL
"""

UNIFORM_BASELINE_SQL = f"""
WITH {PREPARED_CTES},
r AS (SELECT * FROM prepared WHERE goal_reached IS NOT NULL),
o AS (SELECT goal_reached, count(*) AS n_outcome FROM r GROUP BY ALL),
k AS (
  SELECT * FROM (VALUES ('start_wday', 7), ('end_wday', 7), ('start_day', 31), ('end_day', 31),
                        ('start_month', 12), ('end_month', 12)) t(dimension, k)
  UNION ALL SELECT 'main_category', CAST(count(DISTINCT main_category) AS INTEGER) FROM r
  UNION ALL SELECT 'true_category', CAST(count(DISTINCT true_category) AS INTEGER) FROM r
)
SELECT dimension, goal_reached, CAST(k AS INTEGER) AS k, n_outcome, n_outcome / k AS expected FROM o, k
"""

GOAL_DECADE_PROFILE_SQL = f"""
WITH {PREPARED_CTES},
r AS (SELECT {_DECADE.format(c='goal_usd')} AS goal_decade, goal_reached, pledged_usd FROM prepared),
{median_ci_sql('r', ['goal_decade', 'goal_reached'], 'pledged_usd')}
SELECT goal_decade, goal_reached, n, median, ci_low, ci_high FROM picked
"""

SHORT_CAMPAIGN_MONTH_CROSSING_SQL = f"""
WITH {PREPARED_CTES}
SELECT diff_month, goal_reached, count(*) AS n FROM prepared WHERE time_span <= 30 GROUP BY ALL
"""

ANCHORED_YEAR_MAX_SQL = f"""
WITH {PREPARED_CTES},
b AS (SELECT min(start_date) AS d0, max(start_date) AS d1 FROM prepared),
edges AS (
  SELECT j, CAST(d0 + to_years(CAST(j AS INTEGER)) AS DATE) AS e FROM b, range(0, 40) t(j)
  WHERE CAST(d0 + to_years(CAST(j AS INTEGER)) AS DATE) <= d1
),
last_e AS (SELECT max(j) AS jl FROM edges),
bins AS (
  SELECT e1.e AS year_start, e2.e AS year_end, e1.j = l.jl - 1 AS is_last
  FROM edges e1 JOIN edges e2 ON e2.j = e1.j + 1, last_e l
)
SELECT year_start, count(*) AS n, max(name_nb_char) AS max_name_nb_char
FROM prepared p JOIN bins ON p.start_date >= year_start AND (p.start_date < year_end OR (is_last AND p.start_date = year_end))
GROUP BY year_start
"""

GROUP_AND_OVERALL_SQL = f"""
WITH {PREPARED_CTES},
g AS (SELECT CAST(goal_reached AS VARCHAR) AS group_name, * FROM prepared WHERE goal_reached IS NOT NULL
      UNION ALL SELECT 'all', * FROM prepared)
SELECT group_name, count(*) AS n, median(goal_usd) AS median_goal_usd, avg(name_nb_char) AS mean_name_nb_char,
       avg(name_nb_word) AS mean_name_nb_word
FROM g GROUP BY group_name
"""

UNIT_HISTOGRAM_SQL = f"""
WITH {PREPARED_CTES},
h AS (
  SELECT 'name_nb_word' AS measure, goal_reached, name_nb_word AS value FROM prepared WHERE name_nb_word BETWEEN 0 AND 30
  UNION ALL SELECT 'name_nb_char', goal_reached, name_nb_char FROM prepared WHERE name_nb_char BETWEEN 0 AND 100
  UNION ALL SELECT 'time_span', goal_reached, time_span FROM prepared WHERE time_span BETWEEN 0 AND 95
)
SELECT measure, goal_reached, value, count(*) AS n FROM h GROUP BY ALL
"""

KERNEL_DENSITY_MONEY_SQL = f"""
WITH {PREPARED_CTES},
v AS (
  SELECT 'pledged_usd' AS measure, 'all' AS group_name, log10(pledged_usd) AS u FROM prepared
  WHERE pledged_usd >= 1 AND pledged_usd <= 1e6
  UNION ALL
  SELECT 'goal_usd', CAST(goal_reached AS VARCHAR), log10(goal_usd) FROM prepared
  WHERE goal_reached IS NOT NULL AND goal_usd >= 1 AND goal_usd <= 1e6
),
m AS (SELECT measure, group_name, count(*) AS m FROM v GROUP BY ALL),
grid AS (SELECT i, round(0.0 + i * (CAST(6.0 AS DOUBLE) / 511), 10) AS g FROM range(0, 512) t(i)),
s AS (
  SELECT v.measure, v.group_name, grid.g,
         sum(exp(-((grid.g - v.u) / 0.05) * ((grid.g - v.u) / 0.05) / 2) / (0.05 * sqrt(2 * pi()))) AS count
  FROM v, grid GROUP BY ALL
)
SELECT s.measure, s.group_name, s.g, m.m, s.count, s.count / m.m AS density
FROM s JOIN m USING (measure, group_name)
"""

DAILY_INTENSITY_SQL = f"""
WITH {PREPARED_CTES},
b AS (SELECT min(start_date) AS d0, max(start_date) AS d1 FROM prepared),
l AS (
  SELECT 'goal_reached' AS by_column, CAST(goal_reached AS VARCHAR) AS level, start_date AS d FROM prepared
  WHERE goal_reached IS NOT NULL
  UNION ALL SELECT 'country', country, start_date FROM prepared WHERE country IS NOT NULL
),
daily AS (SELECT by_column, level, d, count(*) AS cnt FROM l GROUP BY ALL),
levels AS (SELECT DISTINCT by_column, level FROM daily),
days AS (SELECT CAST(d0 + to_days(CAST(i AS INTEGER)) AS DATE) AS day FROM b, range(0, d1 - d0 + 1) t(i)),
grid AS (SELECT * FROM levels, days),
sm AS (
  SELECT g.by_column, g.level, g.day,
         sum(x.cnt * exp(-(g.day - x.d) * (g.day - x.d) / 2.0) / sqrt(2 * pi())) AS smoothed
  FROM grid g JOIN daily x ON x.by_column = g.by_column AND x.level = g.level
   AND abs(g.day - x.d) <= 40
  GROUP BY ALL
)
SELECT g.by_column, g.level, g.day, coalesce(x.cnt, 0) AS n, coalesce(sm.smoothed, 0.0) AS smoothed
FROM grid g
LEFT JOIN daily x ON x.by_column = g.by_column AND x.level = g.level AND x.d = g.day
LEFT JOIN sm ON sm.by_column = g.by_column AND sm.level = g.level AND sm.day = g.day
"""

SEASONAL_OVERLAY_SQL = f"""
WITH {PREPARED_CTES},
ym AS (SELECT CAST(year(start_date) AS INTEGER) AS year, month(start_date) AS m, count(*) AS cnt FROM prepared GROUP BY ALL),
ny AS (SELECT year, sum(cnt) AS n_year FROM ym GROUP BY year),
grid AS (SELECT round(CAST(1.0 AS DOUBLE) + i * CAST(0.1 AS DOUBLE), 10) AS x FROM range(0, 111) t(i)),
s AS (
  SELECT ym.year, grid.x, sum(ym.cnt * exp(-((grid.x - ym.m) / 0.45) * ((grid.x - ym.m) / 0.45) / 2)
                              / (0.45 * sqrt(2 * pi()))) AS count
  FROM ym, grid GROUP BY ALL
)
SELECT s.year, s.x, CAST(ny.n_year AS BIGINT) AS n_year, s.count, s.count / ny.n_year AS density
FROM s JOIN ny USING (year)
"""

QUARTERLY_TREND_SQL = f"""
WITH {PREPARED_CTES},
q AS (SELECT CAST(date_trunc('quarter', start_date) AS DATE) AS quarter_start, * FROM prepared),
long_m AS (SELECT quarter_start, 'goal_usd' AS measure, goal_usd AS value FROM q
           UNION ALL SELECT quarter_start, 'pledged_usd', pledged_usd FROM q),
{median_ci_sql('long_m', ['quarter_start', 'measure'], 'value')}
SELECT quarter_start, measure, n, median, ci_low, ci_high FROM picked
"""

_LOGBIN = "CASE WHEN {c} >= 1 AND {c} < 1e7 THEN CAST(floor(log10({c}) * 10) AS INTEGER) WHEN {c} = 1e7 THEN 69 END"

JOINT_DISTRIBUTION_SQL = f"""
WITH {PREPARED_CTES},
b AS (
  SELECT goal_reached, {_LOGBIN.format(c='goal_usd')} AS goal_bin,
         CASE WHEN pledged_usd = 0 THEN -1 ELSE {_LOGBIN.format(c='pledged_usd')} END AS pledge_bin
  FROM prepared WHERE goal_reached IS NOT NULL AND goal_usd IS NOT NULL AND pledged_usd IS NOT NULL
)
SELECT goal_reached, goal_bin, pledge_bin, count(*) AS n FROM b
WHERE goal_bin IS NOT NULL AND pledge_bin IS NOT NULL GROUP BY ALL
"""

_CAT_CI = f"""
WITH {PREPARED_CTES},
{median_ci_sql('prepared', ['true_category'], 'pledged_usd')}"""

TOP_CATEGORIES_BY_MEDIAN_PLEDGE_SQL = _CAT_CI + """
SELECT * FROM (
  SELECT true_category, n, median, ci_low, ci_high, CAST(rank() OVER (ORDER BY median DESC) AS INTEGER) AS rank
  FROM picked) WHERE rank <= 30
"""

BOTTOM_CATEGORIES_BY_MEDIAN_PLEDGE_SQL = _CAT_CI + """
SELECT * FROM (
  SELECT true_category, n, median, ci_low, ci_high, CAST(rank() OVER (ORDER BY median ASC) AS INTEGER) AS rank
  FROM picked) WHERE rank <= 30
"""

_CAT_SIZE = f"""
WITH {PREPARED_CTES},
r AS (SELECT * FROM prepared WHERE goal_reached IS NOT NULL),
s AS (
  SELECT true_category, goal_reached, count(*) AS n,
         sum(count(*)) OVER (PARTITION BY true_category) AS n_category
  FROM r GROUP BY true_category, goal_reached
)"""

TOP_CATEGORIES_BY_SIZE_SQL = _CAT_SIZE + """
SELECT * FROM (SELECT true_category, goal_reached, n, CAST(n_category AS BIGINT) AS n_category,
  CAST(rank() OVER (ORDER BY n_category DESC) AS INTEGER) AS rank FROM s) WHERE rank <= 60
"""

BOTTOM_CATEGORIES_BY_SIZE_SQL = _CAT_SIZE + """
SELECT * FROM (SELECT true_category, goal_reached, n, CAST(n_category AS BIGINT) AS n_category,
  CAST(rank() OVER (ORDER BY n_category ASC) AS INTEGER) AS rank FROM s) WHERE rank <= 60
"""

MAGNITUDE_BINS_SQL = f"""
WITH {PREPARED_CTES}
SELECT id, {_DECADE.format(c='goal_usd')} AS goal_decade, {_DECADE.format(c='pledged_usd')} AS pledged_decade
FROM prepared
"""

CATEGORY_LEVELS_SQL = f"""
WITH {PREPARED_CTES},
l AS (
  SELECT 'main_category' AS column_name, main_category AS level FROM prepared
  UNION ALL SELECT 'category', category FROM prepared
  UNION ALL SELECT 'true_category', true_category FROM prepared
  UNION ALL SELECT 'country', country FROM prepared
  UNION ALL SELECT 'currency', currency FROM prepared
),
c AS (SELECT column_name, level, count(*) AS n FROM l WHERE level IS NOT NULL GROUP BY ALL)
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) AS INTEGER) AS position,
       n, CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS n_levels
FROM c
"""

ENTITY_TIMELINE_SQL = f"""
WITH {PREPARED_CTES},
t AS (
  SELECT id, name, CAST(row_number() OVER (PARTITION BY name ORDER BY start_date, id) AS INTEGER) AS attempt,
         CAST(count(*) OVER (PARTITION BY name) AS INTEGER) AS n_attempts,
         start_date, end_date, goal_usd, pledged_usd, goal_reached
  FROM prepared
)
SELECT * FROM t WHERE n_attempts >= 2
"""

FIRST_OCCURRENCE_FLAG_SQL = f"""
WITH {PREPARED_CTES}
SELECT id, name, orig_name FROM prepared
"""

GROUP_TOTAL_SQL = f"""
WITH {PREPARED_CTES}
SELECT id, true_category, count(*) OVER (PARTITION BY true_category) AS n_category,
  CAST(count(*) FILTER (WHERE goal_reached) OVER (PARTITION BY true_category) AS DOUBLE)
    / nullif(count(goal_reached) OVER (PARTITION BY true_category), 0) AS share_reached
FROM prepared
"""

CATEGORY_SUCCESS_REPORT_SQL = f"""
WITH {PREPARED_CTES},
{median_ci_sql('prepared', ['main_category'], 'pledged_usd')},
b AS (
  SELECT main_category, count(*) AS n,
    100.0 * count(*) FILTER (WHERE goal_reached) / nullif(count(goal_reached), 0) AS pct_reached,
    100.0 * count(*) FILTER (WHERE pledged_usd = 0) / nullif(count(pledged_usd), 0) AS pct_zero
  FROM prepared GROUP BY ALL
)
SELECT b.main_category, b.n, b.pct_reached, b.pct_zero, p.median, p.ci_low, p.ci_high,
       CAST(rank() OVER (ORDER BY b.pct_reached DESC NULLS LAST) AS INTEGER) AS rank
FROM b LEFT JOIN picked p ON p.main_category IS NOT DISTINCT FROM b.main_category
"""

COUNTRY_PROFILE_SQL = f"""
WITH {PREPARED_CTES},
{median_ci_sql('prepared', ['country'], 'goal_usd', 'g_')},
{median_ci_sql('prepared', ['country'], 'pledged_usd', 'p_')},
b AS (
  SELECT country, count(*) AS n, count(DISTINCT currency) AS n_currencies,
    100.0 * count(*) FILTER (WHERE goal_reached) / nullif(count(goal_reached), 0) AS pct_reached
  FROM prepared GROUP BY ALL
)
SELECT b.country, b.n, b.n_currencies, b.pct_reached, g.median AS goal_median, g.ci_low AS goal_ci_low,
  g.ci_high AS goal_ci_high, p.median AS pledged_median, p.ci_low AS pledged_ci_low, p.ci_high AS pledged_ci_high
FROM b LEFT JOIN g_picked g ON g.country IS NOT DISTINCT FROM b.country
LEFT JOIN p_picked p ON p.country IS NOT DISTINCT FROM b.country
"""
