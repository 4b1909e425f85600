"""Reference SQL (DuckDB dialect) for the typed and prepared campaign tables.

These CTE chains state in plain SQL what the Spark jobs compute. Tests run
them with DuckDB over the same Parquet tables, registered as views named
``campaigns``, ``fx_rates`` and ``campaign_updates``, and compare results.
"""

# Typed export: null tokens mapped, exact repeats removed, dates parsed,
# rows of conflicting ids and unparseable dates left out.
INGESTED_CTES = r"""
tok AS (
  SELECT DISTINCT id,
    CASE WHEN name IN ('', ' ', 'NA') THEN NULL ELSE name END AS name,
    CASE WHEN category IN ('', ' ', 'NA') THEN NULL ELSE category END AS category,
    CASE WHEN main_category IN ('', ' ', 'NA') THEN NULL ELSE main_category END AS main_category,
    CASE WHEN currency IN ('', ' ', 'NA') THEN NULL ELSE currency END AS currency,
    CASE WHEN deadline IN ('', ' ', 'NA') THEN NULL ELSE deadline END AS deadline,
    goal,
    CASE WHEN launched IN ('', ' ', 'NA') THEN NULL ELSE launched END AS launched,
    pledged,
    CASE WHEN state IN ('', ' ', 'NA') THEN NULL ELSE state END AS state,
    backers,
    CASE WHEN country IN ('', ' ', 'NA') THEN NULL ELSE country END AS country,
    usd_pledged, usd_pledged_real, usd_goal_real
  FROM campaigns
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(launched, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(launched, '%Y-%m-%d %H:%M:%S') END AS launched_ts,
    CASE WHEN regexp_full_match(deadline, '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(deadline, '%Y-%m-%d') AS DATE) END AS deadline_d
  FROM tok
),
single_ids AS (SELECT id FROM typed GROUP BY id HAVING count(*) = 1),
ingested AS (
  SELECT id, name, category, main_category, currency, deadline_d AS deadline, goal,
         launched_ts AS launched, pledged, state, backers, country, usd_pledged,
         usd_pledged_real, usd_goal_real
  FROM typed
  WHERE id IN (SELECT id FROM single_ids) AND launched_ts IS NOT NULL AND deadline_d IS NOT NULL
)"""

# Long rate table: one row per month and currency with a rate.
RATES_CTES = r"""
rate_rows AS (
  SELECT CAST(try_strptime(rate_date, '%d/%m/%Y') AS DATE) AS month, * EXCLUDE (rate_date)
  FROM fx_rates
),
rates AS (
  SELECT DISTINCT month, upper(currency) AS currency, rate
  FROM (UNPIVOT rate_rows ON COLUMNS(* EXCLUDE (month)) INTO NAME currency VALUE rate)
  WHERE month IS NOT NULL AND rate IS NOT NULL
)"""

PREPARED_CTES = INGESTED_CTES + "," + RATES_CTES + r""",
named AS (SELECT * FROM ingested WHERE name IS NOT NULL),
country_lookup AS (
  SELECT currency, min(country) AS country_repaired FROM named
  WHERE country IS NOT NULL AND country <> 'N,0"'
  GROUP BY currency HAVING count(DISTINCT country) = 1
),
repaired AS (
  SELECT n.* REPLACE (CASE WHEN n.country = 'N,0"' AND l.country_repaired IS NOT NULL
                           THEN l.country_repaired ELSE n.country END AS country)
  FROM named n LEFT JOIN country_lookup l ON n.currency = l.currency
),
kept_all AS (
  SELECT * FROM repaired
  WHERE country IS DISTINCT FROM 'N,0"'
    AND CAST(launched AS DATE) <> DATE '1970-01-01'
    AND coalesce(goal > 0, true) AND coalesce(pledged >= 0, true) AND coalesce(backers >= 0, true)
    AND coalesce(usd_pledged_real >= 0, true) AND coalesce(usd_goal_real > 0, true)
    AND coalesce(deadline > CAST(launched AS DATE), true)
),
kept AS (SELECT * FROM kept_all WHERE deadline <= DATE '2018-01-02'),
featured AS (
  SELECT k.id, k.name,
    NOT regexp_matches(k.name, '\p{Lu}') AS name_lcase,
    NOT regexp_matches(k.name, '\p{Ll}') AS name_ucase,
    CAST(len(regexp_extract_all(k.name, '[^\s\p{Z}]+')) AS INTEGER) AS name_nb_word,
    CAST(len(regexp_extract_all(k.name, '[^\s\p{Z}]')) AS INTEGER) AS name_nb_char,
    regexp_matches(k.name, '[^\p{L}\p{M}\p{Nd}\p{Pc}]') AS name_spec_char,
    k.category, k.main_category,
    k.main_category || ' | ' || k.category AS true_category,
    k.main_category <> k.category AS diff_cat,
    CAST(k.launched AS DATE) AS start_date, k.deadline AS end_date,
    CAST(k.deadline - CAST(k.launched AS DATE) AS INTEGER) AS time_span,
    CAST(isodow(CAST(k.launched AS DATE)) AS INTEGER) AS start_wday,
    CAST(isodow(k.deadline) AS INTEGER) AS end_wday,
    CAST(day(k.launched) AS INTEGER) AS start_day, CAST(day(k.deadline) AS INTEGER) AS end_day,
    CAST(month(k.launched) AS INTEGER) AS start_month, CAST(month(k.deadline) AS INTEGER) AS end_month,
    CAST(quarter(k.launched) AS INTEGER) AS start_quarter, CAST(quarter(k.deadline) AS INTEGER) AS end_quarter,
    month(k.launched) <> month(k.deadline) AS diff_month,
    quarter(k.launched) <> quarter(k.deadline) AS diff_quarter,
    year(k.launched) <> year(k.deadline) AS diff_year,
    k.currency, k.country,
    k.goal * r.rate AS goal_usd, k.pledged * r.rate AS pledged_usd
  FROM kept k LEFT JOIN rates r
    ON r.month = date_trunc('month', k.deadline) AND r.currency = k.currency
),
prepared AS (
  SELECT id, name,
    row_number() OVER (PARTITION BY name ORDER BY start_date, id) = 1 AS orig_name,
    name_lcase, name_ucase, name_nb_word, name_nb_char, name_spec_char, category,
    main_category, true_category, diff_cat, start_date, end_date, time_span, start_wday,
    end_wday, start_day, end_day, start_month, end_month, start_quarter, end_quarter,
    diff_month, diff_quarter, diff_year, currency, country, goal_usd, pledged_usd,
    pledged_usd >= goal_usd AS goal_reached
  FROM featured
)"""


def median_ci_sql(source: str, keys: list[str], value: str, prefix: str = "") -> str:
    """SQL body for median and interval per group of ``keys`` over ``value``.

    ``source`` must be a relation name in scope; the result is the CTE
    ``{prefix}picked``. The binomial ranks come from ``lgamma``, independently
    of the Spark route.
    """
    P = prefix
    k = ", ".join(keys)
    part = f"PARTITION BY {k}" if keys else ""
    join_on = " AND ".join(f"s.{c} IS NOT DISTINCT FROM g.{c}" for c in keys) or "TRUE"
    return f"""
{P}sorted_v AS (
  SELECT {k + ',' if keys else ''} {value} AS v,
         row_number() OVER ({part} ORDER BY {value}) AS r,
         count(*) OVER ({part}) AS n
  FROM {source} WHERE {value} IS NOT NULL
),
{P}sizes AS (SELECT DISTINCT n FROM {P}sorted_v WHERE n > 5),
{P}pmf AS (
  SELECT n, k, exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) - n * ln(2)) AS p
  FROM {P}sizes, LATERAL (SELECT unnest(range(0, n + 1)) AS k)
),
{P}cdf AS (SELECT n, k, sum(p) OVER (PARTITION BY n ORDER BY k) AS c FROM {P}pmf),
{P}bin_ranks AS (
  SELECT n, min(k) FILTER (WHERE c >= 0.025) AS lo, min(k) FILTER (WHERE c >= 0.975) AS hi
  FROM {P}cdf GROUP BY n
),
{P}g AS (SELECT DISTINCT {k + ',' if keys else ''} n FROM {P}sorted_v),
{P}picked AS (
  SELECT {', '.join('g.' + c for c in keys) + ',' if keys else ''} g.n,
    (max(s.v) FILTER (WHERE s.r = (g.n + 1) // 2) + max(s.v) FILTER (WHERE s.r = g.n // 2 + 1)) / 2 AS median,
    CASE WHEN g.n <= 5 THEN 0.0 ELSE max(s.v) FILTER (WHERE s.r = b.lo) END AS ci_low,
    CASE WHEN g.n <= 5 THEN max(s.v) ELSE max(s.v) FILTER (WHERE s.r = b.hi) END AS ci_high
  FROM {P}g g LEFT JOIN {P}bin_ranks b ON b.n = g.n
  JOIN {P}sorted_v s ON {join_on}
  GROUP BY {', '.join('g.' + c for c in keys) + ',' if keys else ''} g.n, b.lo, b.hi
)"""
