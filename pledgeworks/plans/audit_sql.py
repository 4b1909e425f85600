"""Reference SQL (DuckDB) for the ingest and integrity jobs in :mod:`.audit`."""

from .reference_sql import INGESTED_CTES, PREPARED_CTES, RATES_CTES

_TOK = "({c} IS NULL OR {c} IN ('', ' ', 'NA'))"
_STR = ["name", "category", "main_category", "currency", "deadline", "launched", "state", "country"]

INGEST_CAMPAIGNS_SQL = f"WITH {INGESTED_CTES} SELECT * FROM ingested"

LOAD_RATES_SQL = f"WITH {RATES_CTES} SELECT month, currency, rate FROM rates"

REPAIR_COUNTRY_SQL = f"""
WITH {PREPARED_CTES}
SELECT n.id, n.currency, l.country_repaired, l.country_repaired IS NOT NULL AS repaired
FROM named n LEFT JOIN country_lookup l ON l.currency = n.currency
WHERE n.country = 'N,0"'
"""

CONVERT_CURRENCY_SQL = f"""
WITH {INGESTED_CTES}, {RATES_CTES}
SELECT i.id, CAST(date_trunc('month', i.deadline) AS DATE) AS rate_month, r.rate,
       i.goal * r.rate AS goal_usd, i.pledged * r.rate AS pledged_usd
FROM ingested i LEFT JOIN rates r ON r.month = date_trunc('month', i.deadline) AND r.currency = i.currency
"""

NAME_TEXT_FEATURES_SQL = f"""
WITH {INGESTED_CTES}
SELECT id, NOT regexp_matches(name, '\\p{{Lu}}') AS name_lcase, NOT regexp_matches(name, '\\p{{Ll}}') AS name_ucase,
  CAST(len(regexp_extract_all(name, '[^\\s\\p{{Z}}]+')) AS INTEGER) AS name_nb_word,
  CAST(len(regexp_extract_all(name, '[^\\s\\p{{Z}}]')) AS INTEGER) AS name_nb_char,
  regexp_matches(name, '[^\\p{{L}}\\p{{M}}\\p{{Nd}}\\p{{Pc}}]') AS name_spec_char
FROM ingested WHERE name IS NOT NULL
"""

CALENDAR_FEATURES_SQL = f"""
WITH {INGESTED_CTES},
d AS (SELECT id, CAST(launched AS DATE) AS s, deadline AS e FROM ingested)
SELECT id, s AS start_date, e AS end_date, CAST(e - s AS INTEGER) AS time_span,
  CAST(isodow(s) AS INTEGER) AS start_wday, CAST(isodow(e) AS INTEGER) AS end_wday,
  CAST(day(s) AS INTEGER) AS start_day, CAST(day(e) AS INTEGER) AS end_day,
  CAST(month(s) AS INTEGER) AS start_month, CAST(month(e) AS INTEGER) AS end_month,
  CAST(quarter(s) AS INTEGER) AS start_quarter, CAST(quarter(e) AS INTEGER) AS end_quarter,
  month(s) <> month(e) AS diff_month, quarter(s) <> quarter(e) AS diff_quarter, year(s) <> year(e) AS diff_year
FROM d
"""

TABLE_SHAPE_SQL = """
SELECT 'campaigns' AS table_name, count(*) AS n_rows, 15 AS n_columns FROM campaigns
UNION ALL SELECT 'fx_rates', count(*), 15 FROM fx_rates
UNION ALL SELECT 'campaign_updates', count(*), 7 FROM campaign_updates
"""

_CAMP_COLS = ["id", "name", "category", "main_category", "currency", "deadline", "goal", "launched", "pledged",
              "state", "backers", "country", "usd_pledged", "usd_pledged_real", "usd_goal_real"]
_FX_COLS = ["rate_date", "aud", "cad", "chf", "dkk", "eur", "gbp", "hkd", "jpy", "mxn", "nok", "nzd", "sek",
            "sgd", "usd"]
_UPD_COLS = ["campaign_id", "scraped_at", "received_at", "batch_id", "state", "pledged", "backers"]


def _nulls(table: str, cols: list[str], tokens: bool) -> list[str]:
    out = []
    for c in cols:
        pred = _TOK.format(c=c) if tokens and c in _STR else f"{c} IS NULL"
        out.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                   f"count(*) FILTER (WHERE {pred}) AS n_null FROM {table}")
    return out


NULL_PROFILE_SQL = "SELECT *, n_null > 0 AS has_null FROM (\n" + "\nUNION ALL ".join(
    _nulls("campaigns", _CAMP_COLS, True) + _nulls("fx_rates", _FX_COLS, False)
    + _nulls("campaign_updates", _UPD_COLS, False)) + "\n)"

KEY_UNIQUENESS_SQL = """
WITH c AS (SELECT id, CASE WHEN name IN ('', ' ', 'NA') THEN NULL ELSE name END AS name FROM campaigns),
k AS (
  SELECT 'campaigns.id' AS column_name, count(*) AS n_rows,
         count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM c
  UNION ALL SELECT 'campaigns.name', count(*), count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) FROM c
  UNION ALL SELECT 'campaign_updates.campaign_id', count(*),
         count(DISTINCT campaign_id) + max(CASE WHEN campaign_id IS NULL THEN 1 ELSE 0 END) FROM campaign_updates
)
SELECT column_name, n_rows, n_distinct, n_distinct = n_rows AS is_key FROM k
"""

_NAMES = f"""
WITH {INGESTED_CTES},
nm AS (
  SELECT name, count(*) AS n_ids, min(launched) AS first_launched, count(DISTINCT launched) AS n_launch_times
  FROM ingested WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
)"""

DUPLICATE_NAMES_SQL = _NAMES + " SELECT name, n_ids, first_launched FROM nm"

UNIQUE_LAUNCH_WITHIN_NAME_SQL = _NAMES + \
    " SELECT name, n_ids, n_launch_times, n_launch_times = n_ids AS all_distinct FROM nm"

CATEGORY_PAIRS_SQL = f"""
WITH {INGESTED_CTES},
p AS (SELECT main_category, category, count(*) AS n FROM ingested GROUP BY ALL)
SELECT main_category, category, n, count(*) OVER (PARTITION BY category) AS n_mains FROM p
"""

PARSE_CHECK_SQL = f"""
WITH {INGESTED_CTES},
x AS (
  SELECT 'launched' AS column_name, count(launched) AS n_values,
         count(*) FILTER (WHERE launched IS NOT NULL AND launched_ts IS NULL) AS n_unparsed,
         count(*) FILTER (WHERE launched IS NULL) AS n_null FROM typed
  UNION ALL
  SELECT 'deadline', count(deadline), count(*) FILTER (WHERE deadline IS NOT NULL AND deadline_d IS NULL),
         count(*) FILTER (WHERE deadline IS NULL) FROM typed
)
SELECT *, n_unparsed = 0 AND n_null = 0 AS all_parse FROM x
"""

_RULES = [("goal_positive", "goal", "goal > 0"), ("pledged_non_negative", "pledged", "pledged >= 0"),
          ("backers_non_negative", "backers", "backers >= 0"),
          ("usd_pledged_real_non_negative", "usd_pledged_real", "usd_pledged_real >= 0"),
          ("usd_goal_real_positive", "usd_goal_real", "usd_goal_real > 0"),
          ("deadline_after_launch", "deadline IS NOT NULL AND launched", "deadline > CAST(launched AS DATE)")]

RULE_CHECK_SQL = f"WITH {INGESTED_CTES}, r AS (\n" + "\nUNION ALL ".join(
    f"SELECT '{n}' AS rule, count(*) FILTER (WHERE {i} IS NOT NULL) AS n_checked, "
    f"count(*) FILTER (WHERE {i} IS NOT NULL AND NOT ({p})) AS n_failed, "
    f"count(*) FILTER (WHERE NOT ({i} IS NOT NULL)) AS n_unknown FROM ingested" for n, i, p in _RULES
) + "\n) SELECT *, n_failed = 0 AS holds FROM r"

SENTINEL_AUDIT_SQL = f"""
WITH {PREPARED_CTES},
b AS (SELECT currency, count(*) AS n_before FROM named WHERE country = 'N,0"' GROUP BY ALL)
SELECT b.currency, b.n_before, l.country_repaired AS repaired_to,
       CASE WHEN l.country_repaired IS NULL THEN b.n_before ELSE 0 END AS n_after
FROM b LEFT JOIN country_lookup l ON l.currency IS NOT DISTINCT FROM b.currency
"""

RECONCILE_USD_PLEDGED_SQL = f"""
WITH {PREPARED_CTES},
j AS (SELECT p.pledged_usd AS a, i.usd_pledged_real AS b, i.usd_pledged AS c
      FROM prepared p JOIN ingested i USING (id) WHERE p.pledged_usd IS NOT NULL),
s AS (
  SELECT min(a) AS a_min, quantile_cont(a, 0.25) AS a_q1, quantile_cont(a, 0.5) AS a_median, avg(a) AS a_mean,
         quantile_cont(a, 0.75) AS a_q3, max(a) AS a_max,
         min(b) AS b_min, quantile_cont(b, 0.25) AS b_q1, quantile_cont(b, 0.5) AS b_median, avg(b) AS b_mean,
         quantile_cont(b, 0.75) AS b_q3, max(b) AS b_max,
         min(c) AS c_min, quantile_cont(c, 0.25) AS c_q1, quantile_cont(c, 0.5) AS c_median, avg(c) AS c_mean,
         quantile_cont(c, 0.75) AS c_q3, max(c) AS c_max
  FROM j
)
""" + "\nUNION ALL ".join(
    f"SELECT '{st}' AS stat, a_{st} AS recomputed, b_{st} AS supplied_real, c_{st} AS supplied_launch FROM s"
    for st in ["min", "q1", "median", "mean", "q3", "max"])

TOP_RATIO_OUTLIERS_SQL = f"""
WITH {INGESTED_CTES},
r AS (SELECT id, currency, pledged, usd_pledged_real, usd_pledged_real / pledged AS ratio FROM ingested
      WHERE pledged > 0 AND usd_pledged_real IS NOT NULL)
SELECT *, CAST(row_number() OVER (ORDER BY ratio DESC, id) AS INTEGER) AS rank FROM r
ORDER BY ratio DESC, id LIMIT 10
"""

FIRST_PER_GROUP_SQL = f"""
WITH {INGESTED_CTES}
SELECT main_category, category, min(id) AS id, arg_min_null(name, id) AS name, arg_min_null(country, id) AS country
FROM ingested GROUP BY ALL
"""

AUDIT_CAMPAIGNS_SQL = f"""
WITH {INGESTED_CTES},
a AS (
  SELECT (SELECT count(*) FROM campaigns) AS row_count, 15 AS column_count,
    (SELECT count(*) FROM campaigns) - count(*) AS repeated_rows, count(DISTINCT id) AS distinct_ids,
    count(*) FILTER (WHERE name IS NULL) AS null_name,
    count(*) FILTER (WHERE usd_pledged IS NULL) AS null_usd_pledged,
    count(*) FILTER (WHERE launched_ts IS NULL) AS bad_launched,
    count(*) FILTER (WHERE deadline_d IS NULL) AS bad_deadline,
    count(*) FILTER (WHERE CAST(launched_ts AS DATE) = DATE '1970-01-01') AS epoch_launch,
    count(*) FILTER (WHERE goal <= 0) AS goal_not_positive,
    count(*) FILTER (WHERE pledged < 0) AS pledged_negative,
    count(*) FILTER (WHERE backers < 0) AS backers_negative,
    count(*) FILTER (WHERE deadline_d <= CAST(launched_ts AS DATE)) AS deadline_not_after_launch,
    count(*) FILTER (WHERE country = 'N,0"') AS sentinel_country,
    count(*) FILTER (WHERE state = 'live') AS live_state
  FROM typed
)
SELECT "check", CAST(n AS BIGINT) AS n FROM (UNPIVOT a ON COLUMNS(*) INTO NAME "check" VALUE n)
"""
