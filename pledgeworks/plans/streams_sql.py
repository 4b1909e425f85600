"""Reference SQL (DuckDB) for the streaming and upsert jobs: their results over the whole tables."""

from .reference_sql import INGESTED_CTES

# Distinct observations (exact repeats once), state trimmed and lower-cased.
_OBS = """obs AS (
  SELECT campaign_id, scraped_at, received_at, batch_id, lower(trim(state)) AS state, pledged, backers
  FROM (SELECT DISTINCT campaign_id, scraped_at, received_at, batch_id, state, pledged, backers
        FROM campaign_updates))"""

CAMPAIGN_STATES_SQL = f"""
WITH {_OBS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY scraped_at DESC NULLS LAST,
    received_at DESC NULLS LAST, pledged DESC NULLS LAST, backers DESC NULLS LAST, state DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY campaign_id) AS n_obs,
    min(scraped_at) OVER (PARTITION BY campaign_id) AS first_scraped_at,
    max(scraped_at) OVER (PARTITION BY campaign_id) AS last_scraped_at
  FROM obs)
SELECT campaign_id, n_obs, first_scraped_at, last_scraped_at, state, pledged, backers
FROM ranked WHERE rn = 1
"""

VALIDATED_CAMPAIGNS_SQL = f"WITH {INGESTED_CTES} SELECT * FROM ingested"

DAILY_LAUNCHES_SQL = f"""
WITH {INGESTED_CTES}
SELECT CAST(launched AS DATE) AS launch_day, main_category, count(*) AS n
FROM ingested WHERE CAST(launched AS DATE) <> DATE '1970-01-01'
GROUP BY 1, 2
"""

# Per field, the latest non-null value among observations after the export time.
_FIELD = """{c}_pick AS (
  SELECT campaign_id, {c} FROM (
    SELECT campaign_id, {c}, row_number() OVER (PARTITION BY campaign_id ORDER BY scraped_at DESC,
      received_at DESC NULLS LAST, pledged DESC NULLS LAST, backers DESC NULLS LAST, {c} DESC) AS rn
    FROM applying WHERE {c} IS NOT NULL) WHERE rn = 1)"""

MERGE_CAMPAIGN_UPDATES_SQL = f"""
WITH {INGESTED_CTES}, {_OBS},
applying AS (SELECT * FROM obs WHERE scraped_at > TIMESTAMP '2018-01-02 00:00:00'),
{_FIELD.format(c="state")},
{_FIELD.format(c="pledged")},
{_FIELD.format(c="backers")},
last_seen AS (SELECT campaign_id, max(scraped_at) AS as_of FROM applying GROUP BY campaign_id)
SELECT i.id, coalesce(s.state, i.state) AS state, coalesce(p.pledged, i.pledged) AS pledged,
  coalesce(b.backers, i.backers) AS backers,
  coalesce(l.as_of, TIMESTAMP '2018-01-02 00:00:00') AS as_of
FROM ingested i
LEFT JOIN state_pick s ON s.campaign_id = i.id
LEFT JOIN pledged_pick p ON p.campaign_id = i.id
LEFT JOIN backers_pick b ON b.campaign_id = i.id
LEFT JOIN last_seen l ON l.campaign_id = i.id
"""
