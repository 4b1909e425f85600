"""Ingest and integrity jobs against their reference SQL at sf0.01 and on the odd tables."""

import pytest
from compare import assert_same

from pledgeworks.plans import audit as A
from pledgeworks.plans import audit_sql as S

CASES = [
    ("ingest_campaigns", ["id"]),
    ("load_rates", ["month", "currency"]),
    ("repair_country", ["id"]),
    ("convert_currency", ["id"]),
    ("name_text_features", ["id"]),
    ("calendar_features", ["id"]),
    ("table_shape", ["table_name"]),
    ("null_profile", ["table_name", "column_name"]),
    ("key_uniqueness", ["column_name"]),
    ("duplicate_names", ["name"]),
    ("unique_launch_within_name", ["name"]),
    ("category_pairs", ["main_category", "category"]),
    ("parse_check", ["column_name"]),
    ("rule_check", ["rule"]),
    ("sentinel_audit", ["currency"]),
    ("reconcile_usd_pledged", ["stat"]),
    ("top_ratio_outliers", ["id"]),
    ("first_per_group", ["main_category", "category"]),
    ("audit_campaigns", ["check"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, name, keys):
    assert_same(getattr(A, name)(spark, sf_dir), getattr(S, name.upper() + "_SQL"), sf_dir, keys, rel=1e-9)


ODD = [c for c in CASES if c[0] not in ("load_rates", "convert_currency", "reconcile_usd_pledged")]


@pytest.mark.parametrize("name,keys", ODD, ids=[c[0] for c in ODD])
def test_job_on_odd_tables(spark, odd_dir, name, keys):
    assert_same(getattr(A, name)(spark, odd_dir), getattr(S, name.upper() + "_SQL"), odd_dir, keys, rel=1e-9)


def test_conflicting_rates_fail_and_name_the_pair(spark, odd_dir):
    # The odd rate sheet delivers some months twice with different values.
    with pytest.raises(Exception, match="conflicting rates for month 2012-01-01"):
        A.load_rates(spark, odd_dir).collect()


def test_repeated_equal_months_count_once(spark):
    from pledgeworks.sources.rates import rates_long

    sheet = spark.createDataFrame(
        [("01/01/2015", 1.5, 1.0), ("01/01/2015", 1.5, 1.0), (None, None, None), ("01/02/2015", None, 1.0)],
        "rate_date string, gbp double, usd double")
    rows = sorted(rates_long(sheet).collect())
    assert [(str(r.month), r.currency, r.rate) for r in rows] == [
        ("2015-01-01", "GBP", 1.5), ("2015-01-01", "USD", 1.0), ("2015-02-01", "USD", 1.0)]
