from compare import assert_same

from pledgeworks.plans.prepare import prepared_campaigns
from pledgeworks.plans.explore import median_ci_main_category
from pledgeworks.plans.explore_sql import MEDIAN_CI_MAIN_CATEGORY_SQL
from pledgeworks.plans.reference_sql import PREPARED_CTES


def test_prepared_matches_sql(spark, sf_dir):
    df = prepared_campaigns(spark, sf_dir)
    assert_same(df, f"WITH {PREPARED_CTES} SELECT * FROM prepared", sf_dir, ["id"])


def test_median_ci_main_category(spark, sf_dir):
    assert_same(median_ci_main_category(spark, sf_dir), MEDIAN_CI_MAIN_CATEGORY_SQL, sf_dir,
                ["main_category", "measure"])
