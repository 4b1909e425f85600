"""Exploration reports against their reference SQL at sf0.01."""

import pytest
from compare import assert_same

from pledgeworks.plans import explore as E
from pledgeworks.plans import explore_sql as S

CASES = [
    ("segment_profile", ["dimension", "level"]),
    ("segment_counts", ["dimension", "level", "goal_reached"]),
    ("median_ci_orig_name", ["orig_name", "type"]),
    ("global_stats", ["measure"]),
    ("threshold_counts", ["threshold"]),
    ("numeric_summary", ["measure"]),
    ("state_outcome_crosstab", ["state"]),
    ("success_rate_by_goal_decade", ["scope", "goal_decade"]),
    ("grouped_median", ["main_category", "goal_reached"]),
    ("uniform_baseline", ["dimension", "goal_reached"]),
    ("goal_decade_profile", ["goal_decade", "goal_reached"]),
    ("short_campaign_month_crossing", ["diff_month", "goal_reached"]),
    ("anchored_year_max", ["year_start"]),
    ("group_and_overall", ["group_name"]),
    ("unit_histogram", ["measure", "goal_reached", "value"]),
    ("kernel_density_money", ["measure", "group_name", "g"]),
    ("daily_intensity", ["by_column", "level", "day"]),
    ("seasonal_overlay", ["year", "x"]),
    ("quarterly_trend", ["quarter_start", "measure"]),
    ("joint_distribution", ["goal_reached", "goal_bin", "pledge_bin"]),
    ("top_categories_by_median_pledge", ["true_category"]),
    ("bottom_categories_by_median_pledge", ["true_category"]),
    ("top_categories_by_size", ["true_category", "goal_reached"]),
    ("bottom_categories_by_size", ["true_category", "goal_reached"]),
    ("magnitude_bins", ["id"]),
    ("category_levels", ["column_name", "level"]),
    ("entity_timeline", ["id"]),
    ("first_occurrence_flag", ["id"]),
    ("group_total", ["id"]),
    ("category_success_report", ["main_category"]),
    ("country_profile", ["country"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_dir, name, keys):
    df = getattr(E, name)(spark, sf_dir)
    sql = getattr(S, name.upper() + "_SQL")
    assert_same(df, sql, sf_dir, keys, rel=1e-7)


def test_binomial_ranks_profile(spark, sf_dir):
    assert_same(E.binomial_ranks_profile(spark, sf_dir), S.BINOMIAL_RANKS_SQL, sf_dir, ["n"])
