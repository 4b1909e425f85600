"""Exploration reports over the prepared campaign table.

Every report reads the prepared stage table, groups it by one or more
dimensions and returns small result tables: counts by outcome, exact
medians with distribution-free intervals, histograms and smoothed
densities. Wide questions are answered in one pass by unpivoting the
dimensions to ``(dimension, level)`` rows first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.binning import anchored_year_start, decade_bin, width_bin_label
from ..functions.calendar import floor_quarter
from ..functions.maths import log1p10
from ..operators.density import kernel_density
from ..operators.intervals import approx_median_ci, binomial_ranks, median_ci, median_ci_long
from ..operators.joins import join_null_safe
from ..operators.quantiles import exact_median, linear_quantiles
from ..operators.ranks import row_ranks, top_n_with_ties
from ..sources.snapshot import snapshot
from .prepare import kept_rows, prepared_campaigns
from .stage import output_path
from .tables import ingested, rates, table_path

MONEY = ["goal_usd", "pledged_usd"]

BOOLEAN_DIMENSIONS = ["orig_name", "name_lcase", "name_ucase", "name_spec_char", "diff_cat",
                      "diff_month", "diff_quarter"]
INTEGER_DIMENSIONS = ["name_nb_word", "start_wday", "end_wday", "start_day", "end_day",
                      "start_month", "end_month", "start_quarter", "end_quarter"]
# Right-closed bins of width 5 over (0, hi].
BINNED_DIMENSIONS = {"name_nb_char": 100, "time_span": 95}
LABEL_DIMENSIONS = ["main_category", "true_category", "country", "currency"]


def dimension_levels(prepared: DataFrame) -> dict[str, Column]:
    """Each exploration dimension as a text level column."""
    levels: dict[str, Column] = {}
    for c in BOOLEAN_DIMENSIONS + INTEGER_DIMENSIONS:
        levels[c] = F.col(c).cast("string")
    for c, hi in BINNED_DIMENSIONS.items():
        levels[c] = width_bin_label(c, 0, hi, 5)
    for c in LABEL_DIMENSIONS:
        levels[c] = F.col(c)
    levels["launch_quarter"] = F.date_format(floor_quarter("start_date"), "yyyy-MM-dd")
    return levels


def by_dimension(prepared: DataFrame, carry: list[str]) -> DataFrame:
    """One row per (campaign, dimension): ``dimension, level`` plus ``carry``."""
    levels = dimension_levels(prepared)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), lv.alias("level")) for d, lv in levels.items()])
    return prepared.select(*carry, F.explode(pairs).alias("_d")).select("_d.dimension", "_d.level", *carry)


def _money_long(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MONEY])).alias("_m")
    ).select(*keys, "_m.measure", "_m.value")


def _wide_intervals(ci: DataFrame, keys: list[str]) -> DataFrame:
    """Turn ``(keys, measure, n, median, ci_low, ci_high)`` into goal_/pledged_ columns."""
    aggs = []
    for m, p in (("goal_usd", "goal"), ("pledged_usd", "pledged")):
        for c in ("median", "ci_low", "ci_high"):
            aggs.append(F.max(F.when(F.col("measure") == m, F.col(c))).alias(f"{p}_{c}"))
    return ci.groupBy(*keys).agg(*aggs)


def _outcome_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("goal_reached")).alias("n_reached"),
        F.count_if(~F.col("goal_reached")).alias("n_missed"))


def _segment_row(counts: DataFrame, ci: DataFrame) -> DataFrame:
    keys = ["dimension", "level"]
    return join_null_safe(counts, _wide_intervals(ci, keys), keys, "left").select(
        *keys, F.col("n").cast("long"), F.col("n_reached").cast("long"), F.col("n_missed").cast("long"),
        "goal_median", "goal_ci_low", "goal_ci_high", "pledged_median", "pledged_ci_low", "pledged_ci_high")


def segment_profile_table(prepared: DataFrame) -> DataFrame:
    """Counts by outcome and money medians with intervals per dimension level."""
    keys = ["dimension", "level"]
    return _segment_row(_outcome_counts(by_dimension(prepared, ["goal_reached"]), keys),
                        median_ci(_money_long(by_dimension(prepared, MONEY), keys), [*keys, "measure"], "value"))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by outcome and median goal and pledge with intervals, per dimension level; writes the table."""
    inputs = [table_path(data_dir, "campaigns"), table_path(data_dir, "fx_rates")]
    return snapshot(spark, segment_profile_table(prepared_campaigns(spark, data_dir)), output_path(spark, inputs, "segment_profile"))


def approx_median_ci_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment profile with sketch-based medians and intervals, for very large tables."""
    keys = ["dimension", "level"]
    long = by_dimension(prepared_campaigns(spark, data_dir), ["goal_reached", *MONEY])
    return _segment_row(_outcome_counts(long, keys), approx_median_ci(_money_long(long, keys), [*keys, "measure"], "value"))


def profile_errors(exact: DataFrame, approximate: DataFrame) -> DataFrame:
    """How far approximate medians and bounds lie from the exact ones, per dimension and measure.

    Errors are of ``log10(1 + value)``, over the median and both bounds of every level that has a value.
    """
    values = [(m, c, f"{p}_{c}") for m, p in (("goal_usd", "goal"), ("pledged_usd", "pledged")) for c in ("median", "ci_low", "ci_high")]
    long = lambda df, name: df.select("dimension", "level", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(c).alias("statistic"), F.col(column).alias(name)) for m, c, column in values])))
    both = join_null_safe(long(exact, "x"), long(approximate, "a"), ["dimension", "level", "measure", "statistic"]).where("x is not null")
    error = F.abs(log1p10("a") - log1p10("x"))
    return both.groupBy("dimension", "measure").agg(
        F.count_if(F.col("statistic") == "median").alias("n_levels"), F.count_if(F.col("a") != F.col("x")).alias("n_off"),
        F.max(error).alias("max_log_error"), F.avg(error).alias("mean_log_error"))


def segment_profile_approx_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measured error of the sketch medians and intervals in the segment profile."""
    return profile_errors(segment_profile(spark, data_dir), approx_median_ci_by_dimension(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per dimension level and outcome."""
    long = by_dimension(prepared_campaigns(spark, data_dir), ["goal_reached"])
    return (long.groupBy("dimension", "level", "goal_reached")
            .agg(F.count(F.lit(1)).cast("long").alias("n")))


def binomial_ranks_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval ranks for every group size above five in the segment profile."""
    long = by_dimension(prepared_campaigns(spark, data_dir), MONEY)
    sizes = long.groupBy("dimension", "level").agg(
        F.count("goal_usd").alias("a"), F.count("pledged_usd").alias("b"))
    ns = sizes.select(F.explode(F.array("a", "b")).alias("n")).where(F.col("n") > 5)
    return binomial_ranks(ns).select(F.col("n").cast("long"), "lo", "hi")


def median_ci_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median USD goal and pledge per main category, with 95% intervals."""
    prepared = prepared_campaigns(spark, data_dir)
    return median_ci_long(prepared, ["main_category"], MONEY).select(
        "main_category", "measure", "n", "median", "ci_low", "ci_high")


def median_ci_orig_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median goal and pledge with bounds for first and repeated names, long form."""
    prepared = prepared_campaigns(spark, data_dir)
    ci = median_ci_long(prepared, ["orig_name"], MONEY)
    return ci.select(
        "orig_name",
        F.when(F.col("measure") == "goal_usd", F.lit("median_goal")).otherwise(F.lit("median_pledged")).alias("type"),
        F.col("n").alias("nb"), "median", F.col("ci_low").alias("l_err"), F.col("ci_high").alias("u_err"))


STAT_MEASURES = ["goal_usd", "pledged_usd", "time_span", "name_nb_char", "name_nb_word"]


def _measures_long(df: DataFrame, measures: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("_m")).select("_m.measure", "_m.value")


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean, median and sample deviation of the main measures."""
    long = _measures_long(prepared_campaigns(spark, data_dir), STAT_MEASURES)
    basic = long.where(F.col("value").isNotNull()).groupBy("measure").agg(
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    med = exact_median(long, ["measure"], "value")
    return med.join(basic, "measure").select("measure", "n", "min", "max", "mean", "median", "sd")


def thresholds() -> dict[str, tuple[str, Column]]:
    """Money thresholds: the measure each reads and its predicate."""
    return {
        "pledged_zero": ("pledged_usd", F.col("pledged_usd") == 0),
        "pledged_upto_1": ("pledged_usd", (F.col("pledged_usd") > 0) & (F.col("pledged_usd") <= 1)),
        "pledged_over_1e6": ("pledged_usd", F.col("pledged_usd") > 1e6),
        "goal_upto_100": ("goal_usd", F.col("goal_usd") <= 100),
        "goal_over_1e6": ("goal_usd", F.col("goal_usd") > 1e6),
    }


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns at money thresholds, as counts and percentages of valid values."""
    prepared = prepared_campaigns(spark, data_dir)
    aggs = []
    rules = thresholds()
    for name, (col, pred) in rules.items():
        aggs += [F.count_if(pred).alias(f"{name}__n"), F.count(col).alias(f"{name}__v")]
    one = prepared.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("threshold"), F.col(f"{name}__n").alias("n"),
                              F.col(f"{name}__v").alias("n_valid")) for name in rules])
    return one.select(F.explode(rows).alias("t")).select(
        "t.threshold", F.col("t.n").cast("long").alias("n"), F.col("t.n_valid").cast("long").alias("n_valid"),
        F.try_divide(F.lit(100.0) * F.col("t.n"), F.col("t.n_valid")).alias("pct"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles, mean and maximum of USD goal and pledge."""
    long = _measures_long(prepared_campaigns(spark, data_dir), MONEY)
    q = linear_quantiles(long, ["measure"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    basic = long.where(F.col("value").isNotNull()).groupBy("measure").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"))
    return q.join(basic, "measure").select("measure", "n", "min", "q1", "median", "mean", "q3", "max")


def state_outcome_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export state against recomputed outcome, before the deadline cutoff."""
    campaigns, _ = ingested(spark, data_dir)
    rows = kept_rows(campaigns, rates(spark, data_dir))
    return rows.groupBy("state").agg(
        F.count_if(F.col("goal_reached")).cast("long").alias("n_reached"),
        F.count_if(~F.col("goal_reached")).cast("long").alias("n_missed"),
        F.count_if(F.col("goal_reached").isNull()).cast("long").alias("n_unknown"))


def success_rate_by_goal_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share reaching the goal overall and per decade of the USD goal."""
    rows = prepared_campaigns(spark, data_dir).where(F.col("goal_reached").isNotNull())
    rows = rows.withColumn("goal_decade", decade_bin("goal_usd"))
    agg = rows.rollup("goal_decade").agg(
        F.grouping("goal_decade").alias("_all"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("goal_reached")).alias("_r"))
    return agg.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.lit("decade")).alias("scope"),
        F.col("goal_decade").cast("int"), F.col("n").cast("long"),
        (F.lit(100.0) * F.col("_r") / F.col("n")).alias("pct_reached"))


def grouped_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and median USD goal and pledge per main category and outcome."""
    prepared = prepared_campaigns(spark, data_dir)
    keys = ["main_category", "goal_reached"]
    counts = prepared.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n"))
    meds = None
    for m, out in (("goal_usd", "goal_median"), ("pledged_usd", "pledged_median")):
        one = exact_median(prepared, keys, m, out).drop("n")
        meds = one if meds is None else join_null_safe(meds, one, keys, "full")
    return join_null_safe(counts, meds, keys, "left").select(*keys, "n", "goal_median", "pledged_median")


UNIFORM_DIVISORS = {"start_wday": 7, "end_wday": 7, "start_day": 31, "end_day": 31,
                    "start_month": 12, "end_month": 12}


def uniform_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected count per level of each outcome if spread evenly over the levels."""
    rows = prepared_campaigns(spark, data_dir).where(F.col("goal_reached").isNotNull())
    outcome = rows.groupBy("goal_reached").agg(F.count(F.lit(1)).alias("n_outcome"))
    levels = rows.agg(F.count_distinct("main_category").alias("main_category"),
                      F.count_distinct("true_category").alias("true_category"))
    ks = F.array(*[F.struct(F.lit(d).alias("dimension"), F.lit(k).alias("k")) for d, k in UNIFORM_DIVISORS.items()],
                 *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("int").alias("k"))
                   for d in ("main_category", "true_category")])
    divisors = levels.select(F.explode(ks).alias("d")).select("d.dimension", F.col("d.k").cast("int").alias("k"))
    return outcome.join(F.broadcast(divisors), how="cross").select(
        "dimension", "goal_reached", "k", F.col("n_outcome").cast("long"),
        (F.col("n_outcome") / F.col("k")).alias("expected"))


def goal_decade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median USD pledge with interval per goal decade and outcome."""
    rows = prepared_campaigns(spark, data_dir).withColumn("goal_decade", decade_bin("goal_usd"))
    return median_ci(rows, ["goal_decade", "goal_reached"], "pledged_usd")


def short_campaign_month_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For campaigns of at most 30 days, how many cross into another month, by outcome."""
    rows = prepared_campaigns(spark, data_dir).where(F.col("time_span") <= 30)
    return rows.groupBy("diff_month", "goal_reached").agg(F.count(F.lit(1)).cast("long").alias("n"))


def anchored_year_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign count and longest name per year counted from the earliest launch."""
    prepared = prepared_campaigns(spark, data_dir)
    d0 = prepared.agg(F.min("start_date")).scalar()
    d_last = prepared.agg(F.max("start_date")).scalar()
    binned = prepared.withColumn("year_start", anchored_year_start("start_date", d0, d_last))
    return (binned.where(F.col("year_start").isNotNull()).groupBy("year_start")
            .agg(F.count(F.lit(1)).cast("long").alias("n"),
                 F.max("name_nb_char").cast("int").alias("max_name_nb_char")))


def group_and_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median goal and mean name length for each outcome and for all campaigns."""
    prepared = prepared_campaigns(spark, data_dir)
    groups = F.array_compact(F.array(F.col("goal_reached").cast("string"), F.lit("all")))
    rows = prepared.select(F.explode(groups).alias("group_name"), "goal_usd", "name_nb_char", "name_nb_word")
    means = rows.groupBy("group_name").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("name_nb_char").alias("mean_name_nb_char"), F.avg("name_nb_word").alias("mean_name_nb_word"))
    med = exact_median(rows, ["group_name"], "goal_usd", "median_goal_usd").drop("n")
    return means.join(med, "group_name", "left").select(
        "group_name", "n", "median_goal_usd", "mean_name_nb_char", "mean_name_nb_word")


HISTOGRAM_LIMITS = {"name_nb_word": (0, 30), "name_nb_char": (0, 100), "time_span": (0, 95)}


def unit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-width histograms of name words, name characters and duration per outcome."""
    prepared = prepared_campaigns(spark, data_dir)
    vals = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("int").alias("value"))
                     for m in HISTOGRAM_LIMITS])
    long = prepared.select("goal_reached", F.explode(vals).alias("_v")).select("_v.measure", "goal_reached", "_v.value")
    inside = F.lit(False)
    for m, (lo, hi) in HISTOGRAM_LIMITS.items():
        inside = inside | ((F.col("measure") == m) & F.col("value").between(lo, hi))
    return long.where(inside).groupBy("measure", "goal_reached", "value").agg(
        F.count(F.lit(1)).cast("long").alias("n"))


def kernel_density_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of USD pledge (all) and goal (per outcome) on a log10 axis."""
    prepared = prepared_campaigns(spark, data_dir)
    pledged = prepared.select(F.lit("pledged_usd").alias("measure"), F.lit("all").alias("group_name"),
                              F.col("pledged_usd").alias("x"))
    goal = prepared.where(F.col("goal_reached").isNotNull()).select(
        F.lit("goal_usd").alias("measure"), F.col("goal_reached").cast("string").alias("group_name"),
        F.col("goal_usd").alias("x"))
    vals = pledged.unionByName(goal).where((F.col("x") >= 1) & (F.col("x") <= 1e6))
    vals = vals.withColumn("u", F.log10("x"))
    dens = kernel_density(vals, ["measure", "group_name"], "u", 0.0, 6.0 / 511, 512, 0.05)
    return dens.select("measure", "group_name", "g", F.col("m").cast("long").alias("m"), "count", "density")


def daily_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches per day smoothed with a one-day kernel, by outcome and by country."""
    prepared = prepared_campaigns(spark, data_dir)
    d0 = prepared.agg(F.min(F.unix_date("start_date"))).scalar()
    d1 = prepared.agg(F.max(F.unix_date("start_date"))).scalar()
    by = F.array(
        F.struct(F.lit("goal_reached").alias("by_column"), F.col("goal_reached").cast("string").alias("level")),
        F.struct(F.lit("country").alias("by_column"), F.col("country").alias("level")))
    long = prepared.select(F.unix_date("start_date").alias("day"), F.explode(by).alias("_b")).select(
        "_b.by_column", "_b.level", "day").where(F.col("level").isNotNull())
    daily = long.groupBy("by_column", "level", "day").agg(F.count(F.lit(1)).alias("cnt"))
    dens = kernel_density(daily, ["by_column", "level"], "day", d0.cast("double"), 1.0, d1 - d0 + 1, 1.0,
                          weight="cnt")
    dens = dens.withColumn("day", (d0 + F.col("i")).cast("int"))
    out = join_null_safe(dens, daily.select("by_column", "level", "day", "cnt"), ["by_column", "level", "day"], "left")
    return out.select("by_column", "level", F.date_from_unix_date("day").alias("day"),
                      F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("n"),
                      F.col("count").alias("smoothed"))


def seasonal_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed launches by month of year, one curve per launch year."""
    prepared = prepared_campaigns(spark, data_dir)
    monthly = prepared.groupBy(F.year("start_date").alias("year"), F.month("start_date").alias("m")).agg(
        F.count(F.lit(1)).alias("cnt"))
    dens = kernel_density(monthly, ["year"], "m", 1.0, 0.1, 111, 0.45, weight="cnt")
    return dens.select(F.col("year").cast("int"), F.col("g").alias("x"), F.col("m").cast("long").alias("n_year"),
                       "count", "density")


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median USD goal and pledge with intervals per calendar quarter of launch."""
    rows = prepared_campaigns(spark, data_dir).withColumn("quarter_start", floor_quarter("start_date"))
    return median_ci_long(rows, ["quarter_start"], MONEY).select(
        "quarter_start", "measure", "n", "median", "ci_low", "ci_high")


def _log_bin(c: str) -> Column:
    x = F.col(c)
    b = F.floor(F.log10(x) * 10).cast("int")
    return F.when((x >= 1) & (x < 1e7), b).when(x == 1e7, F.lit(69))


def joint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-dimensional histogram of USD goal against pledge on log10 axes per outcome."""
    rows = prepared_campaigns(spark, data_dir).where(
        F.col("goal_reached").isNotNull() & F.col("goal_usd").isNotNull() & F.col("pledged_usd").isNotNull())
    binned = rows.select("goal_reached", _log_bin("goal_usd").alias("goal_bin"),
                         F.when(F.col("pledged_usd") == 0, F.lit(-1)).otherwise(_log_bin("pledged_usd")).alias("pledge_bin"))
    return (binned.where(F.col("goal_bin").isNotNull() & F.col("pledge_bin").isNotNull())
            .groupBy("goal_reached", "goal_bin", "pledge_bin").agg(F.count(F.lit(1)).cast("long").alias("n")))


def _category_pledge_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_ci(prepared_campaigns(spark, data_dir), ["true_category"], "pledged_usd")


def top_categories_by_median_pledge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 true categories with the highest median USD pledge, ties kept."""
    ci = _category_pledge_ci(spark, data_dir)
    return top_n_with_ties(ci, "median", 30, descending=True).select(
        "true_category", "n", "median", "ci_low", "ci_high", "rank")


def bottom_categories_by_median_pledge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 true categories with the lowest median USD pledge, ties kept."""
    ci = _category_pledge_ci(spark, data_dir)
    return top_n_with_ties(ci, "median", 30, descending=False).select(
        "true_category", "n", "median", "ci_low", "ci_high", "rank")


def _category_outcome_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = prepared_campaigns(spark, data_dir).where(F.col("goal_reached").isNotNull())
    per = rows.groupBy("true_category", "goal_reached").agg(F.count(F.lit(1)).alias("n"))
    size = rows.groupBy("true_category").agg(F.count(F.lit(1)).alias("n_category"))
    return join_null_safe(per, size, ["true_category"]).select(
        "true_category", "goal_reached", F.col("n").cast("long"), F.col("n_category").cast("long"))


def top_categories_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of the largest true categories: top 60 rows by size, ties kept."""
    return top_n_with_ties(_category_outcome_sizes(spark, data_dir), "n_category", 60, True).select(
        "true_category", "goal_reached", "n", "n_category", "rank")


def bottom_categories_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of the smallest true categories: bottom 60 rows by size, ties kept."""
    return top_n_with_ties(_category_outcome_sizes(spark, data_dir), "n_category", 60, False).select(
        "true_category", "goal_reached", "n", "n_category", "rank")


def magnitude_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decade bins of each campaign's USD goal and pledge."""
    return prepared_campaigns(spark, data_dir).select(
        "id", decade_bin("goal_usd").alias("goal_decade"), decade_bin("pledged_usd").alias("pledged_decade"))


LEVEL_COLUMNS = ["main_category", "category", "true_category", "country", "currency"]


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted levels of the categorical columns with positions and counts."""
    prepared = prepared_campaigns(spark, data_dir)
    long = prepared.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in LEVEL_COLUMNS
    ])).alias("_l")).select("_l.column_name", "_l.level").where(F.col("level").isNotNull())
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).cast("long").alias("n"))
    w = Window.partitionBy("column_name")
    return counts.select(
        "column_name", "level",
        F.row_number().over(w.orderBy("level")).cast("int").alias("position"), "n",
        F.count(F.lit(1)).over(w).cast("int").alias("n_levels"))


def entity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attempt under a name used by several campaigns, in launch order."""
    prepared = prepared_campaigns(spark, data_dir)
    ranked = row_ranks(prepared, ["name"], ["start_date", "id"], F.unix_date("start_date"), "attempt")
    return ranked.where(F.col("_group_n") >= 2).select(
        "id", "name", F.col("attempt").cast("int"), F.col("_group_n").cast("int").alias("n_attempts"),
        "start_date", "end_date", "goal_usd", "pledged_usd", "goal_reached")


def first_occurrence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each kept campaign is the first launched under its name."""
    return prepared_campaigns(spark, data_dir).select("id", "name", "orig_name")


def group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and success share of each campaign's true category, on every row."""
    prepared = prepared_campaigns(spark, data_dir)
    per = prepared.groupBy("true_category").agg(
        F.count(F.lit(1)).alias("n_category"),
        F.count_if(F.col("goal_reached")).alias("_r"), F.count("goal_reached").alias("_v"))
    per = per.select("true_category", F.col("n_category").cast("long"),
                     F.when(F.col("_v") > 0, F.col("_r") / F.col("_v")).alias("share_reached"))
    return join_null_safe(prepared.select("id", "true_category"), per, ["true_category"], "left")


def category_success_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per main category: size, success rate, share with no pledge, median pledge with interval."""
    prepared = prepared_campaigns(spark, data_dir)
    base = prepared.groupBy("main_category").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("goal_reached")), F.count("goal_reached")).alias("pct_reached"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("pledged_usd") == 0), F.count("pledged_usd")).alias("pct_zero"))
    ci = median_ci(prepared, ["main_category"], "pledged_usd").drop("n")
    out = join_null_safe(base, ci, ["main_category"], "left")
    rank = F.rank().over(Window.orderBy(F.col("pct_reached").desc_nulls_last())).cast("int")
    return out.select("main_category", "n", "pct_reached", "pct_zero", "median", "ci_low", "ci_high",
                      rank.alias("rank"))


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: count, currencies, success rate and money medians with intervals."""
    prepared = prepared_campaigns(spark, data_dir)
    base = prepared.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_distinct("currency").cast("long").alias("n_currencies"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("goal_reached")), F.count("goal_reached")).alias("pct_reached"))
    wide = _wide_intervals(median_ci_long(prepared, ["country"], MONEY), ["country"])
    return join_null_safe(base, wide, ["country"], "left").select(
        "country", "n", "n_currencies", "pct_reached", "goal_median", "goal_ci_low", "goal_ci_high",
        "pledged_median", "pledged_ci_low", "pledged_ci_high")


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct names per main category (HyperLogLog++)."""
    return prepared_campaigns(spark, data_dir).groupBy("main_category").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.approx_count_distinct("name", rsd=0.01).cast("long").alias("n_names"))
