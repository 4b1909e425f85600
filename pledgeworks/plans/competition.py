"""How many campaigns of its own category each campaign ran beside, and whether crowding costs money."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import join_rows
from ..operators.quantiles import exact_median
from ..sources.snapshot import snapshot, write_table
from .prepare import prepared_campaigns
from .stage import output_path
from .tables import table_path

SPAN = ["true_category", "start_date", "end_date"]


def category_calendar(spans: DataFrame, levels: int) -> DataFrame:
    """Each category's days, from its first launch to its last end, with sums up to that day and peaks from it on.

    ``launched`` counts the launches up to the day and ``ended`` the ends before it; ``run`` adds up how many campaigns ran on each day so far,
    ``run_before`` without the day itself. ``peaks[k]`` is the highest number that ran on one of the ``2^k`` days from this one on.
    """
    turns = spans.select("true_category", F.inline(F.array(
        F.struct(F.col("start_date").alias("day"), F.col("n").alias("began"), F.lit(0).cast("long").alias("over")),
        F.struct(F.date_add("end_date", 1).alias("day"), F.lit(0).cast("long").alias("began"), F.col("n").alias("over")))))
    turns = turns.groupBy("true_category", "day").agg(F.sum("began").alias("began"), F.sum("over").alias("over"))
    days = turns.groupBy("true_category").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    by_day = Window.partitionBy("true_category").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
    out = days.join(turns, ["true_category", "day"], "left").select("true_category", "day", total("began").alias("launched"), total("over").alias("ended"))
    out = out.withColumn("running", F.col("launched") - F.col("ended")).withColumn("run", F.sum("running").over(so_far))
    out = out.withColumn("run_before", F.col("run") - F.col("running")).withColumn("_0", F.col("running"))
    for k in range(1, levels):
        out = out.withColumn(f"_{k}", F.greatest(f"_{k - 1}", F.lead(f"_{k - 1}", 2 ** (k - 1)).over(by_day)))
    return out.select("true_category", "day", "launched", "ended", "run", "run_before", F.array(*[f"_{k}" for k in range(levels)]).alias("peaks"))


def rivals(campaigns: DataFrame) -> DataFrame:
    """``id, n_rivals, mean_rivals, peak_rivals``: other campaigns of the category on a campaign's days, both ends included.

    No campaign is compared with another, nor spread over its days. Those of one category that share both
    dates are counted first. Each such span then looks up three days of the category's calendar: its first and last, whose
    sums differ by what lies between them, and the one from which a power of two of days reaches its end, as the peak
    of a span is that of two such stretches.
    """
    spans = campaigns.groupBy(*SPAN).agg(F.count("*").alias("n"))
    length = F.datediff("end_date", "start_date") + 1
    levels = (spans.agg(F.max(length)).first()[0] or 1).bit_length()
    power = F.floor(F.log2(length.cast("double") + 0.5)).cast("int")
    point = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).alias("sign"))
    asked = spans.select(*SPAN, power.alias("k"), F.inline(F.array(
        point(F.col("start_date"), -1), point(F.col("end_date"), 1), point(F.date_add("end_date", 1 - F.pow(F.lit(2), power).cast("int")), 0))))
    first, last = F.col("sign") == -1, F.col("sign") == 1
    met = join_rows(asked, category_calendar(spans, levels), ["true_category", "day"]).groupBy(*SPAN).agg(
        (F.sum(F.when(last, F.col("launched")).when(first, -F.col("ended")).otherwise(0)) - 1).alias("n_rivals"),
        F.sum(F.when(last, F.col("run")).when(first, -F.col("run_before")).otherwise(0)).alias("run"),
        (F.max(F.when(~last, F.get("peaks", F.col("k")))) - 1).alias("peak_rivals"))
    return join_rows(campaigns.select("id", *SPAN), met, SPAN).select("id", "n_rivals", (F.col("run") / length - 1).alias("mean_rivals"), "peak_rivals")


def competing_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's rivals; success rate and median pledge by how many there were are written beside it.

    Levels of that report double: no rival, up to 1, 2, 4, 8 ... on an average day.
    """
    inputs = [table_path(data_dir, "campaigns"), table_path(data_dir, "fx_rates")]
    prepared = prepared_campaigns(spark, data_dir)
    out = snapshot(spark, rivals(prepared), output_path(spark, inputs, "competition/rivals"))
    level = F.when(F.col("mean_rivals") > 0, F.pow(F.lit(2.0), F.greatest(F.lit(0), F.ceil(F.log2("mean_rivals"))))).otherwise(0.0)
    rows = join_rows(prepared.select("id", "goal_reached", "pledged_usd"), out, "id").withColumn("up_to", level)
    rates = rows.groupBy("up_to").agg(F.count("*").alias("n"), F.try_divide(100.0 * F.count_if("goal_reached"), F.count("goal_reached")).alias("pct_reached"))
    medians = exact_median(rows, ["up_to"], "pledged_usd", "median_pledge").drop("n")
    write_table(rates.join(medians, "up_to", "left"), output_path(spark, inputs, "competition/report"))
    return out
