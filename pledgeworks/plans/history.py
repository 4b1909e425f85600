"""What the crawler's observations tell over time: dated states of each campaign, and odds along the way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import join_rows
from ..operators.upsert import FIELDS, ORDER
from ..sources.snapshot import write_table
from ..sources.updates import distinct_observations
from .merge import merged_outcomes
from .prepare import ingested_stage
from .stage import output_path
from .tables import EXPORT_TIME, table_path, updates


def dated_states(campaigns: DataFrame, observations: DataFrame, exported_at: dt.datetime) -> DataFrame:
    """``id, valid_from, valid_to`` and the state, pledge and backers of that period, for each period of each campaign.

    A field keeps its latest observed value until a newer one comes. At the export all three take the
    exported values, missing ones too. Observations of one moment are folded before the rows of a
    campaign are put in order, and moments that change nothing start no period.
    """
    at = F.lit(exported_at).cast("timestamp_ntz")
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct(*[F.col(o).alias(f"k_{o}") for o in ORDER], F.col(c).alias("v"))))["v"].alias(c) for c in FIELDS]
    seen = (distinct_observations(observations).where(F.col("scraped_at") != at)
            .groupBy(F.col("campaign_id").alias("id"), F.col("scraped_at").alias("valid_from")).agg(*newest)
            .join(campaigns.select("id"), "id", "left_semi"))
    moments = seen.unionByName(campaigns.select("id", at.alias("valid_from"), *FIELDS)).withColumn("since_export", F.col("valid_from") >= at)
    so_far = Window.partitionBy("id", "since_export").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, 0)
    known = moments.select("id", "valid_from", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in FIELDS])
    order = Window.partitionBy("id").orderBy("valid_from")
    values = F.struct(*FIELDS)
    changed = known.withColumn("first", F.lag("valid_from").over(order).isNull()).withColumn("before", F.lag(values).over(order))
    starts = changed.where(F.col("first") | ~F.col("before").eqNullSafe(values)).drop("first", "before")
    return starts.select("id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), *FIELDS)


def campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every campaign's successive states as dated periods; observations of unknown ids are written beside it."""
    campaigns, observations = ingested_stage(spark, data_dir), updates(spark, data_dir)
    inputs = [table_path(data_dir, "campaigns"), table_path(data_dir, "campaign_updates")]
    unknown = distinct_observations(observations).join(campaigns.select(F.col("id").alias("campaign_id")), "campaign_id", "left_anti")
    write_table(unknown, output_path(spark, inputs, "campaign_history/unknown_ids"))
    return dated_states(campaigns, observations, EXPORT_TIME)


def odds(observations: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``main_category, stage, funded, n, n_reached, pct_reached``: how campaigns ended that stood alike on their way.

    ``stage`` is the tenth of the run that an observation falls in, ``funded`` the tenths of the goal
    pledged by then, 10 at most. A campaign counts once wherever it was observed, however often.
    ``campaigns`` has ``id, main_category, start_date, end_date, time_span, goal, goal_reached``.
    """
    day = F.to_date("scraped_at")
    rows = observations.where("pledged is not null").select(F.col("campaign_id").alias("id"), day.alias("day"), "pledged").distinct()
    rows = rows.join(campaigns.where("goal_reached is not null"), "id").where("day >= start_date and day < end_date")
    stage = F.greatest(F.lit(1), F.ceil(10 * F.datediff("day", "start_date") / F.col("time_span"))).cast("int")
    funded = sum((10 * F.col("pledged") >= k * F.col("goal")).cast("int") for k in range(1, 11))
    places = rows.select("id", "main_category", "goal_reached", stage.alias("stage"), funded.alias("funded")).distinct()
    return places.groupBy("main_category", "stage", "funded").agg(
        F.count("*").alias("n"), F.count_if("goal_reached").alias("n_reached")).withColumn("pct_reached", 100 * F.col("n_reached") / F.col("n"))


def funding_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of campaigns equally far through their run and towards their goal, how many ended funded."""
    goals = ingested_stage(spark, data_dir).select("id", "goal")
    ended = merged_outcomes(spark, data_dir).select("id", "main_category", "start_date", "end_date", "time_span", "goal_reached")
    return odds(updates(spark, data_dir), join_rows(ended, goals, "id"))
