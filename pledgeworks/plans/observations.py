"""Reports on what the crawler saw after the export: deliveries, changes of state, and pledges on their way to the goal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.updates import UPDATE_COLUMNS, distinct_observations, observation_order
from .prepare import ingested_stage
from .tables import updates


def _hours(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(3.6e9)


def late_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: its rows, repeats, rows over a day late, unknown campaigns, and the longest delay."""
    known = ingested_stage(spark, data_dir).select(F.col("id").alias("campaign_id"), F.lit(True).alias("known"))
    rows = updates(spark, data_dir).groupBy(*UPDATE_COLUMNS).agg(F.count("*").alias("copies")).join(known, "campaign_id", "left")
    delay = _hours("scraped_at", "received_at")
    total = lambda c: F.coalesce(F.sum(F.when(c, F.col("copies"))), F.lit(0)).cast("bigint")
    return rows.groupBy("batch_id").agg(
        F.sum("copies").alias("n"), F.sum(F.col("copies") - 1).alias("n_repeat"), total(delay > 24).alias("n_late"),
        total(F.col("known").isNull()).alias("n_unknown"), F.max(delay).alias("max_delay_hours"))


def update_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often campaigns went from one state to another between successive observations, and how many did."""
    seen = distinct_observations(updates(spark, data_dir)).where("state is not null")
    before = F.lag("state").over(Window.partitionBy("campaign_id").orderBy(*observation_order(desc=False)))
    moves = seen.select("campaign_id", before.alias("from_state"), F.col("state").alias("to_state")).where("from_state <> to_state")
    return (moves.groupBy("campaign_id", "from_state", "to_state").agg(F.count("*").alias("n"))
            .groupBy("from_state", "to_state").agg(F.sum("n").alias("n"), F.count("*").alias("n_campaigns")))


def pledge_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observed campaign: its highest pledge, and when and how long after launch it first met the goal."""
    seen = distinct_observations(updates(spark, data_dir)).where("pledged is not null").select(
        F.col("campaign_id").alias("id"), "scraped_at", F.col("pledged").alias("seen"))
    found = seen.join(ingested_stage(spark, data_dir).select("id", "goal", "launched"), "id").groupBy("id", "launched").agg(
        F.count("*").alias("n_obs"), F.max("seen").alias("max_pledged"),
        F.min(F.when(F.col("seen") >= F.col("goal"), F.col("scraped_at"))).alias("reached_at"))
    return found.select("id", "n_obs", "max_pledged", "reached_at", (_hours("launched", "reached_at") / 24).alias("days_to_goal"))
