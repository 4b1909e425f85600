"""From the raw export to the prepared campaign table.

The order of the steps matters: the country lookup is learned from every
named campaign before any date filter, and the first-occurrence flag is
computed after every filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import calendar_features
from ..functions.text import name_features
from ..operators.joins import join_rows
from ..operators.lookup import convert_by_month, repair_by_lookup, unique_lookup
from ..sources.campaigns import RAW_COLUMNS
from ..sources.snapshot import write_table
from .stage import output_path, stage_table
from .tables import EPOCH_DAY, EXPORT_DAY, SENTINEL_COUNTRY, ingested, rates, table_path

PREPARED_COLUMNS = [
    "id", "name", "orig_name", "name_lcase", "name_ucase", "name_nb_word", "name_nb_char",
    "name_spec_char", "category", "main_category", "true_category", "diff_cat",
    "start_date", "end_date", "time_span", "start_wday", "end_wday", "start_day", "end_day",
    "start_month", "end_month", "start_quarter", "end_quarter", "diff_month", "diff_quarter",
    "diff_year", "currency", "country", "goal_usd", "pledged_usd", "goal_reached",
]


def row_rules() -> dict[str, tuple[list[str], Column]]:
    """Row rules of the export: the columns each reads, and the predicate."""
    return {
        "goal_positive": (["goal"], F.col("goal") > 0),
        "pledged_non_negative": (["pledged"], F.col("pledged") >= 0),
        "backers_non_negative": (["backers"], F.col("backers") >= 0),
        "usd_pledged_real_non_negative": (["usd_pledged_real"], F.col("usd_pledged_real") >= 0),
        "usd_goal_real_positive": (["usd_goal_real"], F.col("usd_goal_real") > 0),
        "deadline_after_launch": (["deadline", "launched"], F.col("deadline") > F.to_date("launched")),
    }


def country_lookup(named: DataFrame) -> DataFrame:
    """``(currency, country_repaired)`` for currencies used by exactly one real country."""
    return unique_lookup(named, "currency", "country",
                         exclude=F.col("country") == SENTINEL_COUNTRY, out="country_repaired")


def repair_country(campaigns: DataFrame) -> DataFrame:
    """Named campaigns with the corrupt country replaced where the currency says which."""
    named = campaigns.where(F.col("name").isNotNull())
    lookup = country_lookup(named).withColumnRenamed("country_repaired", "looked_up")
    return repair_by_lookup(named, "country", SENTINEL_COUNTRY, "currency", lookup)


def drop_reason(last_day: Column | dt.date | None = EXPORT_DAY) -> Column:
    """Why a repaired campaign is not kept, or null when it is kept; with no ``last_day``, any deadline will do."""
    expr = (F.when(F.col("country") == SENTINEL_COUNTRY, F.lit("unrepaired_country"))
            .when(F.to_date("launched") == F.lit(EPOCH_DAY), F.lit("epoch_launch")))
    if last_day is not None:
        expr = expr.when(F.col("deadline") > F.lit(last_day), F.lit("deadline_after_export"))
    for name, (_, pred) in row_rules().items():
        expr = expr.when(~pred, F.lit(f"rule_{name}"))
    return expr


def enrich(kept: DataFrame, rate_table: DataFrame) -> DataFrame:
    """Add text, calendar, category, currency and outcome features."""
    df = kept.withColumns({"start_date": F.to_date("launched"), "end_date": F.col("deadline")})
    df = df.withColumns(name_features("name"))
    df = df.withColumns(calendar_features("start_date", "end_date"))
    df = df.withColumns({
        "true_category": F.concat(F.col("main_category"), F.lit(" | "), F.col("category")),
        "diff_cat": F.col("main_category") != F.col("category"),
    })
    df = convert_by_month(df, rate_table, "end_date", "currency",
                          {"goal_usd": "goal", "pledged_usd": "pledged"})
    return df.withColumn("goal_reached", F.col("pledged_usd") >= F.col("goal_usd"))


def first_occurrence(df: DataFrame, name: str = "name", order: str = "start_date",
                     key: str = "id", out: str = "orig_name") -> DataFrame:
    """Flag the earliest row of each name (ties to the smallest key).

    One aggregate per name finds the first ``(order, key)``; the flag is then a
    join on the unique key, so a name carried by a huge share of the rows
    never lands in a single task. Most names are used once, so there are about as many firsts as rows.
    """
    firsts = (df.where(F.col(name).isNotNull())
              .groupBy(name).agg(F.min(F.struct(order, key)).alias("_first"))
              .select(F.col(f"_first.{key}").alias("_first_key")))
    flagged = join_rows(df, firsts, F.col(key) == F.col("_first_key"), "left")
    return flagged.withColumn(out, F.col("_first_key").isNotNull()).drop("_first_key")


def kept_rows(campaigns: DataFrame, rate_table: DataFrame) -> DataFrame:
    """Repaired, filtered and enriched campaigns of any deadline, with all typed columns kept."""
    repaired = repair_country(campaigns).withColumn("reason", drop_reason(last_day=None))
    return enrich(repaired.where(F.col("reason").isNull()).drop("reason"), rate_table)


def prepare(campaigns: DataFrame, rate_table: DataFrame, last_day: Column | dt.date = EXPORT_DAY,
            extra: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(prepared, dropped)`` from ingested campaigns and the long rate table; ``prepared`` also keeps the ``extra`` columns.

    ``dropped`` holds ``id``, ``reason`` and the typed columns of each row that
    was not kept: a null name, an unrepaired country, an epoch launch, a
    deadline after ``last_day``, or a broken row rule.
    """
    unnamed = campaigns.where(F.col("name").isNull()).withColumn("reason", F.lit("null_name"))
    repaired = repair_country(campaigns).withColumn("reason", drop_reason(last_day))
    kept = repaired.where(F.col("reason").isNull()).drop("reason").withColumn("launch_day", F.to_date("launched"))
    dropped = unnamed.unionByName(repaired.where(F.col("reason").isNotNull()))
    # Flagged before the derived columns are there, so that the join moves narrow rows.
    flagged = first_occurrence(kept, order="launch_day")
    prepared = enrich(flagged, rate_table).select(*PREPARED_COLUMNS, *extra)
    return prepared, dropped.select(*RAW_COLUMNS, "reason")


def prepared_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared campaign table of ``data_dir``, from its stage table."""
    inputs = [table_path(data_dir, "campaigns"), table_path(data_dir, "fx_rates")]
    return stage_table(spark, "prepared", inputs,
                       lambda: prepare(ingested_stage(spark, data_dir), rates(spark, data_dir))[0])


def ingested_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed campaigns of ``data_dir``, from their stage table."""
    return stage_table(spark, "ingested", [table_path(data_dir, "campaigns")],
                       lambda: ingested(spark, data_dir)[0])


def as_text_dates(df: DataFrame) -> DataFrame:
    """Typed campaign rows with their dates back as text, for the quarantine."""
    return df.withColumns({"launched": F.col("launched").cast("string"),
                           "deadline": F.col("deadline").cast("string")})


def write_prepared(campaigns: DataFrame, bad: DataFrame, rate_table: DataFrame, out_dir: str,
                   last_day: Column | dt.date = EXPORT_DAY, extra: Sequence[str] = ()) -> DataFrame:
    """Write the prepared table and the quarantine below ``out_dir``; ``bad`` are rows that could not be typed.

    Both are written with ``overwrite``, so a rerun after a stop replaces the
    output instead of appending to it. Returns the written prepared table.
    """
    prepared, dropped = prepare(campaigns, rate_table, last_day, extra)
    quarantine = (bad.withColumn("stage", F.lit("ingest"))
                  .unionByName(as_text_dates(dropped).withColumn("stage", F.lit("prepare"))))
    write_table(prepared, f"{out_dir}/prepared")
    write_table(quarantine, f"{out_dir}/quarantine")
    return campaigns.sparkSession.read.parquet(f"{out_dir}/prepared")


def prepare_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared table, written to the shared work folder and read back."""
    inputs = [table_path(data_dir, "campaigns"), table_path(data_dir, "fx_rates")]
    return write_prepared(ingested_stage(spark, data_dir), ingested(spark, data_dir)[1], rates(spark, data_dir), output_path(spark, inputs, "prepare_campaigns"))
