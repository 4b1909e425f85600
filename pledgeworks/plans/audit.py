"""Ingest, typing and integrity jobs over the raw export and the rate sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import calendar_features as calendar_columns
from ..functions.text import name_features
from ..operators.joins import join_null_safe
from ..operators.lookup import convert_by_month
from ..operators.quality import key_check, null_profile as null_profile_of, rule_report
from ..operators.quality import table_shape as shape_of
from ..operators.quantiles import linear_quantiles
from ..sources.campaigns import (NULL_TOKENS, RAW_COLUMNS, STRING_COLUMNS, map_null_tokens, parse_date,
                                 parse_timestamp_ntz)
from ..sources.snapshot import write_table
from ..sources.updates import read_updates
from .prepare import country_lookup, ingested_stage, prepared_campaigns, row_rules
from .stage import output_path
from .tables import (EPOCH_DAY, SENTINEL_COUNTRY, ingested, raw_campaigns, rates, table_path)


def ingest_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed campaigns, one row per valid id; writes the table and its quarantine."""
    campaigns, bad = ingested(spark, data_dir)
    out = output_path(spark, [table_path(data_dir, "campaigns")], "ingest_campaigns")
    write_table(campaigns, f"{out}/campaigns")
    write_table(bad, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/campaigns")


def load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long ``(month, currency, rate)`` table; writes it for the conversion jobs."""
    out = output_path(spark, [table_path(data_dir, "fx_rates")], "load_rates")
    write_table(rates(spark, data_dir), out)
    return spark.read.parquet(out)


def repair_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each named campaign with the corrupt country, the country its currency implies."""
    campaigns = ingested_stage(spark, data_dir)
    named = campaigns.where(F.col("name").isNotNull())
    bad = named.where(F.col("country") == SENTINEL_COUNTRY).select("id", "currency")
    out = bad.join(country_lookup(named), "currency", "left")
    return out.select("id", "currency", "country_repaired",
                      F.col("country_repaired").isNotNull().alias("repaired"))


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal and pledge of every campaign in USD at its deadline month's rate."""
    campaigns = ingested_stage(spark, data_dir)
    conv = convert_by_month(campaigns, rates(spark, data_dir), "deadline", "currency",
                            {"goal_usd": "goal", "pledged_usd": "pledged"})
    return conv.select("id", "rate_month", "rate", "goal_usd", "pledged_usd")


def name_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case, word, character and special-character features of each campaign name."""
    campaigns = ingested_stage(spark, data_dir).where(F.col("name").isNotNull())
    return campaigns.select("id", *[c.alias(n) for n, c in name_features("name").items()])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, weekday, day, month and quarter of launch and deadline, and crossings."""
    campaigns = ingested_stage(spark, data_dir).select(
        "id", F.to_date("launched").alias("start_date"), F.col("deadline").alias("end_date"))
    return campaigns.select("id", "start_date", "end_date",
                            *[c.alias(n) for n, c in calendar_columns("start_date", "end_date").items()])


def _stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(table_path(data_dir, name))
            for name in ("campaigns", "fx_rates", "campaign_updates")}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of each raw table as stored."""
    return shape_of(_stored(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of every raw table; null tokens count in campaign text."""
    stored = _stored(spark, data_dir)
    tokens = {c: F.col(c).isNull() | F.col(c).isin(NULL_TOKENS) for c in STRING_COLUMNS}
    out = null_profile_of(stored["campaigns"], "campaigns", tokens)
    for name in ("fx_rates", "campaign_updates"):
        out = out.unionByName(null_profile_of(stored[name], name))
    return out


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the campaign id, the campaign name and the observed id identify rows."""
    raw = map_null_tokens(raw_campaigns(spark, data_dir), STRING_COLUMNS)
    upd = read_updates(spark, table_path(data_dir, "campaign_updates"))
    return (key_check(raw, "id", "campaigns.id")
            .unionByName(key_check(raw, "name", "campaigns.name"))
            .unionByName(key_check(upd, "campaign_id", "campaign_updates.campaign_id")))


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    campaigns = ingested_stage(spark, data_dir).where(F.col("name").isNotNull())
    return campaigns.groupBy("name").agg(
        F.count(F.lit(1)).cast("long").alias("n_ids"),
        F.min("launched").alias("first_launched"),
        F.count_distinct("launched").cast("long").alias("n_launch_times"))


def duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names carried by more than one campaign, with counts and first launch."""
    return _names(spark, data_dir).where(F.col("n_ids") >= 2).select("name", "n_ids", "first_launched")


def unique_launch_within_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """For repeated names, whether their campaigns launched at distinct moments."""
    return _names(spark, data_dir).where(F.col("n_ids") >= 2).select(
        "name", "n_ids", "n_launch_times", (F.col("n_launch_times") == F.col("n_ids")).alias("all_distinct"))


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct main category and category pairs, their sizes and how widely a label is shared."""
    campaigns = ingested_stage(spark, data_dir)
    pairs = campaigns.groupBy("main_category", "category").agg(F.count(F.lit(1)).cast("long").alias("n"))
    mains = pairs.groupBy("category").agg(F.count(F.lit(1)).cast("long").alias("n_mains"))
    return join_null_safe(pairs, mains, ["category"]).select("main_category", "category", "n", "n_mains")


def _distinct_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_null_tokens(raw_campaigns(spark, data_dir), STRING_COLUMNS).select(*RAW_COLUMNS).dropDuplicates()


def parse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every launch time and deadline parses as a real calendar value."""
    rows = _distinct_raw(spark, data_dir)
    parsed = {"launched": parse_timestamp_ntz("launched"), "deadline": parse_date("deadline")}
    out = None
    for c, p in parsed.items():
        one = rows.agg(F.count(c).alias("n_values"),
                       F.count_if(F.col(c).isNotNull() & p.isNull()).alias("n_unparsed"),
                       F.count_if(F.col(c).isNull()).alias("n_null")).select(
            F.lit(c).alias("column_name"), *[F.col(x).cast("long") for x in ("n_values", "n_unparsed", "n_null")])
        out = one if out is None else out.unionByName(one)
    return out.withColumn("all_parse", (F.col("n_unparsed") == 0) & (F.col("n_null") == 0))


def rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row rules of the export: counts checked, failed and unknown, and whether each holds."""
    return rule_report(ingested_stage(spark, data_dir), row_rules())


def sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrupt country per currency before and after the currency repair."""
    named = ingested_stage(spark, data_dir).where(F.col("name").isNotNull())
    before = (named.where(F.col("country") == SENTINEL_COUNTRY).groupBy("currency")
              .agg(F.count(F.lit(1)).cast("long").alias("n_before")))
    out = join_null_safe(before, country_lookup(named), ["currency"], "left")
    return out.select("currency", "n_before", F.col("country_repaired").alias("repaired_to"),
                      F.when(F.col("country_repaired").isNull(), F.col("n_before"))
                      .otherwise(F.lit(0)).cast("long").alias("n_after"))


def reconcile_usd_pledged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of the recomputed USD pledge beside the export's own USD pledges."""
    prepared = prepared_campaigns(spark, data_dir).where(F.col("pledged_usd").isNotNull()).select("id", "pledged_usd")
    supplied = ingested_stage(spark, data_dir).select("id", "usd_pledged_real", "usd_pledged")
    rows = prepared.join(supplied, "id")
    cols = {"recomputed": "pledged_usd", "supplied_real": "usd_pledged_real", "supplied_launch": "usd_pledged"}
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("col"), F.col(v).alias("v")) for k, v in cols.items()])).alias("_c")
    ).select("_c.col", "_c.v")
    q = linear_quantiles(long, ["col"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    basic = long.where(F.col("v").isNotNull()).groupBy("col").agg(
        F.min("v").alias("min"), F.avg("v").alias("mean"), F.max("v").alias("max"))
    stats = ["min", "q1", "median", "mean", "q3", "max"]
    per_col = q.join(basic, "col").unpivot(["col"], stats, "stat", "value")
    return per_col.groupBy("stat").agg(*[
        F.max(F.when(F.col("col") == k, F.col("value"))).alias(k) for k in cols])


def top_ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten campaigns whose USD pledge implies the highest exchange rate."""
    rows = ingested_stage(spark, data_dir).where((F.col("pledged") > 0) & F.col("usd_pledged_real").isNotNull())
    rows = rows.select("id", "currency", "pledged", "usd_pledged_real",
                       (F.col("usd_pledged_real") / F.col("pledged")).alias("ratio"))
    top = rows.orderBy(F.col("ratio").desc(), F.col("id").asc()).limit(10)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("ratio").desc(), F.col("id").asc())).cast("int"))


def first_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example campaign per main category and category pair: the smallest id."""
    campaigns = ingested_stage(spark, data_dir)
    first = campaigns.groupBy("main_category", "category").agg(F.min(F.struct("id", "name", "country")).alias("f"))
    return first.select("main_category", "category", "f.id", "f.name", "f.country")


AUDIT_COLUMN_COUNT = len(RAW_COLUMNS)


def audit_table(raw: DataFrame) -> DataFrame:
    """Named integrity checks over the raw export, with counts; zero counts included."""
    mapped = map_null_tokens(raw, STRING_COLUMNS).select(*RAW_COLUMNS)
    distinct = mapped.dropDuplicates()
    launched = parse_timestamp_ntz("launched")
    deadline = parse_date("deadline")
    checks = {
        "null_name": F.col("name").isNull(),
        "null_usd_pledged": F.col("usd_pledged").isNull(),
        "bad_launched": launched.isNull(),
        "bad_deadline": deadline.isNull(),
        "epoch_launch": F.coalesce(F.to_date(launched) == F.lit(EPOCH_DAY), F.lit(False)),
        "goal_not_positive": F.coalesce(F.col("goal") <= 0, F.lit(False)),
        "pledged_negative": F.coalesce(F.col("pledged") < 0, F.lit(False)),
        "backers_negative": F.coalesce(F.col("backers") < 0, F.lit(False)),
        "deadline_not_after_launch": F.coalesce(deadline <= F.to_date(launched), F.lit(False)),
        "sentinel_country": F.coalesce(F.col("country") == SENTINEL_COUNTRY, F.lit(False)),
        "live_state": F.coalesce(F.col("state") == "live", F.lit(False)),
    }
    totals = mapped.agg(F.count(F.lit(1)).alias("row_count"))
    dist = distinct.agg(F.count(F.lit(1)).alias("_distinct_rows"), F.count_distinct("id").alias("distinct_ids"),
                        *[F.count_if(p).alias(n) for n, p in checks.items()])
    head = totals.join(dist, how="cross").select(
        "row_count", F.lit(AUDIT_COLUMN_COUNT).cast("long").alias("column_count"),
        (F.col("row_count") - F.col("_distinct_rows")).alias("repeated_rows"), "distinct_ids", *checks)
    names = ["row_count", "column_count", "repeated_rows", "distinct_ids", *checks]
    return head.unpivot([], names, "check", "n").select("check", F.col("n").cast("long"))


def audit_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integrity report of the export; always written, whatever it finds."""
    out = output_path(spark, [table_path(data_dir, "campaigns")], "audit_campaigns")
    write_table(audit_table(raw_campaigns(spark, data_dir)), out)
    return spark.read.parquet(out)


