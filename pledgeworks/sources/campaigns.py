"""The raw campaign export: declared schema, null tokens, typing, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of the export as stored; dates stay text until they are parsed.
RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("main_category", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("deadline", T.StringType()),
    T.StructField("goal", T.DoubleType()),
    T.StructField("launched", T.StringType()),
    T.StructField("pledged", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("backers", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("usd_pledged", T.DoubleType()),
    T.StructField("usd_pledged_real", T.DoubleType()),
    T.StructField("usd_goal_real", T.DoubleType()),
])

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
STRING_COLUMNS = [f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

# Exact cell values that the export uses for a missing value.
NULL_TOKENS = ["", " ", "NA"]

LAUNCHED_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
DEADLINE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def read_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """Read the export under its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_campaigns_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the export from CSV files with a header, under the same schema.

    Names may hold quotes (doubled), backslashes, line breaks and outer blanks. Because of the
    line breaks a file is read by one task, so large deliveries should come in many files.
    """
    return (spark.read.schema(RAW_SCHEMA).options(header=True, quote='"', escape='"', multiLine=True, lineSep="\n", mode="FAILFAST")
            .csv(path))


def null_token(c: Column | str, tokens: list[str] | None = None) -> Column:
    """The value, or null when it is exactly one of the null tokens."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(tokens or NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def map_null_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace the null tokens by null in the given (default: all string) columns."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: null_token(c) for c in cols})


def parse_timestamp_ntz(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone; null if not a real time."""
    c = F.col(c) if isinstance(c, str) else c
    parts = [F.regexp_extract(c, LAUNCHED_PATTERN, i).cast("int") for i in range(1, 7)]
    return F.when(c.rlike(LAUNCHED_PATTERN), F.try_make_timestamp_ntz(*parts))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` as a date; null if it is not a real calendar day."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DEADLINE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type the export and split it into campaigns and quarantined rows.

    Null tokens become null, exact repeats count once, ``launched`` becomes a
    timestamp without time zone and ``deadline`` a date. A row is quarantined
    when a date is missing or not a real calendar value, or when its id also
    carries a different row (every version of such an id is quarantined).

    Returns ``(campaigns, quarantine)``; the quarantine has the raw columns
    (as text dates) plus ``reason``.
    """
    rows = map_null_tokens(raw, STRING_COLUMNS).select(*RAW_COLUMNS)
    # The rows of an id are all alike when the least is also the greatest. So one aggregation per id
    # drops repeats and finds conflicts, and each row is shuffled once.
    version = F.struct(*[c for c in RAW_COLUMNS if c != "id"])
    per_id = rows.groupBy("id").agg(F.min(version).alias("_row"), F.max(version).alias("_last"))
    alike = F.col("_row") == F.col("_last")
    single = per_id.where(alike).select("id", "_row.*").withColumns({
        "_launched": parse_timestamp_ntz("launched"),
        "_deadline": parse_date("deadline"),
    })
    good = single.where(F.col("_launched").isNotNull() & F.col("_deadline").isNotNull())
    campaigns = good.select(
        *[F.col("_launched").alias("launched") if c == "launched"
          else F.col("_deadline").alias("deadline") if c == "deadline"
          else F.col(c) for c in RAW_COLUMNS])

    bad_dates = single.where(F.col("_launched").isNull() | F.col("_deadline").isNull()).select(
        *RAW_COLUMNS,
        F.when(F.col("_launched").isNull() & F.col("_deadline").isNull(), F.lit("bad_launched_and_deadline"))
        .when(F.col("_launched").isNull(), F.lit("bad_launched"))
        .otherwise(F.lit("bad_deadline")).alias("reason"))
    conflicts = (rows.join(per_id.where(~alike).select("id"), "id", "left_semi").dropDuplicates()
                 .select(*RAW_COLUMNS, F.lit("conflicting_id").alias("reason")))
    return campaigns, bad_dates.unionByName(conflicts)


def ingest_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """Typed campaigns, one row per valid id, read from the export at ``path``."""
    return ingest(read_campaigns(spark, path))[0]
