"""The monthly exchange-rate sheet, wide on disk and long in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_rate_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The sheet as stored: ``rate_date`` text and one double column per currency."""
    return spark.read.parquet(path)


def read_rate_sheet_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The sheet from its spreadsheet CSV export; empty unnamed columns are dropped."""
    df = spark.read.option("header", True).option("sep", sep).csv(path)
    keep = [c for c in df.columns if c.strip() and not c.startswith("_c")]
    df = df.select(*keep)
    date_col = keep[0]
    return df.select(
        F.col(date_col).alias("rate_date"),
        *[F.col(c).try_cast("double").alias(c.lower()) for c in keep[1:]])


def rates_long(sheet: DataFrame, date_column: str = "rate_date",
               date_format: str = "dd/MM/yyyy") -> DataFrame:
    """Unpivot the sheet to ``(month date, currency string, rate double)``.

    Rows whose date is blank or does not parse are dropped, as are null cells.
    A month delivered twice with equal values counts once. Two different rates
    for one (month, currency) make the job fail with an error naming the pair.
    """
    currencies = [c for c in sheet.columns if c != date_column]
    dated = (sheet.withColumn("month", F.try_to_date(F.col(date_column), date_format))
             .where(F.col("month").isNotNull()))
    long = (dated.unpivot(["month"], currencies, "currency", "rate")
            .where(F.col("rate").isNotNull())
            .withColumn("currency", F.upper("currency"))
            .withColumn("rate", F.col("rate").cast(T.DoubleType())))
    per_key = long.groupBy("month", "currency").agg(
        F.min("rate").alias("rate"), F.max("rate").alias("_rate_max"))
    return per_key.select(
        "month", "currency",
        F.when(F.col("rate") == F.col("_rate_max"), F.col("rate"))
        .otherwise(F.raise_error(F.concat(
            F.lit("conflicting rates for month "), F.col("month").cast("string"),
            F.lit(" and currency "), F.col("currency")))).cast("double").alias("rate"))


def load_rates(spark: SparkSession, path: str) -> DataFrame:
    """The long rate table read from the sheet at ``path``."""
    return rates_long(read_rate_sheet(spark, path))
