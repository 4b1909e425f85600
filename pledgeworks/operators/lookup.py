"""Lookups learned from the data and applied with joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_lookup(df: DataFrame, key: str, value: str, exclude: Column | None = None,
                  out: str = "looked_up") -> DataFrame:
    """``(key, out)`` for keys whose rows carry exactly one distinct ``value``.

    Rows with a null ``value`` or matching ``exclude`` do not vote. Keys with
    zero or several values are absent, so an ambiguous key stays unresolved.
    """
    voters = df.where(F.col(value).isNotNull())
    if exclude is not None:
        voters = voters.where(~exclude)
    per_key = voters.groupBy(key).agg(
        F.min(value).alias("_min"), F.max(value).alias("_max"))
    return per_key.where(F.col("_min") == F.col("_max")).select(key, F.col("_min").alias(out))


def repair_by_lookup(df: DataFrame, target: str, sentinel: str, key: str,
                     lookup: DataFrame, looked_up: str = "looked_up") -> DataFrame:
    """Replace ``target == sentinel`` by the lookup's value for the row's ``key``.

    The lookup has one row per key and grows only with the number of keys
    (currencies here), so it is broadcast: most rows may share one; rows without an answer keep
    the sentinel.
    """
    joined = df.join(F.broadcast(lookup.select(key, looked_up)), key, "left")
    return joined.withColumn(
        target,
        F.when((F.col(target) == sentinel) & F.col(looked_up).isNotNull(), F.col(looked_up))
        .otherwise(F.col(target))).drop(looked_up)


def convert_by_month(df: DataFrame, rates: DataFrame, day: str, currency: str,
                     amounts: dict[str, str]) -> DataFrame:
    """Multiply amounts by the rate of ``currency`` in the month of ``day``.

    ``rates`` is the long ``(month, currency, rate)`` table; it has one row per
    month and currency, a size fixed by the calendar, not by the data. Rows
    without a rate keep null amounts. Adds ``rate_month`` and ``rate``.
    """
    r = rates.select(F.col("month").alias("rate_month"), F.col("currency").alias("_rate_currency"),
                     F.col("rate"))
    keyed = df.withColumn("rate_month", F.trunc(F.col(day), "month"))
    joined = keyed.join(F.broadcast(r), (keyed["rate_month"] == r["rate_month"])
                        & (keyed[currency] == r["_rate_currency"]), "left")
    joined = joined.drop(r["rate_month"]).drop("_rate_currency")
    return joined.withColumns({out: F.col(src) * F.col("rate") for out, src in amounts.items()})
