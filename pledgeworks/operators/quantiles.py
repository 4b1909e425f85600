"""Interpolated quantiles and plain medians built on the exact rank operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import join_null_safe
from .ranks import in_buckets, values_at_ranks


def linear_quantiles(df: DataFrame, keys: list[str], value: str,
                     probs: dict[str, float]) -> DataFrame:
    """Quantiles interpolated between order statistics, one column per name.

    For probability ``p`` and ``n`` sorted values, the position is
    ``h = 1 + (n - 1) p`` and the quantile is
    ``x[floor(h)] + (h - floor(h)) (x[floor(h) + 1] - x[floor(h)])``.
    Also returns ``n``, the count of non-null values.
    """
    if not keys:
        out = linear_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs)
        return out.drop("_all")
    rows, buckets = in_buckets(df, keys, value)
    groups = buckets.select(*keys, "n").dropDuplicates([*keys])
    wanted = []
    for name, p in probs.items():
        h = F.lit(1.0) + (F.col("n") - 1).cast("double") * F.lit(float(p))
        lo = F.floor(h).cast("long")
        hi = F.least(lo + 1, F.col("n"))
        wanted.append(F.struct(F.lit(f"{name}_a").alias("stat"), lo.alias("k")))
        wanted.append(F.struct(F.lit(f"{name}_b").alias("stat"), hi.alias("k")))
    targets = groups.select(*keys, F.explode(F.array(*wanted)).alias("t")).select(*keys, "t.stat", "t.k")
    found = values_at_ranks(rows, buckets, keys, value, targets)
    picked = found.groupBy(*keys).agg(*[
        F.max(F.when(F.col("stat") == s, F.col("value"))).alias(s)
        for name in probs for s in (f"{name}_a", f"{name}_b")])
    out = join_null_safe(groups, picked, keys, "left")
    cols = []
    for name, p in probs.items():
        h = F.lit(1.0) + (F.col("n") - 1).cast("double") * F.lit(float(p))
        frac = h - F.floor(h)
        a, b = F.col(f"{name}_a"), F.col(f"{name}_b")
        cols.append((a + frac * (b - a)).alias(name))
    return out.select(*keys, F.col("n").cast("long").alias("n"), *cols)


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """``keys, n, out``: the median (mean of the middle two for even counts)."""
    if not keys:
        return exact_median(df.withColumn("_all", F.lit(0)), ["_all"], value, out).drop("_all")
    rows, buckets = in_buckets(df, keys, value)
    groups = buckets.select(*keys, "n").dropDuplicates([*keys])
    targets = groups.select(*keys, F.explode(F.array(
        F.struct(F.lit("m1").alias("stat"), F.floor((F.col("n") + 1) / 2).cast("long").alias("k")),
        F.struct(F.lit("m2").alias("stat"), (F.floor(F.col("n") / 2) + 1).cast("long").alias("k")),
    )).alias("t")).select(*keys, "t.stat", "t.k")
    found = values_at_ranks(rows, buckets, keys, value, targets)
    picked = found.groupBy(*keys).agg(
        ((F.max(F.when(F.col("stat") == "m1", F.col("value")))
          + F.max(F.when(F.col("stat") == "m2", F.col("value")))) / 2).alias(out))
    return join_null_safe(groups, picked, keys, "left").select(*keys, F.col("n").cast("long").alias("n"), out)
