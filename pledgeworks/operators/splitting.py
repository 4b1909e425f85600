"""Seeded stratified holdouts and level coverage, independent of partitioning.

Rows are ordered within a stratum by a seeded 64-bit hash of their key, so
the same seed picks the same rows whatever the partitioning or input order,
and another seed picks others. Where each stratum is cut, and which levels training lacks, is
found by aggregation. Each row is then judged where it is, so no split shuffles the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quantiles import linear_quantiles
from .ranks import in_buckets, values_at_ranks

QUARTILES = {"q0": 0.0, "q1": 0.25, "q2": 0.5, "q3": 0.75, "q4": 1.0}


def seeded_hash(key: str, seed: int) -> Column:
    """A 64-bit hash of ``key`` under ``seed``."""
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def quantile_strata(df: DataFrame, value: str) -> Column:
    """Stratum number of ``value`` among the distinct quartile edges of the column.

    Strata are the intervals between consecutive distinct edges, closed on
    the right, the first closed on both sides. With the quartiles sorted,
    the stratum is the number of distinct edges below the value (the top
    edge never is), and at least 1. The five quartiles come back as one
    small row and enter the expression as literals, so no join is needed.
    """
    q = linear_quantiles(df, [], value, QUARTILES).first()
    edges = [q[c] for c in ["q0", "q1", "q2", "q3"]]
    x = F.col(value)
    below = F.lit(0)
    for i, e in enumerate(edges):
        new = (e < x) if i == 0 else ((e < x) & (e != edges[i - 1]))
        below = below + new.cast("int")
    return F.greatest(F.lit(1), below).cast("int")


def split_rows(df: DataFrame, key: str, value: str, p: float, seed: int,
               test_label: str = "test", train_label: str = "train") -> DataFrame:
    """``df`` with ``stratum`` and ``split``: exactly ``ceil(p * size)`` rows per stratum are test. Keys must be unique."""
    strat = df.withColumn("stratum", quantile_strata(df, value)).withColumn("_place", F.struct(seeded_hash(key, seed).alias("h"), F.col(key).alias("k")))
    rows, buckets = in_buckets(strat, ["stratum"], "_place", F.shiftright("_place.h", 52))
    last = buckets.select("stratum", F.lit("last").alias("stat"), F.ceil(F.col("n") * F.lit(float(p))).alias("k")).distinct()
    cuts = values_at_ranks(rows, buckets, ["stratum"], "_place", last).select("stratum", F.col("value").alias("_cut"))
    return strat.join(F.broadcast(cuts), "stratum", "left").select(
        *df.columns, "stratum", F.when(F.col("_place") <= F.col("_cut"), F.lit(test_label)).otherwise(F.lit(train_label)).alias("split"))


def stratified_split(df: DataFrame, key: str, value: str, p: float, seed: int,
                     test_label: str = "test", train_label: str = "train") -> DataFrame:
    """``key, stratum, split`` of :func:`split_rows`."""
    return split_rows(df.select(key, value), key, value, p, seed, test_label, train_label).select(key, "stratum", "split")


def feature_levels(df: DataFrame, keep: list[str], features: list[str]) -> DataFrame:
    """The ``keep`` columns, ``feature`` and ``level``: a row for each feature, its value as text."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features])
    return df.select(*keep, F.explode(pairs).alias("_f")).select(*keep, "_f.feature", "_f.level")


def cover_levels(df: DataFrame, features: list[str], test_label: str = "test", train_label: str = "train") -> DataFrame:
    """Move test rows whose value of some feature never occurs in training, by changing their ``split``.

    Coverage is judged against the training rows as they were before any
    move. The levels that no training row has are few; they are looked up in the rows as literals.
    """
    levels = feature_levels(df, ["split"], features)
    new = levels.groupBy("feature", "level").agg(F.count_if(F.col("split") == train_label).alias("n")).where("n = 0")
    unseen: dict[str, list] = {}
    for r in new.collect():
        unseen.setdefault(r["feature"], []).append(r["level"])
    moved = F.lit(False)
    for feature, found in sorted(unseen.items()):
        level = F.col(feature).cast("string")
        moved = moved | F.when(level.isNull(), F.lit(None in found)).otherwise(level.isin([v for v in found if v is not None]))
    return df.withColumn("split", F.when(moved & (F.col("split") == test_label), F.lit(train_label)).otherwise(F.col("split")))
