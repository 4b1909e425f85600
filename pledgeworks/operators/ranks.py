"""Exact ranks and order statistics that stay balanced under heavy skew.

A single group may hold a large share of all rows (a boolean dimension sends
half the table to one level), so ranks are never computed with one window
partition per group. Instead:

1. values are placed in fixed, order-preserving buckets (about 2% wide on a log scale);
2. bucket totals, which are small, give each bucket's offset in its group,
   and so the bucket that holds a wanted rank;
3. only the values of those buckets are then shuffled, counted and sorted.

The rank range of a distinct value is ``offset + running count``. A table of any
size is read twice, but little more than its bucket totals ever moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_null_safe

# Buckets per doubling of the absolute value.
BUCKETS_PER_DOUBLING = 32
_OFFSET = 1100 * BUCKETS_PER_DOUBLING
_TOP = 2 ** 62


def order_key(v: Column, per_doubling: int = BUCKETS_PER_DOUBLING) -> Column:
    """A bucket number that never decreases as the double ``v`` increases."""
    pos = F.floor(F.log2(v) * F.lit(float(per_doubling))) + F.lit(_OFFSET + 1)
    neg = -(F.floor(F.log2(-v) * F.lit(float(per_doubling))) + F.lit(_OFFSET + 1))
    return (F.when(F.isnan(v), F.lit(_TOP + 1))
            .when(v == float("inf"), F.lit(_TOP))
            .when(v == float("-inf"), F.lit(-_TOP))
            .when(v > 0, pos).when(v < 0, neg)
            .otherwise(F.lit(0))).cast("long")


def in_buckets(df: DataFrame, keys: list[str], value: str, bucket: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Place the non-null values of ``value`` in buckets within each group.

    Returns ``(rows, buckets)``:

    * ``rows``: ``keys, value, _b``, a row for each value;
    * ``buckets``: ``keys, _b, _bn, _off, n`` -- bucket sizes, their offsets
      and the group size ``n``.

    ``bucket`` must not decrease with ``value``; by default it is
    :func:`order_key` of a numeric value.
    """
    b = bucket if bucket is not None else order_key(F.col(value))
    rows = df.where(F.col(value).isNotNull()).select(*keys, value, b.alias("_b"))
    return rows, with_offsets(rows.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_bn")), keys)


def with_offsets(sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Adds to bucket sizes ``keys, _b, _bn`` how many values lie in earlier buckets (``_off``) and in the group (``n``)."""
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
            .withColumn("n", F.sum("_bn").over(Window.partitionBy(*keys))))


def values_of(rows: DataFrame, wanted: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The distinct values of the ``wanted`` buckets: ``c`` copies of each, ``_cum`` up to it within its bucket, and what ``wanted`` says.

    ``wanted`` has a few buckets for each group, so it is broadcast and the rows of other buckets stay where they are.
    """
    kept = join_null_safe(rows, F.broadcast(wanted.select(*keys, "_b")), [*keys, "_b"], "left_semi")
    counts = kept.groupBy(*keys, "_b", value).agg(F.count(F.lit(1)).alias("c"))
    within = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return join_null_safe(counts.withColumn("_cum", F.sum("c").over(within)), F.broadcast(wanted), [*keys, "_b"])


def values_at_ranks(rows: DataFrame, buckets: DataFrame, keys: list[str], value: str,
                    targets: DataFrame) -> DataFrame:
    """The value at rank ``k`` for each target row ``(keys..., stat, k)``, from :func:`in_buckets`.

    Targets are first matched to the bucket holding their rank (a join of two
    small tables). Only the values of those buckets are then counted and sorted.
    """
    tb = join_null_safe(targets, buckets.select(*keys, "_b", "_bn", "_off"), keys)
    tb = tb.where((F.col("k") > F.col("_off")) & (F.col("k") <= F.col("_off") + F.col("_bn")))
    wanted = tb.groupBy(*keys, "_b").agg(F.collect_list(F.struct("stat", "k", (F.col("k") - F.col("_off")).alias("place"))).alias("_wanted"))
    hit = values_of(rows, wanted, keys, value).select(*keys, F.col(value).alias("value"), "c", "_cum", F.inline("_wanted"))
    return hit.where((F.col("place") > F.col("_cum") - F.col("c")) & (F.col("place") <= F.col("_cum"))).select(*keys, "stat", "k", "value")


def row_ranks(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
              rank_col: str = "rank") -> DataFrame:
    """1-based ``row_number`` of each row within ``keys`` ordered by ``order``.

    ``bucket`` must not decrease along ``order`` (for instance the day of a
    date, or the top bits of a hash); rows are numbered within
    ``(keys, bucket)`` and shifted by the sizes of the earlier buckets, so no
    task holds a whole group. ``order`` must make rows unique within a group.
    """
    tagged = df.withColumn("_b", bucket)
    within = Window.partitionBy(*keys, "_b").orderBy(*order)
    tagged = tagged.withColumn("_rn", F.row_number().over(within))
    sizes = tagged.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
             .withColumn("_group_n", F.sum("_bn").over(Window.partitionBy(*keys))))
    out = join_null_safe(tagged, sizes.select(*keys, "_b", "_off", "_group_n"), [*keys, "_b"])
    return (out.withColumn(rank_col, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_b", "_rn", "_off"))


def top_n_with_ties(df: DataFrame, order_col: str, n: int, descending: bool = True,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``n``, ties at the boundary all kept.

    ``rank`` is 1 plus the number of rows with a strictly better value. The
    n-th best value is found with a bounded top-n sort; at most ``n``
    distinct values can rank within ``n``, so their rank table stays small
    enough to broadcast whatever the size of ``df``.
    """
    col = F.col(order_col)
    ordered = col.desc() if descending else col.asc()
    present = df.where(col.isNotNull())
    cutoff_row = present.select(order_col).orderBy(ordered).limit(n)
    cutoff = (cutoff_row.agg(F.min(order_col) if descending else F.max(order_col))).scalar()
    kept = present.where(col >= cutoff if descending else col <= cutoff)
    counts = kept.groupBy(order_col).agg(F.count(F.lit(1)).alias("_vn"))
    better = Window.orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(order_col, (F.coalesce(F.sum("_vn").over(better), F.lit(0)) + 1)
                          .cast("int").alias(rank_col))
    return kept.join(F.broadcast(ranks), order_col).where(F.col(rank_col) <= n)


def rank_levels(rows: DataFrame, columns: list[str], value: str) -> DataFrame:
    """Levels of each column ordered by the mean of ``value``, with positions from 1.

    The columns are stacked into ``(column_name, level)`` pairs and averaged
    with partial aggregation; only the small per-level table is then ranked,
    with ties broken by the level in code-point order.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
                                for c in columns]))
    long = rows.select(pairs.alias("p"), F.col(value).alias("v")).select("p.*", "v")
    means = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"),
                                                     F.avg("v").alias(f"mean_{value}"))
    order = Window.partitionBy("column_name").orderBy(F.col(f"mean_{value}").asc_nulls_last(),
                                                      F.col("level").asc_nulls_last())
    return means.withColumn("position", F.row_number().over(order).cast("int"))
