"""Gaussian kernel density on a fixed grid, from the moments of narrow cells.

Values are first summed up in cells of 1/32 bandwidth, as ``TERMS`` moments about the cell's
middle. For a value ``t`` and a grid point ``u`` bandwidths from that middle, the kernel
``exp(-(u - t)^2 / 2)`` is ``exp(-u^2 / 2) exp(-t^2 / 2)`` times the series of ``exp(u t)``, whose terms past
the last moment are below a double's precision. So each sum is as exact as one over
all values, while the work beyond the first pass follows the cells, however many values differ.

Each cell is sent only to the grid points within ``REACH`` bandwidths. Every term left out is
below the smallest double, so the sums are whole even far from all values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import join_null_safe

#: Bandwidths from a value to the last grid point that it adds to.
REACH = 40.0
CELLS_PER_BANDWIDTH = 32
#: Moments of a cell. With ``|u t| <= 40 / 64``, the first term left out is below 1e-16.
TERMS = 16


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def grid_value(lo, step, i: Column, digits: int = 10) -> Column:
    """Grid point ``lo + i * step``, rounded so that it is a stable key."""
    return F.round(_lit(lo) + i.cast("double") * _lit(step), digits)


def _middle(bandwidth: float) -> Column:
    return F.col("_cell") * F.lit(bandwidth / CELLS_PER_BANDWIDTH)


def density_cells(df: DataFrame, keys: list[str], value: str, weight: str, bandwidth: float) -> DataFrame:
    """``keys, _cell, _w, _m0, _m1 ...``: each cell's weight and its moments about the middle, in bandwidths."""
    placed = df.withColumn("_cell", F.round(F.col(value) * F.lit(CELLS_PER_BANDWIDTH / bandwidth)))
    placed = placed.withColumn("_t", (F.col(value) - _middle(bandwidth)) / F.lit(bandwidth))
    share = F.col(weight) * F.exp(-(F.col("_t") * F.col("_t")) / 2)
    return placed.groupBy(*keys, "_cell").agg(F.sum(weight).alias("_w"), *[
        F.sum(share * F.pow("_t", F.lit(float(k))) if k else share).alias(f"_m{k}") for k in range(TERMS)])


def kernel_density(df: DataFrame, keys: list[str], value: str, lo, step, n_grid,
                   bandwidth: float, weight: str | None = None,
                   reach: float = REACH) -> DataFrame:
    """``keys, i, g, m, count, density`` for every grid point of every group.

    ``count(g) = sum_w w * phi((g - x) / h) / h`` over the group's values and
    ``density = count / m`` with ``m`` the group's total weight. ``lo``,
    ``step`` and ``n_grid`` may be numbers or scalar columns.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    base = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_x"), w.alias("_w"))
    cells, middle = density_cells(base, keys, "_x", "_w", bandwidth), _middle(bandwidth)
    width = F.lit(reach * bandwidth)
    i_lo = F.greatest(F.lit(0), F.ceil((middle - width - _lit(lo)) / _lit(step)).cast("int"))
    i_hi = F.least(_lit(n_grid).cast("int") - 1, F.floor((middle + width - _lit(lo)) / _lit(step)).cast("int"))
    near = cells.where(i_lo <= i_hi).withColumn("i", F.explode(F.sequence(i_lo, i_hi)))
    near = near.withColumn("_u", (grid_value(lo, step, F.col("i")) - middle) / F.lit(bandwidth))
    series = F.col(f"_m{TERMS - 1}")
    for k in range(TERMS - 1, 0, -1):
        series = F.col(f"_m{k - 1}") + F.col("_u") / k * series
    kern = series * F.exp(-(F.col("_u") * F.col("_u")) / 2) / F.lit(bandwidth * math.sqrt(2 * math.pi))
    sums = near.groupBy(*keys, "i").agg(F.sum(kern).alias("count"))
    totals = cells.groupBy(*keys).agg(F.sum("_w").alias("m"))
    grid = totals.select(*keys, "m", F.explode(F.sequence(F.lit(0), _lit(n_grid).cast("int") - 1)).alias("i"))
    out = join_null_safe(grid, sums, [*keys, "i"], "left")
    return out.select(*keys, "i", grid_value(lo, step, F.col("i")).alias("g"), "m",
                      F.coalesce(F.col("count"), F.lit(0.0)).alias("count"),
                      (F.coalesce(F.col("count"), F.lit(0.0)) / F.col("m")).alias("density"))
