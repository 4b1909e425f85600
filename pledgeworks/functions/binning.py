"""Right-closed numeric bins and anchored date bins.

Numeric bins are ``(lo, hi]`` with the first bin optionally closed on the
left, and values outside the edges get no bin. Spark's ``Bucketizer`` and
``width_bucket`` are left-closed, which would misplace round values such as a
goal of exactly 1000, so the bins are written as explicit comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edge_bins(c: Column | str, edges: list[float], include_lowest: bool = True) -> Column:
    """Bin number 1..len(edges)-1 for right-closed intervals between ``edges``."""
    x = _col(c)
    first = (x >= edges[0]) if include_lowest else (x > edges[0])
    expr = F.when(first & (x <= edges[1]), F.lit(1))
    for i in range(2, len(edges)):
        expr = expr.when((x > edges[i - 1]) & (x <= edges[i]), F.lit(i))
    return expr.cast("int")


# Powers of ten from 1 to 1e8, the edges of the magnitude bins.
DECADE_EDGES = [1.0, 10.0, 100.0, 1e3, 1e4, 1e5, 1e6, 1e7, 1e8]


def decade_bin(c: Column | str) -> Column:
    """1 for [1, 10], then k for (10^(k-1), 10^k] up to 1e8; null outside."""
    return edge_bins(c, DECADE_EDGES, include_lowest=True)


def width_bin(c: Column | str, lo: float, hi: float, width: float,
              include_lowest: bool = False) -> Column:
    """Right-closed bins of ``width`` over ``(lo, hi]``; the index starts at 1.

    ``ceil((x - lo) / width)`` is corrected by one where rounding puts ``x``
    on the wrong side of an edge ``lo + i * width``.
    """
    x = _col(c)
    i = F.ceil((x - F.lit(lo)) / F.lit(width))
    lower = F.lit(lo) + (i - 1) * F.lit(width)
    upper = F.lit(lo) + i * F.lit(width)
    fixed = (F.when(x <= lower, i - 1).when(x > upper, i + 1).otherwise(i))
    inside = (x > lo) & (x <= hi)
    expr = F.when(inside, fixed)
    if include_lowest:
        expr = F.when(x == lo, F.lit(1)).otherwise(expr)
    return expr.cast("int")


def width_bin_label(c: Column | str, lo: int, hi: int, width: int) -> Column:
    """Label ``(a,b]`` of the right-closed integer-width bin holding ``c``; null outside."""
    i = width_bin(c, lo, hi, width)
    a = (F.lit(lo) + (i - 1) * F.lit(width)).cast("bigint").cast("string")
    b = (F.lit(lo) + i * F.lit(width)).cast("bigint").cast("string")
    return F.when(i.isNotNull(), F.concat(F.lit("("), a, F.lit(","), b, F.lit("]")))


def fine_class(c: Column | str, hi: float = 10.0, per_unit: int = 1000) -> Column:
    """Bin ``k`` with ``(k-1)/per_unit < x <= k/per_unit`` over ``[0, hi]``; 0 is bin 1."""
    x = _col(c)
    scale = F.lit(float(per_unit))
    k = F.ceil(x * scale)
    k = F.when(x <= (k - 1) / scale, k - 1).when(x > k / scale, k + 1).otherwise(k)
    return F.when(x == 0, F.lit(1)).when((x > 0) & (x <= hi), k).cast("int")


def anchored_year_start(d: Column | str, d0: Column, d_last: Column) -> Column:
    """Start of the yearly bin anchored at ``d0`` holding date ``d``.

    Bin j runs from ``d0 + j years`` (inclusive) to the next edge (exclusive);
    the last edge not after ``d_last`` closes the last bin, and later dates
    get null.
    """
    d = _col(d)
    months = F.floor(F.months_between(d, d0) / 12).cast("int")
    # months_between may be off by one around month ends; fix it with add_months.
    years = (F.when(F.add_months(d0, months * 12) > d, months - 1)
             .when(F.add_months(d0, (months + 1) * 12) <= d, months + 1)
             .otherwise(months))
    n_edges_years = F.floor(F.months_between(d_last, d0) / 12).cast("int")
    last_years = (F.when(F.add_months(d0, n_edges_years * 12) > d_last, n_edges_years - 1)
                  .when(F.add_months(d0, (n_edges_years + 1) * 12) <= d_last, n_edges_years + 1)
                  .otherwise(n_edges_years))
    # The last edge is d0 + last_years; the last bin is [edge(last-1), edge(last)].
    in_last = (years == last_years) & (d == F.add_months(d0, last_years * 12))
    bin_years = F.when(in_last, years - 1).otherwise(years)
    return F.when((bin_years >= 0) & (bin_years < last_years), F.add_months(d0, bin_years * 12))
