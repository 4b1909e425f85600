"""Join helpers: null keys as equal values, and tables too large to broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with ``<=>`` so that a null key matches a null key.

    The right side's keys are renamed first, which keeps the condition
    unambiguous when both sides come from the same lineage; the output keeps
    the left side's key columns.
    """
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def join_rows(left: DataFrame, right: DataFrame, keys: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the campaigns, by sorting and merging them.

    A few columns of a compressed table look much smaller than they are. Left to
    those estimates, Spark gathers millions of rows on the driver to broadcast them.
    """
    return left.join(right.hint("merge"), keys, how)
