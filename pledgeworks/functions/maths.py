"""Numeric helpers: log scaling and the standard normal distribution."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log1p10(c: Column | str) -> Column:
    """``log10(1 + x)``."""
    return F.log10(F.lit(1.0) + _col(c))


def inv_log1p10(c: Column | str) -> Column:
    """``10^x - 1``, the inverse of :func:`log1p10`."""
    return F.pow(F.lit(10.0), _col(c)) - F.lit(1.0)


def normal_pdf(z: Column, sd: float = 1.0) -> Column:
    """Density of N(0, sd^2) at ``z``."""
    return F.exp(-(z * z) / F.lit(2.0 * sd * sd)) / F.lit(sd * math.sqrt(2.0 * math.pi))


@F.pandas_udf(DoubleType())
def normal_cdf(z: pd.Series) -> pd.Series:
    """Standard normal distribution function to a double's precision, null for null. Spark SQL has no ``erf``."""
    return pd.Series([0.5 * math.erfc(-v / math.sqrt(2.0)) for v in z], dtype=float)
