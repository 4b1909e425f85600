"""Kernel densities against the plain sum over all values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgeworks.operators.density import density_cells, kernel_density


def test_density_equals_the_plain_sum(spark):
    values = [0.5] * 300 + [0.51, 0.51, 2.0, 3.999, -1.0, 9.0, None]
    rows = [("a", v) for v in values] + [(None, 1.0), ("only nulls", None)]
    got = kernel_density(spark.createDataFrame(rows, "g0 string, x double"), ["g0"], "x", 0.0, 0.1, 41, 0.05).collect()
    assert len(got) == 2 * 41
    for row in got:
        known = [v for g, v in rows if g == row.g0 and v is not None]
        plain = sum(math.exp(-((row.g - v) / 0.05) ** 2 / 2) / (0.05 * math.sqrt(2 * math.pi)) for v in known)
        assert row["count"] == pytest.approx(plain, rel=1e-9, abs=1e-9)
        assert (row.m, row.density) == (len(known), pytest.approx(plain / len(known), rel=1e-9, abs=1e-9))


def test_values_are_summed_up_before_they_meet_the_grid(spark):
    xs = np.arange(40_000) / 10_000 - 2
    values = spark.range(40_000).select(F.lit(1).alias("k"), (F.col("id") / 10_000 - 2).alias("x"))
    assert density_cells(values.withColumn("w", F.lit(1.0)), ["k"], "x", "w", 0.1).count() <= 4 / 0.1 * 32 + 1
    for row in kernel_density(values, ["k"], "x", -5.0, 0.25, 41, 0.1).collect():
        plain = np.exp(-((row.g - xs) / 0.1) ** 2 / 2).sum() / (0.1 * math.sqrt(2 * math.pi))
        assert row["count"] == pytest.approx(plain, rel=1e-10, abs=1e-300)
