"""Order statistics and distances that move only the values they need."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgeworks.functions.maths import normal_cdf
from pledgeworks.operators.ranks import in_buckets, values_of


def test_only_values_near_a_wanted_rank_are_counted(spark):
    rows, buckets = in_buckets(spark.range(1, 20_001).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v")), ["g"], "v")
    middle = buckets.where("_off < 10000 and 10000 <= _off + _bn")
    found = values_of(rows, middle, ["g"], "v").agg(F.count("*"), F.min("v"), F.max("v")).first()
    assert found[0] < 500 and found[1] <= 10_000 <= found[2]


def test_normal_distribution_is_precise_in_its_tail(spark):
    z = [-12.0, -9.0, -1.5, 0.0, 3.0, None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in z], "z double").select(normal_cdf(F.col("z"))).collect()]
    assert got[-1] is None
    assert got[:-1] == pytest.approx([1.776482112077679e-33, 1.1285884059538405e-19, 0.06680720126885807, 0.5, 0.9986501019683699], rel=1e-12, abs=0)
