"""Laws of the models that look ahead or beyond the additive one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pledgeworks.plans import backtest, modelling, success


def test_chances_follow_from_the_features_alone(spark, small_dir):
    rows = success.predict_success(spark, small_dir).toPandas()
    split = modelling.outer_split(spark, small_dir).where("split = 'test'")
    assert set(rows.id) == {r.id for r in split.collect()}
    assert ((rows.p_reached > 0) & (rows.p_reached < 1)).all() and rows.p_reached.nunique() > 10


def test_chances_beat_a_constant_guess(spark, small_dir):
    rows = modelling.modelling_rows(spark, small_dir).withColumn("goal_reached", F.col("goal_log") < 3.5)
    got = success.chances(success.fit_success(rows.where("id % 2 = 0")), rows.where("id % 2 = 1")).toPandas()
    loss = lambda p: -np.log(np.where(got.goal_reached, p, 1 - p)).mean()
    assert loss(got.p_reached) < 0.6 * loss(got.goal_reached.mean())


def test_a_year_is_judged_by_the_years_before(spark, small_dir, tmp_path):
    rows = modelling.modelling_rows(spark, small_dir).withColumn("year", 2014 + F.pmod("id", F.lit(3)))
    rows = rows.withColumn("start_date", F.make_date("year", F.lit(3), F.lit(1))).withColumn("end_date", F.make_date("year", F.lit(4), F.lit(1)))
    later = rows.withColumn("pledged_log", F.when(F.col("year") == 2016, F.lit(99.0)).otherwise(F.col("pledged_log")))
    one, same = (backtest.backtest(df, 2015, str(tmp_path / "tree")).first() for df in (rows, later))
    assert one == same and one.n_train == rows.where("year = 2014").count() and one.n_test == rows.where("year = 2015").count()
    assert one.rmse_ensemble <= (one.rmse_effects_16 + one.rmse_tree) / 2
    mean = rows.where("year = 2014").agg(F.avg("pledged_log")).first()[0]
    y = np.array([r[0] for r in rows.where("year = 2015").select("pledged_log").collect()])
    assert np.isclose(one.rmse_naive_mean, np.sqrt(((y - mean) ** 2).mean()))
    assert backtest.backtest(rows, 2014, str(tmp_path / "tree")).count() == 0
