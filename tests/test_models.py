"""Model reports over the small table, recomputed in plain steps from the rows they rest on."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgeworks.plans import modelling

pytestmark = pytest.mark.usefixtures("quick_trees")


@pytest.fixture(scope="module")
def rows(spark, small_dir, quick_trees):
    return modelling.modelling_rows(spark, small_dir).toPandas().set_index("id")


def level(column):
    """Feature values as text, as the models compare them."""
    return column.map(lambda v: "<null>" if v is None or v != v else str(v).lower() if isinstance(v, (bool, np.bool_)) else str(int(v)) if not isinstance(v, str) else v)


def rmse(errors):
    return pytest.approx(float(np.sqrt((errors**2).mean())))


def test_single_effects_are_shrunken_level_means(spark, small_dir, rows):
    got = modelling.single_effect_model(spark, small_dir).toPandas()
    assert set(got.feature) == set(modelling.FEATURES)
    for feature in ("true_category", "name_lcase", "time_span", "goal_log_class"):
        y = (rows.pledged_log - rows.pledged_log.mean()).groupby(level(rows[feature]))
        mine = got[got.feature == feature].fillna({"level": "<null>"}).set_index("level")
        assert mine.n.to_dict() == y.count().to_dict()
        assert np.allclose(mine.effect, (y.sum() / (y.count() + 5)).loc[mine.index])


def test_inner_holdout_lies_inside_the_outer_training_rows(spark, small_dir, rows):
    inner = modelling.nested_split(spark, small_dir).toPandas().set_index("id").split
    outer = modelling.cover_levels(spark, small_dir).toPandas().set_index("id").split
    assert set(inner.index) == set(rows.index) and ((inner == "test") == (outer.loc[inner.index] == "test")).all()
    train, held = rows.loc[inner.index[inner == "train"]], rows.loc[inner.index[inner == "validation"]]
    assert 0 < len(held) <= 0.11 * (len(train) + len(held)) + 4
    for feature in modelling.FEATURES:
        assert set(level(held[feature])) <= set(level(train[feature]))


def test_screened_errors_are_those_of_the_tuned_single_models(spark, small_dir, rows):
    inner = modelling.nested_split(spark, small_dir).toPandas().set_index("id").split
    train, held = (rows.loc[inner.index[inner == s]] for s in ("train", "validation"))
    got = modelling.screen_features(spark, small_dir).toPandas().sort_values("rank")
    assert got["rank"].tolist() == list(range(1, 17)) and got.in_top8.sum() == 8
    found = got.dropna(subset=["lambda"])
    assert found.rmse.is_monotonic_increasing and len(found)
    for r in found.itertuples():
        y = (train.pledged_log - train.pledged_log.mean()).groupby(level(train[r.feature]))
        effect = y.sum() / (y.count() + found.loc[r.Index, "lambda"])
        assert r.rmse == rmse(train.pledged_log.mean() + level(held[r.feature]).map(effect) - held.pledged_log)


def test_scores_follow_from_the_residuals(spark, small_dir, rows):
    res = modelling.residuals(spark, small_dir).toPandas()
    assert len(res) == 4 * len(rows)
    naive = res[res.model == "naive_mean"].set_index("id").residual
    assert np.allclose(naive, rows.pledged_log.mean() - rows.pledged_log.loc[naive.index])
    board = modelling.model_leaderboard(spark, small_dir).toPandas().set_index("model")
    mae = modelling.backtransformed_mae(spark, small_dir).toPandas().set_index("model")
    density = modelling.residual_density(spark, small_dir).toPandas()
    for model, group in res.groupby("model"):
        assert board.rmse[model] == rmse(group.residual)
        assert board["rank"][model] == 1 + (board.rmse < board.rmse[model]).sum()
        assert mae.mae_ratio[model] == pytest.approx(10 ** group.residual.abs().mean() - 1)
        curve = density[density.model == model].sort_values("g")
        assert np.trapezoid(curve.density, curve.g) == pytest.approx(1, abs=0.02)


def test_tuned_tree_and_ensemble(spark, small_dir, rows):
    tuned = modelling.tree_tune(spark, small_dir).toPandas()
    best = tuned[tuned.chosen]
    assert len(tuned) == 100 and len(best) == 1 and best.rmse.iloc[0] == tuned.rmse.min()
    summary = modelling.tree_summary(spark, small_dir).toPandas()
    assert summary.n_splits.sum() == best.n_leaves_chosen.iloc[0] - 1
    assert not len(summary) or summary.importance.sum() == pytest.approx(1)
    tree = modelling.tree_predict(spark, small_dir).toPandas().set_index("id").prediction
    both = modelling.ensemble_mean(spark, small_dir).toPandas().set_index("id")
    assert np.allclose(both.pred_tree, tree.loc[both.index]) and np.allclose(both.pred_ensemble, (both.pred_16 + both.pred_tree) / 2)
    final = modelling.final_ensemble(spark, small_dir).toPandas().set_index("model")
    errors = tree - rows.pledged_log.loc[tree.index]
    assert final.rmse["tree"] == rmse(errors) and final.mae_ratio["tree"] == pytest.approx(10 ** errors.abs().mean() - 1)
    assert final.rmse["ensemble"] <= (final.rmse["tree"] + final.rmse["effects_16"]) / 2
    assert (final.n_train + final.n_test == len(rows)).all()


def test_compared_models_are_scored_on_the_inner_holdout(spark, small_dir, rows):
    inner = modelling.nested_split(spark, small_dir).toPandas().set_index("id").split
    train, held = (rows.pledged_log.loc[inner.index[inner == s]] for s in ("train", "validation"))
    got = modelling.compare_models(spark, small_dir).toPandas().set_index("model")
    assert len(got) == 22 and got.rmse.notna().all()
    assert got.rmse["naive_mean"] == rmse(train.mean() - held) and got.rmse["naive_median"] == rmse(train.median() - held)
    assert got.rmse["ensemble"] <= (got.rmse["tree"] + got.rmse["effects_16"]) / 2


def test_levels_of_rows_are_never_joined_back(spark, capsys):
    # A row has 16 levels, so a join by row would shuffle the table 16 times over.
    row = spark.range(50).select("id", F.lit(1.5).alias("pledged_log"), *[(F.col("id") % (i + 2)).alias(f) for i, f in enumerate(modelling.FEATURES)])
    capsys.readouterr()
    modelling.single_effects_table(row, 5.0).explain()
    assert "Join" not in capsys.readouterr().out
    assert modelling.single_effects_table(row, 5.0).agg(F.sum("n")).first()[0] == 50 * 16
