"""Regression trees and the sketch medians, against their rules on small data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pledgeworks.plans import modelling


def plain_pruning(t, cp, min_split):
    """The pruned leaf above each grown leaf, node by node."""
    sse, inner = t.sse(), set()

    def cost(i):
        alone = sse[i] + cp * sse[0]
        if t.left[i] < 0:
            return alone
        below = cost(t.left[i]) + cost(t.right[i])
        if t.n[i] >= min_split and below < alone:
            inner.add(i)
            return below
        return alone

    def ends(i, end):
        end = end if end is not None else None if i in inner else i
        return [(i, end)] if t.left[i] < 0 else ends(t.left[i], end) + ends(t.right[i], end)

    cost(0)
    return [end for _, end in sorted(ends(0, None))]


@pytest.fixture(scope="module")
def grown(spark, small_dir):
    return modelling.regression_tree_fit(spark, small_dir).toPandas().set_index("node")


def test_fitted_tree_keeps_its_limits(grown):
    inner = grown[~grown.is_leaf]
    assert len(inner) and (inner.n >= 20).all() and (grown.n[grown.is_leaf] >= 7).all()
    for _, r in inner.iterrows():
        left, right = grown.loc[int(r.left)], grown.loc[int(r.right)]
        assert left.n + right.n == r.n and left.sse + right.sse <= r.sse + 1e-6


def test_pruning_never_grows_the_tree(spark, small_dir, grown):
    rows = modelling.tree_prune(spark, small_dir).orderBy("cp").collect()
    assert len(rows) == 100 and rows[0].n_leaves <= grown.is_leaf.sum()
    assert all(a.n_leaves >= b.n_leaves and a.train_sse <= b.train_sse + 1e-6 for a, b in zip(rows, rows[1:]))


def test_covered_holdout_has_only_levels_seen_in_training(spark, small_dir):
    split = modelling.cover_levels(spark, small_dir)
    rows = modelling.modelling_rows(spark, small_dir).join(split, "id")
    assert split.count() == modelling.modelling_rows(spark, small_dir).count()
    for f in ("true_category", "time_span", "goal_log_class", "country"):
        train, test = (rows.where(F.col("split") == s).select(f) for s in ("train", "test"))
        assert test.join(train, test[f].eqNullSafe(train[f]), "left_anti").count() == 0


def test_baselines_are_means_and_medians(spark, small_dir):
    y = np.array([r[0] for r in modelling.modelling_rows(spark, small_dir).select("pledged_log").collect()])
    got = {r.model: r for r in modelling.baseline_models(spark, small_dir).collect()}
    for name, value in (("naive_avg_log", y.mean()), ("naive_med_log", np.median(y))):
        assert got[name].prediction == pytest.approx(value) and got[name].rmse == pytest.approx(np.sqrt(((y - value) ** 2).mean()))
