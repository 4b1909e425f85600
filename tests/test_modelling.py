"""Modelling operators against brute-force versions on small rows built by the tests."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pledgeworks.operators.effects import fit_effects, holdout_sse, level_stats, predict_effects
from pledgeworks.operators.ranks import rank_levels
from pledgeworks.operators.splitting import stratified_split

FEATURES = ["a", "b", "c"]


def _rows(n=400, seed=7):
    rng = np.random.default_rng(seed)
    a = rng.choice(["x", "y", "z", "w"], n, p=[0.6, 0.2, 0.15, 0.05])
    b = rng.integers(0, 5, n)
    c = rng.choice(["p", "q", None], n)
    y = rng.normal(size=n) + (a == "x") * 1.5 + b * 0.3
    return pd.DataFrame({"id": np.arange(n), "a": a, "b": b, "c": c, "y": y})


def _brute_effects(pdf, features, lam):
    mu = pdf["y"].mean()
    r = pdf["y"] - mu
    tables = []
    for f in features:
        lv = pdf[f].astype(object).where(pdf[f].notna(), None).map(lambda v: None if v is None else str(v))
        key = lv.fillna("<null>")
        g = pd.DataFrame({"k": key, "r": r}).groupby("k")["r"]
        eff = g.sum() / (g.count() + lam)
        tables.append(eff)
        r = r - key.map(eff)
    return mu, tables


def test_sequential_effects_match_brute_force(spark):
    pdf = _rows()
    df = spark.createDataFrame(pdf)
    fit = fit_effects(df, FEATURES, "y", [0.0, 5.0])
    got = predict_effects(fit, df).select("id", "pred_0", "pred_1").toPandas().sort_values("id")
    for k, lam in enumerate([0.0, 5.0]):
        mu, tables = _brute_effects(pdf, FEATURES, lam)
        want = mu + sum(pdf[f].map(lambda v: "<null>" if v is None else str(v)).map(t)
                        for f, t in zip(FEATURES, tables))
        assert np.allclose(got[f"pred_{k}"].to_numpy(), want.to_numpy(), rtol=1e-9, atol=1e-9)


def test_holdout_sse_equals_direct_sum(spark):
    pdf = _rows()
    train, test = pdf.iloc[:300], pdf.iloc[300:]
    fit = fit_effects(spark.createDataFrame(train), FEATURES, "y", [0.0, 2.0])
    test = test[test["a"].isin(train["a"]) & test["b"].isin(train["b"])]
    tdf = spark.createDataFrame(test)
    stats = level_stats(tdf, FEATURES, "y", fit.mu, levels=fit.levels)
    sse = holdout_sse(stats, fit.effects)
    scored = predict_effects(fit, tdf).toPandas()
    for k in range(2):
        assert math.isclose(sse[k], ((scored[f"pred_{k}"] - scored["y"]) ** 2).sum(), rel_tol=1e-9)


def _phi(z):
    return 0.5 * (1 + math.erf(z / math.sqrt(2)))


def test_stratified_split_takes_ceil_share_per_stratum(spark):
    pdf = _rows(n=997)
    df = spark.createDataFrame(pdf)
    a = stratified_split(df, "id", "y", 0.1, seed=3)
    b = stratified_split(df, "id", "y", 0.1, seed=3)
    rows = a.toPandas()
    assert len(rows) == len(pdf) and rows["id"].is_unique
    for _, g in rows.groupby("stratum"):
        assert (g["split"] == "test").sum() == math.ceil(0.1 * len(g))
    assert sorted(a.collect()) == sorted(b.collect())


def test_rank_levels_orders_by_mean_then_level(spark):
    df = spark.createDataFrame(
        [("b", "US", 1.0), ("a", "US", 1.0), ("c", "GB", 0.0), ("c", "GB", 4.0), (None, "US", -1.0)],
        "cat string, country string, v double")
    got = {(r["column_name"], r["level"]): (r["n"], r["mean_v"], r["position"])
           for r in rank_levels(df, ["cat", "country"], "v").collect()}
    assert got[("cat", None)] == (1, -1.0, 1)
    assert got[("cat", "a")] == (1, 1.0, 2) and got[("cat", "b")] == (1, 1.0, 3)
    assert got[("cat", "c")] == (2, 2.0, 4)
    assert got[("country", "US")] == (3, 1 / 3, 1) and got[("country", "GB")] == (2, 2.0, 2)


def test_level_pairs_are_counted_without_texts(spark):
    from pledgeworks.operators.effects import count_pairs

    rows = spark.createDataFrame([("a", "x", "1"), ("a", "x", "2"), ("b", "y", "1"), ("b", "new", "1")], "l0 string, l1 string, l2 string")
    pairs = {k: sorted(zip(*(v.tolist() for v in found))) for k, found in count_pairs(rows, [["a", "b"], ["x", "y"], ["1", "2"]]).items()}
    assert pairs == {(0, 1): [(0, 0, 2.0), (1, 1, 1.0)], (0, 2): [(0, 0, 1.0), (0, 1, 1.0), (1, 0, 2.0)], (1, 2): [(0, 0, 1.0), (0, 1, 1.0), (1, 0, 1.0)]}


def test_rows_with_a_level_unknown_to_training_are_moved(spark):
    from pledgeworks.operators.splitting import cover_levels

    rows = [(1, "a", 1, "train"), (2, "a", 1, "test"), (3, None, 1, "test"), (4, "a", 2, "test"), (5, "b", 1, "train")]
    got = cover_levels(spark.createDataFrame(rows, "id int, f string, g int, split string"), ["f", "g"])
    assert {r["id"]: r["split"] for r in got.collect()} == {1: "train", 2: "test", 3: "train", 4: "train", 5: "train"}
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
