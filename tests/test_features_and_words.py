"""Joint effects, name words, sketch errors and the forest against plain versions on small rows."""

from __future__ import annotations

import math
import unicodedata
from itertools import combinations

import numpy as np
import pytest
from pledgeworks.plans.explore import profile_errors
from pledgeworks.plans.interactions import joint_effects
from pledgeworks.plans.words import word_profile


def test_joint_effects_equal_a_row_by_row_version(spark):
    rng = np.random.default_rng(3)
    rows = [(rng.choice(["x", "y", None]), int(rng.integers(0, 30)), bool(rng.integers(0, 2)), float(rng.normal())) for _ in range(200)]
    got = {(r.feature_a, r.feature_b): r for r in joint_effects(spark.createDataFrame(rows, "b string, c int, a boolean, r double"), ["b", "c", "a"], "r").collect()}
    columns = {"b": 0, "c": 1, "a": 2}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    for f, g in combinations("abc", 2):
        cell = lambda r: (r[columns[f]], r[columns[g]])
        errors = []
        for i, r in enumerate(rows):
            others = [o[3] for j, o in enumerate(rows) if j != i and cell(o) == cell(r)]
            errors.append((r[3] - sum(others) / (len(others) + 5)) ** 2)
        assert got[f, g].n_cells == len(set(map(cell, rows)))
        assert got[f, g].rmse == pytest.approx(math.sqrt(sum(errors) / len(errors)))


def test_joint_effects_make_no_row_for_each_pair(spark):
    rows = spark.createDataFrame([("x", 1, 0.5), (None, 1, -0.5), (None, 1, 1.5)], "b string, c int, r double")
    out = joint_effects(rows, ["b", "c"], "r")
    assert [(r.feature_a, r.feature_b, r.n_cells) for r in out.collect()] == [("b", "c", 2)]
    assert "Generate" not in out._jdf.queryExecution().toString()


def plain_words(name):
    low = "".join("σ" if c == "ς" else c for c in ("".join(ch.lower() for ch in name or "")))
    inside = lambda c: unicodedata.category(c)[0] in "LM" or unicodedata.category(c) in ("Nd", "Pc")
    text = "".join(c if inside(c) else " " for c in low)
    return {w for w in text.split(" ") if any(unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" for c in w)}


def test_word_profile_equals_a_plain_version(spark):
    names = ["Re-Make: the MAKE_1, make!", "ΟΔΟΣ οδος", "", None, "___ -- !", "é é É", "٣ three", " make\tTHE", "𝒳y 🎲dice🎲", "ΣΣ a"] + ["the game"] * 9
    rows = [(n, None if i % 4 == 3 else i % 2 == 0, None if i % 5 == 4 else float(i * i)) for i, n in enumerate(names)]
    got = {r.word: r for r in word_profile(spark.createDataFrame(rows, "name string, goal_reached boolean, pledged_usd double")).collect()}
    assert set(got) == set().union(*(plain_words(n) for n in names))
    for word, r in got.items():
        mine = [x for x in rows if word in plain_words(x[0])]
        known, money = [x[1] for x in mine if x[1] is not None], [x[2] for x in mine if x[2] is not None]
        assert r.n == len(mine)
        assert r.pct_reached == (pytest.approx(100 * sum(known) / len(known)) if known else None)
        assert r.median == (pytest.approx(np.median(money)) if money else None)
        if 0 < len(money) <= 5:
            assert (r.ci_low, r.ci_high) == (0.0, max(money))


def test_profile_errors_count_only_what_differs(spark):
    kind = "dimension string, level string, " + ", ".join(f"{p}_{c} double" for p in ("goal", "pledged") for c in ("median", "ci_low", "ci_high"))
    exact = spark.createDataFrame([("d", None, 9.0, 0.0, 99.0, None, None, None), ("d", "x", 9.0, 9.0, 9.0, None, None, None)], kind)
    other = spark.createDataFrame([("d", None, 99.0, 0.0, 99.0, None, None, None), ("d", "x", 9.0, 9.0, 9.0, None, None, None)], kind)
    row, = profile_errors(exact, other).collect()
    assert tuple(row) == ("d", "goal_usd", 2, 1, pytest.approx(1.0), pytest.approx(1 / 6))
