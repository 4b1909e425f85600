"""Periodic runs, ranked searches and largest products against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pledgeworks.llm import periodicity, products, ranking

DOCS = "doc_id bigint, text string, id string, row string, n string, term string"
rng = random.Random(11)
WORDS = ["".join(rng.choices("abcde", k=rng.randint(1, 3))) for _ in range(60)]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def frame(spark, texts, ids=None):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "y", "z") for i, t in zip(ids or range(len(texts)), texts)], DOCS)


# --- periodic runs

def plain_runs(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    x, found = np.array([hash(w) for w in words]), {}
    for p in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], x[:-p] == x[p:], [0]])))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a + p >= max(12, 2 * p):
                found.setdefault((a, b - a + p), p)
    again = {i for (start, length), p in found.items() for i in range(start + p, start + length)}
    return sorted((a, p, n) for (a, n), p in found.items()), " ".join(w for i, w in enumerate(words) if i not in again)


def test_runs_equal_a_plain_search(spark):
    long = prose(30_000).split()
    across = long[:7000] + long[7000:8500] * 3 + long[8500:9000] + long[100:103] * 4000 + long[9000:12_000] * 2 + long[12_000:12_500]
    texts = [None, "", " \n\t", "a", "a " * 11, "a " * 12, "a b " * 6, "a b " * 5 + "a", "x" + " a\tb\nc" * 5 + " é é", prose(25) + " " + prose(7) * 3,
             " ".join(across), "the " * 20_000, " ".join([prose(9)] * 40), " ".join(long), prose(3000)]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(20)] + texts[4:7]
    got = {r.id: r for r in periodicity.periodic_runs(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        runs, rest = plain_runs(text)
        assert [tuple(r) for r in got[i].runs] == runs and got[i].collapsed == rest, i


def test_rows_that_share_an_id_keep_their_own_runs(spark):
    rows = frame(spark, ["a " * 12, "a " * 30, "b", "b"], [None, None, 1, 1])
    assert sorted(len(r.runs) for r in periodicity.periodic_runs(rows).collect()) == [0, 0, 1, 1]
    assert periodicity.run_report(frame(spark, [])).count() == 0


# --- ranked search

def plain_ranking(docs, searches, k):
    terms = lambda s: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), s or "")))
    counts = [(i, terms(t)) for i, t in docs]
    n, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for name, text in searches:
        scores = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n // max(1, length)
            score = sum(x * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, x in terms(text).items() if t in c)
            scores += [(-score, i)] if score > 0 and i is not None else []
        out += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("searches", [65536, 3])
def test_ranking_equals_plain_scores(spark, monkeypatch, searches):
    monkeypatch.setattr(ranking, "SEARCHES", searches)  # few searches an index: several passes
    texts = [None, "", "É é ÀB ab", "Ab-ab_AB 12 1 2", "only once", prose(20_000)] + [prose(rng.randint(1, 40)) for _ in range(60)] + ["ab c d"] * 15
    ids = [*range(len(texts) - 1), None]
    asked = [(i, t) for i, t in enumerate(["ab AB ab", None, "", "é", "nowhere said", "c d", *[prose(12) for _ in range(6)]])]
    got = ranking.best_documents(frame(spark, texts, ids), spark.createDataFrame(asked * 2, "item_id int, text string"), k=4)
    assert sorted(map(tuple, got.collect())) == plain_ranking(list(zip(ids, texts)), asked, 4)


def test_nothing_to_search_or_to_find(spark):
    none, asked = frame(spark, []), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranking.ranking_report(none, asked).count() == 0
    assert ranking.ranking_report(frame(spark, ["a"]), asked.where("false")).count() == 0


# --- largest products

def plain_products(rows, every, k):
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, q in rows:
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, c)), j) for j, c in rows if j != i)[:k]
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("block, wave", [(1 << 22, 1 << 16), (40, 16)])
def test_products_equal_plain_ones(spark, monkeypatch, block, wave):
    monkeypatch.setattr(products, "BLOCK", block)  # few queries at once, and several waves
    monkeypatch.setattr(products, "WAVE", wave)
    monkeypatch.setattr(products, "GROWTH", 3)
    draw = np.random.default_rng(4)
    rows = [(i, (draw.normal(size=5) * draw.choice([0.1, 1, 5])).tolist()) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(40)]
    rows += [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0]), (402, [math.nan] * 5), (403, [math.inf] * 5), (404, [0.0] * 5), (405, [3e5, -2e5, 1e5, 0.5, 7e4]),
             (410, [-2e5, 3e5, 1e5, 0.25, 1.0])]
    table = spark.createDataFrame([(i, v, "x", 1, 2) for i, v in rows], "vec_id bigint, embedding array<double>, id string, vector int, length int")
    got = products.largest_products(table, table.vec_id % 10 == 0, k=7)
    assert sorted(map(tuple, got.collect())) == plain_products(rows, 10, 7)


def test_products_of_few_or_no_vectors(spark):
    kind = "vec_id bigint, embedding array<float>"
    assert products.product_report(spark.createDataFrame([], kind)).count() == 0
    two = spark.createDataFrame([(0, [1.0, 0.5]), (0, [1.0, 0.5]), (1, [0.5])], kind)
    assert [tuple(r) for r in products.product_report(two).collect()] == [(0, 1, 1, 1024 * 512)]
