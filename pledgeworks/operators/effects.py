"""Sequential shrunken level effects: an additive model fitted in one ordered pass.

``mu`` is the training mean of the label. For step ``j`` and level ``l`` of
feature ``j``::

    b_j[l] = sum(y - mu - b_1 - ... - b_{j-1}) / (n_l + lambda)

over the training rows with that level, the earlier effects taken at each
row's own levels. There is no back-fitting, so the order matters. A
prediction is ``mu`` plus the effects at the row's levels, and is null when
a level was never seen in training.

The sum in step ``j`` expands to ``S_j[l] - sum_{i<j} sum_l' C_ij[l', l] b_i[l']``
with ``S_j[l]`` the level sums of ``y - mu`` and ``C_ij`` the counts of rows
carrying level ``l'`` of feature ``i`` and level ``l`` of feature ``j``. Spark
computes these sufficient statistics in one pass (partial aggregation
keeps the shuffle to the distinct level pairs), and the model for any
number of regularisation values is then solved from them, much as MLlib's
normal-equation solver aggregates on the executors and solves on the
driver. The statistics are model-sized: they grow with the products of
the feature cardinalities, not with the rows. Holdout error expands the
same way, so a whole line search costs two passes over the data.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .joins import join_null_safe

# Effect tables larger than this are joined without a broadcast hint.
BROADCAST_ROWS = 1_000_000
# Rows whose level pairs a task counts at once.
CHUNK_ROWS = 200_000


def level_of(feature: str) -> Column:
    """A feature's value as text (integers in decimal, booleans true/false)."""
    return F.col(feature).cast("string")


@dataclass
class LevelStats:
    """Per-level and pairwise sufficient statistics of ``y - mu`` over some rows."""
    features: list[str]
    mu: float
    levels: list[list]
    index: list[dict]
    n: list[np.ndarray]
    s: list[np.ndarray]
    pairs: dict
    rows: float
    sum_sq: float


NULL_LEVEL = "\u0000null"


def level_stats(df: DataFrame, features: list[str], label: str, mu: float,
                levels: list[list] | None = None) -> LevelStats:
    """Collect level counts, level sums of ``y - mu`` and pairwise level counts.

    With ``levels`` given (the training levels), rows are indexed against
    them; rows at levels that training never saw are counted in ``unseen``.
    """
    k = len(features)
    base = df.select(*[F.coalesce(level_of(f), F.lit(NULL_LEVEL)).alias(f"l{j}") for j, f in enumerate(features)],
                     (F.col(label).cast("double") - F.lit(float(mu))).alias("r"))
    singles = ", ".join(f"named_struct('f', {j}, 'l', l{j}, 'r', r)" for j in range(k))
    per = (base.selectExpr(f"inline(array({singles}))").groupBy("f", "l")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("r").alias("s")).toArrow().to_pandas())
    tot = base.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("r") * F.col("r")).alias("q")).first()
    if levels is None:
        levels = [sorted(per.loc[per["f"] == j, "l"].tolist()) for j in range(k)]
        levels = [[None if v == NULL_LEVEL else v for v in lv] for lv in levels]
    marks = [[NULL_LEVEL if v is None else v for v in lv] for lv in levels]
    index = [pd.Series(np.arange(len(m)), index=pd.Index(m, dtype=object)) for m in marks]

    def locate(j: int, values: pd.Series) -> np.ndarray:
        return values.map(index[j]).fillna(-1).to_numpy().astype(int)

    n = [np.zeros(len(levels[j])) for j in range(k)]
    s = [np.zeros(len(levels[j])) for j in range(k)]
    unseen = 0.0
    for j in range(k):
        part = per[per["f"] == j]
        idx = locate(j, part["l"])
        ok = idx >= 0
        unseen += float(part["n"].to_numpy()[~ok].sum())
        np.add.at(n[j], idx[ok], part["n"].to_numpy()[ok])
        np.add.at(s[j], idx[ok], part["s"].to_numpy()[ok])
    pairs = count_pairs(base, marks)
    stats = LevelStats(list(features), float(mu), levels, [dict(zip(lv, range(len(lv)))) for lv in levels],
                       n, s, pairs, float(tot["n"]), float(tot["q"] or 0.0))
    stats.unseen = unseen
    return stats


def pair_sums(base: DataFrame, levels: list[list[str]], value: str | None = None) -> DataFrame:
    """``pair, cell, c``: for each two columns ``l0, l1, ...``, how many rows have the same two levels.

    ``pair`` is the place of the two columns among all combinations. Levels ``a`` and ``b`` meet in cell ``a * len(levels[j]) + b``. With
    ``value``, ``s`` and ``q`` are its sum and sum of squares there. Levels not listed are left out. Each task
    turns levels into their places and counts many rows at once, so no row for each pair of features is ever made.
    """
    combos = list(itertools.combinations(range(len(levels)), 2))
    names = ["c"] if value is None else ["c", "s", "q"]

    def count(found: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(found)
        places = [pc.fill_null(pc.index_in(table.column(f"l{j}"), value_set=pa.array(known, pa.string())), -1).to_numpy().astype(np.int64)
                  for j, known in enumerate(levels)]
        v = None if value is None else table.column("v").to_numpy()
        for pair, (i, j) in enumerate(combos):
            a, b = places[i], places[j]
            known = (a >= 0) & (b >= 0)
            at = cell = (a * len(levels[j]) + b)[known]
            cells = None
            if len(levels[i]) * len(levels[j]) > 4 * len(cell):
                cells, at = np.unique(cell, return_inverse=True)
            c = np.bincount(at)
            sums = [c] if v is None else [c, np.bincount(at, v[known]), np.bincount(at, v[known] ** 2)]
            if cells is None:
                cells = np.flatnonzero(c)
                sums = [x[cells] for x in sums]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), pair, dtype=np.int32)), pa.array(cells), *map(pa.array, sums)],
                                             names=["pair", "cell", *names])

    def count_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0
        for batch in batches:
            found.append(batch)
            rows += batch.num_rows
            if rows >= CHUNK_ROWS:
                yield from count(found)
                found, rows = [], 0
        if rows:
            yield from count(found)

    carried = [] if value is None else [F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("v")]
    columns = ", ".join(f"{name} {'long' if name == 'c' else 'double'}" for name in names)
    return (base.select(*[f"l{j}" for j in range(len(levels))], *carried).mapInArrow(count_all, f"pair int, cell long, {columns}")
            .groupBy("pair", "cell").agg(*[F.sum(name).alias(name) for name in names]))


def count_pairs(base: DataFrame, levels: list[list[str]]) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each two columns ``l0, l1, ...``: the places of two levels that meet, and how many rows have both."""
    combos = list(itertools.combinations(range(len(levels)), 2))
    sums = pair_sums(base, levels).toArrow()
    pair, cell, c = (sums.column(name).to_numpy() for name in ("pair", "cell", "c"))
    order = np.lexsort((cell, pair))
    pair, cell, c = pair[order], cell[order], c[order].astype(float)
    ends = np.searchsorted(pair, np.arange(len(combos) + 1))
    return {(i, j): (cell[x:y] // len(levels[j]), cell[x:y] % len(levels[j]), c[x:y]) for (i, j), x, y in zip(combos, ends, ends[1:])}


def solve_effects(train: LevelStats, lambdas: list[float], steps: int | None = None) -> list[np.ndarray]:
    """Effects ``b_j`` (levels x values) of the first ``steps`` features for each lambda."""
    steps = len(train.features) if steps is None else steps
    lam = np.asarray(lambdas, dtype=float)[None, :]
    b = []
    for j in range(steps):
        acc = np.repeat(train.s[j][:, None], len(lambdas), axis=1)
        for i in range(j):
            a, c, cnt = train.pairs[(i, j)]
            for k in range(len(lambdas)):
                acc[:, k] -= np.bincount(c, weights=cnt * b[i][a, k], minlength=len(train.levels[j]))
        with np.errstate(divide="ignore", invalid="ignore"):
            b.append(acc / (train.n[j][:, None] + lam))
    return b


def holdout_sse(test: LevelStats, b: list[np.ndarray]) -> np.ndarray:
    """Sum of squared errors on the rows behind ``test`` for each lambda.

    ``sum (sum_j b_j - (y - mu))^2`` expanded over level counts, level sums
    and pairwise counts; every level of ``test`` must occur in training.
    """
    steps = len(b)
    sse = np.full(b[0].shape[1], test.sum_sq)
    for j in range(steps):
        sse += (test.n[j][:, None] * b[j] ** 2).sum(axis=0)
        sse -= 2 * (test.s[j][:, None] * b[j]).sum(axis=0)
        for i in range(j):
            a, c, cnt = test.pairs[(i, j)]
            sse += 2 * (cnt[:, None] * b[i][a] * b[j][c]).sum(axis=0)
    return sse


@dataclass
class EffectsFit:
    """A fitted model: the mean, the features in step order and one table per step."""
    mu: float
    features: list[str]
    lambdas: list[float]
    levels: list[list]
    n: list[np.ndarray]
    effects: list[np.ndarray]

    def effects_long(self, spark: SparkSession, k: int = 0) -> DataFrame:
        """``step, feature, level, n, effect`` for regularisation value ``k``."""
        rows = [(j + 1, f, lv, int(self.n[j][i]), float(self.effects[j][i, k]))
                for j, f in enumerate(self.features) for i, lv in enumerate(self.levels[j])]
        return spark.createDataFrame(rows, "step int, feature string, level string, n long, effect double")

    def table(self, spark: SparkSession, j: int) -> DataFrame:
        ks = range(len(self.lambdas))
        rows = [(lv, *[float(self.effects[j][i, k]) for k in ks]) for i, lv in enumerate(self.levels[j])]
        return spark.createDataFrame(rows, "level string, " + ", ".join(f"e{k} double" for k in ks))


def fit_effects(train: DataFrame, features: list[str], label: str, lambdas: list[float],
                mu: float | None = None, stats: LevelStats | None = None) -> EffectsFit:
    """Fit the sequential model for every value in ``lambdas``."""
    if stats is None:
        if mu is None:
            mu = train.agg(F.avg(label)).first()[0]
        stats = level_stats(train, features, label, mu)
    b = solve_effects(stats, lambdas, len(features))
    return EffectsFit(stats.mu, list(features), list(lambdas), stats.levels, stats.n[:len(features)], b)


def predict_effects(fit: EffectsFit, df: DataFrame, steps: int | None = None, prefix: str = "pred",
                    unseen: float | None = None) -> DataFrame:
    """Add ``{prefix}_{k}`` = mu + the first ``steps`` effects, for each value ``k``.

    Each effect table is one row per level; it is broadcast when small. With ``unseen``
    given, that is the effect of null levels and of those that training never saw.
    """
    steps = len(fit.features) if steps is None else steps
    spark = df.sparkSession
    ks = range(len(fit.lambdas))
    out = df
    for j in range(steps):
        tab = fit.table(spark, j).select(F.col("level").alias(f"_lv{j}"), *[F.col(f"e{k}").alias(f"_p{j}_{k}") for k in ks])
        if len(fit.levels[j]) <= BROADCAST_ROWS:
            tab = F.broadcast(tab)
        out = join_null_safe(out.withColumn(f"_lv{j}", level_of(fit.features[j])), tab, [f"_lv{j}"], "left")
    preds = {}
    for k in ks:
        expr = F.lit(fit.mu)
        for j in range(steps):
            effect = F.col(f"_p{j}_{k}")
            expr = expr + (effect if unseen is None else F.coalesce(F.when(F.col(f"_lv{j}").isNotNull(), effect), F.lit(unseen)))
        preds[f"{prefix}_{k}"] = expr
    return out.withColumns(preds).drop(*[f"_lv{j}" for j in range(steps)],
                                       *[f"_p{j}_{k}" for j in range(steps) for k in ks])


def holdout_rmse(fit: EffectsFit, test: DataFrame, label: str, steps: int | None = None) -> list[float]:
    """Root mean squared error on ``test`` for each regularisation value (null predictions skipped)."""
    scored = predict_effects(fit, test, steps, "_p")
    aggs = [F.sqrt(F.avg(F.pow(F.col(f"_p_{k}") - F.col(label), 2))).alias(f"r{k}") for k in range(len(fit.lambdas))]
    row = scored.agg(*aggs).first()
    return [float("inf") if row[k] is None else float(row[k]) for k in range(len(fit.lambdas))]
