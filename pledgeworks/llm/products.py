"""The largest inner products of whole-number vectors, exactly, by going through the vectors from the longest down.

A product is never larger than the product of the two lengths. So once a query has k good
partners, all vectors that are too short to beat the worst of them can be passed over. The same
holds for parts: vectors are turned so that their first components carry most of their
length, and what the rest can still add is bounded by the lengths of the rests.

The vectors are gone through in waves, each larger than the one before. After each wave the k-th
best product so far of every query is the bar for the next one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved

#: Components of the queries that are sent to all executors at once; further queries go through the vectors anew.
BLOCK = 1 << 22
#: Vectors in the first wave, and how many times larger each wave is than the one before.
WAVE, GROWTH = 1 << 16, 16
#: Vectors, picked by a hash, from which the turn is learnt. Any turn gives right results.
SAMPLE = 8192
#: Vectors multiplied at once: queries and candidates.
STEP_QUERIES, STEP_CANDIDATES = 256, 8192
#: Below this every sum of products is exact in double precision.
EXACT = 2.0**53
LOWEST = -(2**63)


class Queries(NamedTuple):
    rows: np.ndarray  # numbers of the vectors
    ids: np.ndarray
    vectors: np.ndarray
    least: np.ndarray  # products below it are of no use
    turn: np.ndarray  # columns: directions, the one with the longest parts first
    head: int  # directions in the first part


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows; those beyond a long are its nearest end."""
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, LOWEST, -LOWEST - 1).astype(np.int64)


def _search(batches: Iterator[pa.RecordBatch], q: Queries, k: int) -> Iterator[pa.RecordBatch]:
    """The k largest products of each query with these candidates, as far as they reach ``least``."""
    heaps: list[list[tuple[int, int]]] = [[] for _ in q.rows]  # worst first: lowest score, then largest id
    least, turned, length = q.least.copy(), q.vectors @ q.turn, np.linalg.norm(q.vectors, axis=1)
    head, rest = turned[:, :q.head], np.linalg.norm(turned[:, q.head:], axis=1)
    for batch in batches:
        for start in range(0, batch.num_rows, STEP_CANDIDATES):
            part = batch.slice(start, STEP_CANDIDATES)
            ids, c = part.column("id").to_numpy(), _matrix(part.column("vector"), q.vectors.shape[1])
            c_turned, longest = c @ q.turn, np.linalg.norm(c, axis=1).max() * (1 + 1e-9)
            c_head, c_rest = c_turned[:, :q.head].T, np.linalg.norm(c_turned[:, q.head:], axis=1)
            open_ = np.flatnonzero(length * longest >= least)
            for some in np.split(open_, range(STEP_QUERIES, len(open_), STEP_QUERIES)):
                if not len(some):
                    continue
                most = head[some] @ c_head + rest[some, None] * c_rest
                near = np.flatnonzero((most >= (least[some] - 1e-9 * length[some] * longest)[:, None]).any(axis=0))
                if not len(near):
                    continue
                scores = _products(q.vectors[some], c[near])
                other = q.ids[some, None] != ids[near]
                bar = least[some]
                if len(near) > k:
                    bar = np.maximum(bar, np.partition(np.where(other, scores, LOWEST), -k, axis=1)[:, -k])
                i, j = np.nonzero((scores >= bar[:, None]) & other)
                for query, vec, score in zip(some[i].tolist(), ids[near[j]].tolist(), scores[i, j].tolist()):
                    heap = heaps[query]
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -vec))
                    elif (score, -vec) > heap[0]:
                        heapq.heapreplace(heap, (score, -vec))
                for query in np.unique(some[i]).tolist():
                    if len(heaps[query]) == k:
                        least[query] = max(least[query], heaps[query][0][0])
    rows = [(row, id_, -vec, score) for row, id_, heap in zip(q.rows.tolist(), q.ids.tolist(), heaps) for score, vec in heap]
    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [[]] * 4)], ["row", "query_id", "vec_id", "score"])


FOUND = "row bigint, query_id bigint, vec_id bigint, score bigint"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _turn(rows: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Directions in which a sample of the vectors is longest, and how many of them hold nine tenths of its squared length, half of all at most."""
    sample = rows.select("vector").orderBy(F.xxhash64("row")).limit(max(1, min(SAMPLE, BLOCK // width))).toArrow().column("vector").combine_chunks()
    rows = _matrix(sample, width)
    squares, directions = np.linalg.eigh(rows.T @ rows)  # the squared singular values, smallest first, and their right vectors
    share = np.cumsum(squares[::-1]) / max(1.0, float(squares.sum()))
    return directions[:, ::-1], min(int(np.searchsorted(share, 0.9)) + 1, -(-width // 2))


def largest_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products of each query with all other vectors; all, if fewer.

    Components count in whole numbers of 1 / ``scale``, rounded down, and scores are whole
    numbers. Ties go to the smaller id. ``is_query`` picks the queries among the rows. Vectors that are null
    or hold null or non-finite components take no part, nor do rows without an id. A shorter vector is filled up with
    zeros. Rows that repeat id and vector count once; other rows with one id are queries and
    candidates of their own, but never each other's. No other column is read.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector_col), lambda x: F.floor(scale * x.cast("double")).cast("double"))
    sound = F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(sound & F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), whole.alias("vector"), is_query.alias("asks"))
    rows = saved(rows.dropDuplicates(["id", "vector"]).withColumn("row", F.monotonically_increasing_id())
                 .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))), "whole-vectors")
    n, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    if not asking:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    width = max(1, width)
    # Vectors of one length are told apart by a hash, or they would all be in one wave.
    place = F.col("length") * (1 + 1e-6 * F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / (1 << 20))
    sizes = [WAVE]
    while sum(sizes) < n:
        sizes.append(sizes[-1] * GROWTH)
    cuts = [1 - c / n for c in np.cumsum(sizes[:-1]).tolist()]
    edges = rows.select(F.percentile_approx(place, cuts, 1_000_000)).first()[0] if cuts else []
    wave = sum([(place < edge).cast("int") for edge in edges], F.lit(0))
    rows = rows.withColumn("wave", wave)
    longest = dict(rows.groupBy("wave").agg(F.max("length")).collect())
    turn, head = _turn(rows, width)
    blocks = -(-asking * width // BLOCK)
    parts = [_block(rows, F.col("asks") & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == b), longest, width, turn, head, k) for b in range(blocks)]
    found = spark.createDataFrame([], FOUND)
    for part in parts:
        found = found.unionByName(part)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def _block(rows: DataFrame, mine: Column, longest: dict[int, float], width: int, turn: np.ndarray, head: int, k: int) -> DataFrame:
    """The best products of some queries, wave by wave; the last wave is left to run with the query."""
    spark = rows.sparkSession
    asked = rows.where(mine).select("row", "id", "vector").toArrow()
    if not asked.num_rows:
        return spark.createDataFrame([], FOUND)
    q = Queries(asked.column("row").to_numpy(), asked.column("id").to_numpy(), _matrix(asked.column("vector").combine_chunks(), width),
                np.full(asked.num_rows, LOWEST), turn, head)
    length, best = np.linalg.norm(q.vectors, axis=1), spark.createDataFrame([], FOUND)
    waves = sorted(longest)
    for wave in waves:
        if (length * longest[wave] * (1 + 1e-9) < q.least).all():
            break
        sent = spark.sparkContext.broadcast(q)
        some = rows.where(F.col("wave") == wave).select("id", "vector", "length").sortWithinPartitions(F.desc("length")).select("id", "vector")
        found = some.mapInArrow(lambda batches, sent=sent: _search(batches, sent.value, k), FOUND)
        best = best.unionByName(found)
        if wave != waves[-1]:
            best = saved(_ranked(best, k).drop("rank"), "products")
            bars = best.groupBy("row").agg(F.min("score").alias("bar"), F.count("*").alias("n")).where(F.col("n") == k).toArrow()
            least = dict(zip(bars.column("row").to_pylist(), bars.column("bar").to_pylist()))
            q = q._replace(least=np.array([least.get(row, LOWEST) for row in q.rows.tolist()]))
    return best


def product_report(embeddings: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The 10 largest products of every vector whose id is divisible by 100."""
    return largest_products(embeddings, F.col("vec_id") % every == 0, k)
