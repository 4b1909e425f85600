"""Nearest vectors by inner product, as a join of matrix blocks.

Queries and candidates are dealt into blocks, and each pair of blocks is one task's
tile. A tile first multiplies the vectors rounded to 8 bits. The rounding errors
are bounded, so only pairs that may belong to the nearest are multiplied again in
double precision; heaps keep the best of each query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved

#: Numbers in a block of candidates, which a task holds in memory, and queries in a block at most, for their heaps.
CELLS, QUERIES = 1 << 24, 65536
#: Candidates that are worth a task of their own while some cores have none.
LEAST = 4096
#: Rows multiplied at once inside a tile.
STEP_CANDIDATES, STEP_QUERIES = 8192, 256


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors (held as floats, whose products are exact), their scales, and the sums of absolute values."""
    scale = np.abs(x).max(axis=1) / 127
    kind = np.float32 if x.shape[1] * 127**2 < 1 << 24 else np.float64
    return np.rint(x / scale[:, None]).astype(kind), scale, np.abs(x).sum(axis=1)


def _tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k nearest candidates of each query in one pair of blocks; all of them where there are fewer."""
    kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not queries.num_rows or not candidates.num_rows:
        return kind.empty_table()
    q_ids, c_ids = queries.column("id").to_numpy(), candidates.column("id").to_numpy()
    q, c = _matrix(queries.column("vector")), _matrix(candidates.column("vector"))
    (q8, q_scale, q_sum), (c8, c_scale, c_sum), width = _rounded(q), _rounded(c), q.shape[1]
    heaps: list[list[tuple[float, int]]] = [[] for _ in q_ids]  # worst first: lowest score, then largest id
    for a in range(0, len(q), STEP_QUERIES):
        rows = slice(a, a + STEP_QUERIES)
        for b in range(0, len(c), STEP_CANDIDATES):
            some = slice(b, b + STEP_CANDIDATES)
            near = (q8[rows] @ c8[some].T).astype(np.float64) * (q_scale[rows, None] * c_scale[None, some])
            error = (q_scale[rows, None] * c_sum[None, some] + c_scale[None, some] * (q_sum[rows, None] + width * q_scale[rows, None] / 2)) / 2
            error *= 1 + 1e-9
            sure = near - error
            own = q_ids[rows, None] == c_ids[None, some]
            sure[own] = -np.inf
            least = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps[rows]])
            if sure.shape[1] > k:
                least = np.maximum(least, np.partition(sure, -k, axis=1)[:, -k])
            i, j = np.nonzero((near + error >= least[:, None]) & ~own)
            for at in range(0, len(i), 1 << 16):
                x, y = i[at:at + (1 << 16)] + a, j[at:at + (1 << 16)] + b
                scores = (q[x] * c[y]).sum(axis=1)
                for who, score, vec in zip(x.tolist(), scores.tolist(), c_ids[y].tolist()):
                    heap = heaps[who]
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -vec))
                    elif (score, -vec) > heap[0]:
                        heapq.heapreplace(heap, (score, -vec))
    return pa.table({"query_id": np.repeat(q_ids, [len(h) for h in heaps]), "vec_id": np.array([-v for h in heaps for _, v in h], np.int64),
                     "score": np.array([s for h in heaps for s, _ in h], np.float64)}, schema=kind)


def _blocks(n: int, asking: int, width: int, cores: int) -> tuple[int, int]:
    """Numbers of candidate and query blocks: as few as memory allows, since each block is copied once for
    every block on the other side, but enough to keep all cores at work."""
    fitting = max(1, CELLS // max(1, width))
    c_blocks, q_blocks = -(-n // fitting) or 1, -(-asking // min(QUERIES, fitting)) or 1
    return max(c_blocks, min(-(-cores // q_blocks), n // LEAST)), q_blocks


def nearest(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products of each query with all other vectors.

    Ties go to the smaller id. ``is_query`` picks the queries among the rows. Vectors that are
    null, empty or zero, or hold null or non-finite parts, take no part; vectors
    are compared with those of their own length. Rows that repeat id and vector count once; other rows that repeat an
    id are further candidates, but never their own query's. No other column is read.
    """
    parts = F.col("vector")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(parts, lambda x: x != 0)
    rows = (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & sound).withColumn("width", F.size("vector"))
            .dropDuplicates(["id", "vector"]))
    rows = saved(rows, "vectors")
    n, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max("width"), F.lit(1))).first()
    c_blocks, q_blocks = _blocks(n, asking, width, vectors.sparkSession.sparkContext.defaultParallelism)
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    deal = lambda salt, count: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(count)).cast("int")
    candidates = rows.select("id", "vector", "width", deal("candidate", c_blocks).alias("c"), numbers(q_blocks).alias("q"))
    queries = rows.where("asks").select("id", "vector", "width", deal("query", q_blocks).alias("q"), numbers(c_blocks).alias("c"))
    best = (queries.groupBy("width", "q", "c").cogroup(candidates.groupBy("width", "q", "c"))
            .applyInArrow(lambda left, right: _tile(left, right, k), "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(embeddings, F.col("vec_id") % every == 0, k)
