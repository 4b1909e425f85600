"""Score documents for quality with random Fourier features over document statistics.

Cosines of random projections approximate a Gaussian kernel, so a linear fit on them
bends where the statistics ask for it. The fit's normal equations are sums over rows: each
partition adds up its own, and only these sums meet. Isotonic regression on rows that the fit
has not seen turns its output into a chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved, text_buffers, text_slices
from .words import find_words, folding

#: Random features, the kernel's width in standard deviations, and the ridge.
FEATURES, WIDTH, RIDGE = 384, 4.0, 1e-3
#: Labelled rows that the fit and the calibration use at most, on average.
TRAINING_ROWS = 200_000
#: Partitions that sum up the normal equations.
PARTS = 16
#: Steps of the score at which the calibration is looked up.
STEPS = 1000

_WORDS = folding(" \t\n\r\x0b\x0c", lower=False)
#: Groups of bytes whose shares are statistics.
_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!", "?;:'\"()-", "|", "#", "$", "%", "&", "*",
           "+/<=>@[\\]^_`{}~"]


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text: shares of kinds of characters, and the lengths and repeats of words."""
    n = len(offsets) - 1
    counts = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets, offsets[1:])]) if n else np.zeros((0, 256))
    size = np.maximum(counts.sum(axis=1), 1)
    shares = [counts[:, [ord(c) for c in g]].sum(axis=1) / size for g in _GROUPS] + [counts[:, 128:].sum(axis=1) / size]
    words = find_words(data, offsets, _WORDS)
    number = np.bincount(words.text, minlength=n)
    some, lengths = np.maximum(number, 1), (words.ends - words.starts).astype(float)
    mean = np.bincount(words.text, lengths, n) / some
    spread = np.sqrt(np.maximum(np.bincount(words.text, lengths**2, n) / some - mean**2, 0))
    again = np.zeros(len(words.text), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    marked = np.sort((words.text.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
    first = np.ones(len(marked), bool)
    first[1:] = marked[1:] != marked[:-1]
    distinct = np.bincount((marked[first] >> np.uint64(40)).astype(np.int64), minlength=n)
    capital = (words.folded[words.starts] >= 65) & (words.folded[words.starts] <= 90) if len(words.starts) else np.zeros(0, bool)
    return np.stack([*shares, np.log1p(number), np.log1p(mean), np.log1p(spread), np.bincount(words.text, again, n) / some,
                     distinct / some, np.bincount(words.text, capital, n) / some], axis=1)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        rows = statistics(*text_buffers(part.column("text"))).astype(np.float32)
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))
        yield pa.RecordBatch.from_arrays([part.column("id"), values], ["id", "statistics"])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, statistics`` of every row's whole text; a null text counts as an empty one."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_measured, f"id {rows.schema['id'].dataType.simpleString()}, statistics array<float>")


class Model(NamedTuple):
    """What scoring needs; some hundred kB, whatever the rows."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    chances: np.ndarray  # calibrated, by steps of the raw score

    def features(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.scale, -8, 8)
        made = np.cos(z @ self.directions + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.concatenate([made, np.ones((len(rows), 1))], axis=1)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        """Steps of the fitted value, which is about 0 for label 0 and 1 for label 1."""
        return np.clip(np.rint((self.features(rows) @ self.weights + 0.5) * STEPS / 2), 0, STEPS).astype(np.int64)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("statistics")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest sequence that never falls: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, m, i), (b, n, j) = pools[-2:]
            pools[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(labelled: DataFrame, training_rows: int = TRAINING_ROWS, seed: int = 5) -> Model | None:
    """Fit on ``id, statistics, label`` (0 or 1); None without rows of both labels.

    A fifth of the rows is kept for calibration. Rows are chosen by a hash of their id.
    """
    counts = dict(labelled.groupBy("label").count().collect())
    if not (counts.get(0) and counts.get(1)):
        return None
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < int(min(1.0, training_rows / (counts[0] + counts[1])) * (1 << 30))
    rows = saved(labelled.where(draw & F.col("label").isin(0, 1)).withColumn("held", F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(5)) == 0), "labelled")
    width = rows.select(F.size("statistics")).first()[0]
    seen = rows.agg(*[f(F.get("statistics", i)) for i in range(width) for f in (F.avg, F.stddev_pop)]).first()
    rng = np.random.default_rng(seed)
    model = Model(np.array(seen[::2], float), np.maximum(np.array(seen[1::2], float), 1e-6), rng.normal(size=(width, FEATURES)) / WIDTH,
                  rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(STEPS + 1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z, y = model.features(_rows(batch)), batch.column("label").to_numpy(zero_copy_only=False)
            total += z.T @ np.concatenate([z, y[:, None]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = rows.where("not held").repartition(PARTS).select("statistics", F.col("label").cast("double").alias("label")).mapInArrow(sums, "sums binary")
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for (part,) in parts.toLocalIterator():  # PARTS matrices of about 1 MB
        total += np.frombuffer(part).reshape(total.shape)
    n = total[-1, -2]
    model = model._replace(weights=np.linalg.solve(total[:, :-1] + RIDGE * max(n, 1) / FEATURES * np.eye(FEATURES + 1), total[:, -1]))

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(_rows(batch))), batch.column("label")], ["step", "label"])

    held = rows.where("held").select("statistics", F.col("label").cast("double").alias("label"))
    found = (held.mapInArrow(steps, "step bigint, label double").groupBy("step").agg(F.avg("label"), F.count("*")).orderBy("step").collect())
    if not found:
        return model._replace(chances=np.clip(np.linspace(-0.5, 1.5, STEPS + 1), 0, 1))
    at, share, weight = map(np.array, zip(*found))
    return model._replace(chances=np.interp(np.arange(STEPS + 1), at, isotonic(share.astype(float), weight.astype(float))))


def score(measured: DataFrame, model: Model | None) -> DataFrame:
    """``id, score``: the chance of label 1 for each row of ``measure``; 0.5 everywhere without a model."""
    if model is None:
        return measured.select("id", F.lit(0.5).alias("score"))
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(shared.value.chances[shared.value.raw(_rows(batch))])], ["id", "score"])

    return measured.mapInArrow(run, f"id {measured.schema['id'].dataType.simpleString()}, score double")


def held_out(doc_id):
    """Whether a document's label is kept from learning: a fifth of all, by checksum of the id."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def _learnt(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Model | None]:
    """The statistics of all documents, and the model fitted to those with a label that is not held out."""
    measured = saved(measure(docs), "statistics")
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return measured, fit(measured.join(known, "id"))


def quality_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Every document's score, and 1 where it reaches the threshold.

    ``labels`` has ``doc_id, quality``. Null and empty texts get the score of a text without words. Rows that repeat
    an id each return a row with their own text's score; a null id is never held out. Only the texts are
    scored; ids choose the rows to learn from, and nothing else.
    """
    return score(*_learnt(docs, labels)).select(
        F.col("id").alias("doc_id"), F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns.

    Documents are scored as they stream by, so no text is shuffled. Without a model all stay.
    """
    model = _learnt(docs, labels)[1]
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows = statistics(*text_buffers(part.column("text"))).astype(np.float32).astype(float)
            yield part.filter(pa.array(shared.value.chances[shared.value.raw(rows)] >= threshold))

    return docs.mapInArrow(accepted, docs.schema)
