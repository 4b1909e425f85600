"""Periodic runs of words, as generators stuck in a loop and repeated boilerplate leave them.

A run is a stretch of words that repeats itself with some period: words one period
apart are equal, and no neighbouring word continues it. Only texts that say some passage
twice can hold one; their words become numbers, and each such text is cut into overlapping
tiles, longer ones for longer periods. Tiles are solved apart from each other,
wherever they lie. Inside a tile, marks stand so close that every run crosses one; how far the words
around a mark agree with those one period on, to the right and to the left, gives a
piece of the run. Pieces of the same text and period that touch are put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved, text_buffers, text_slices
from .words import find_words, folding, grams

#: Words in a run at least; it also holds its period twice.
LEAST = 12
#: Words in the shortest tiles. They serve periods of up to an eighth of that; each longer octave of periods has tiles twice as long.
TILE = 8192
#: Pairs of a mark and a period compared at once.
STEP = 1 << 20

SPACES = folding(" \t\n\v\f\r", lower=False)
RUNS = "array<struct<start: bigint, period: bigint, length: bigint>>"


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, text, n, numbers``: ``numbers`` has 4 bytes for each word of a text that says LEAST / 2 words twice, else it is null.

    A run has so many words in a row that occur again one period on, whatever the period.
    """
    for part in text_slices(batches, "text"):
        data, offsets = text_buffers(part.column("text"))
        words = find_words(data, offsets, SPACES)
        key, valid = grams(words, LEAST // 2)
        key, text = key[valid], words.text[valid]
        order = np.lexsort((key, text))
        key, text = key[order], text[order]
        twice = np.unique(text[1:][(key[1:] == key[:-1]) & (text[1:] == text[:-1])])
        edges = np.searchsorted(words.text, np.arange(part.num_rows + 1))
        numbers: list[bytes | None] = [None] * part.num_rows
        for i in twice.tolist():
            numbers[i] = np.unique(words.hashes[edges[i]:edges[i + 1]], return_inverse=True)[1].astype("<i4").tobytes()
        yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text"), pa.array(np.diff(edges)), pa.array(numbers, pa.binary())],
                                         ["id", "text", "n", "numbers"])


def tiles(texts: DataFrame) -> DataFrame:
    """``row, level, start, numbers``: the tiles of each numbered text, at each level that its length needs.

    Level 0 serves periods below TILE / 8, and each further level one octave more. Two tiles
    that follow each other share a quarter of a tile, so any two periods in a row lie in one.
    """
    n, size = F.col("n"), F.col("size")
    octaves = F.length(F.bin(F.floor(n / (TILE // 8)))) - 1  # that hold periods of half the text, above level 0
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), n - size / 4).cast("int"), (size * 3 / 4).cast("int"))
    cut = F.substring(F.col("numbers"), F.col("start") * 4 + 1, size * 4)
    return (texts.select("row", "n", "numbers", F.explode(F.sequence(F.lit(0), octaves)).alias("level"))
            .withColumn("size", (TILE * F.pow(F.lit(2), F.col("level"))).cast("int")).withColumn("start", F.explode(starts))
            .select("row", "level", F.col("start").cast("bigint").alias("start"), cut.alias("numbers")))


def _names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Numbers of the 1, 2, 4 ... ``longest`` words from each word on: equal where the words are, -1 where the array ends before."""
    names = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while 1 << len(names) <= longest:
        half, last = 1 << (len(names) - 1), names[-1]
        pairs = last[:-half] * (len(words) + 1) + last[half:]
        pairs[last[half:] < 0] = -1
        name = np.full(len(words), -1)
        found, at = np.unique(pairs, return_inverse=True)
        name[:len(pairs)] = at - (1 if found[0] < 0 else 0)
        names.append(name)
    return names


def _agreeing(names: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words from ``a`` and ``b`` on are equal, and how many before them."""
    size = len(names[0])
    right, left = np.zeros_like(a), np.zeros_like(a)
    for k in range(len(names) - 1, -1, -1):
        x, y = names[k][np.minimum(a + right, size - 1)], names[k][np.minimum(b + right, size - 1)]
        right += np.where((b + right < size) & (x == y) & (x >= 0), 1 << k, 0)
        u = a - left - (1 << k)
        x, y = names[k][np.maximum(u, 0)], names[k][np.maximum(u + b - a, 0)]
        left += np.where((u >= 0) & (x == y) & (x >= 0), 1 << k, 0)
    return right, left


def pieces(words: np.ndarray, longest: int, first: int, last: int) -> np.ndarray:
    """``(start, end, period)`` of the runs in ``words`` with a period from ``first`` to ``last`` and up to ``longest`` words.

    All words in ``start:end`` equal those one period on. Of periods that give the same run only the shortest is listed.
    """
    found = [np.zeros((0, 3), np.int64)]
    names = _names(words, longest)
    low, last = first, min(last, longest // 2)
    while low <= last:
        high = min(2 * low, last + 1)
        p = np.arange(low, high)
        needed = int(np.maximum(p, LEAST - p).min())
        apart = max(1, needed // 2)
        name = names[min(len(names), (needed - apart + 1).bit_length()) - 1]  # so many words agree right of some mark in each run
        ahead = np.lib.stride_tricks.sliding_window_view(np.concatenate([name[low:], np.full(high, -1)]), high - low)[::apart]
        marks = np.arange(0, len(words), apart)
        rows = max(1, STEP // len(p))
        for i in range(0, len(marks), rows):
            some = marks[i:i + rows]
            at, k = np.nonzero((ahead[i:i + len(some)] == name[some, None]) & (name[some, None] >= 0))
            if not len(at):
                continue
            a, period = some[at], p[k]
            right, left = _agreeing(names, a, a + period)
            long = right + left >= np.maximum(period, LEAST - period)
            found.append(np.unique(np.stack([a - left, a + right, period], axis=1)[long], axis=0))
        low = high
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1] + rows[:, 2], rows[:, 0]))]
    ends = rows[:, 1] + rows[:, 2]
    return rows[np.concatenate([[True], (rows[1:, 0] != rows[:-1, 0]) | (ends[1:] != ends[:-1])])[:len(rows)]]


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row, start, end, period`` of the pieces in each tile; short tiles of one level are solved together."""
    for batch in batches:
        level, start, row = (batch.column(c).to_numpy() for c in ("level", "start", "row"))
        for k in np.unique(level).tolist():
            mine = np.flatnonzero(level == k)
            sizes = np.cumsum([len(batch.column("numbers")[i].as_buffer()) // 4 for i in mine.tolist()])
            for group in np.split(mine, np.flatnonzero(np.diff(sizes // (32 * TILE))) + 1):
                words = [np.frombuffer(batch.column("numbers")[i].as_buffer(), "<i4") for i in group.tolist()]
                ends = np.cumsum([len(w) for w in words])
                # No number stands in two tiles, so no stretch crosses from one into the next.
                joined = np.concatenate([w + (np.int64(i) << 32) for i, w in enumerate(words)])
                found = pieces(joined, max(map(len, words)), 1 if k == 0 else TILE // 16 << k, (TILE // 8 << k) - 1)
                tile = np.searchsorted(ends, found[:, 0], side="right")
                shift = start[group][tile] - np.concatenate([[0], ends])[tile]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[group][tile]), pa.array(found[:, 0] + shift), pa.array(found[:, 1] + shift), pa.array(found[:, 2])],
                    ["row", "start", "end", "period"])


def stitched(found: DataFrame) -> DataFrame:
    """``row, start, length, period`` of the whole runs, from pieces that may repeat and overlap."""
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = (found.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
              .withColumn("run", F.sum("new").over(order))
              .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    length = F.col("end") + F.col("period") - F.col("start")
    return joined.groupBy("row", "start", length.alias("length")).agg(F.min("period").alias("period"))


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            words = (text or "").encode().split()
            if runs:
                again = np.zeros(len(words) + 1, np.int64)
                for r in runs:
                    again[r["start"] + r["period"]] += 1
                    again[r["start"] + r["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(again)[:-1] == 0).tolist()]
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("runs"), pa.array(texts, pa.string())], ["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, runs, collapsed`` of every row: its runs by start and period, and its text with each run cut to one period.

    Words end at ASCII white space. A run has at least 12 words and twice its smallest
    period; ``start`` counts words from 0. ``collapsed`` joins the words left by one space. A null text has no words,
    and neither has one of white space. Rows that repeat an id each return a row. No other column is read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scanned = rows.mapInArrow(_numbered, f"id {kind}, text string, n bigint, numbers binary")
    texts = saved(scanned.where("numbers is not null").withColumn("row", F.monotonically_increasing_id()), "repeating-texts")
    # Tiles are dealt anew, so that those of one long text go to many tasks.
    cut = tiles(texts).repartition(F.col("row"), F.col("level"), F.col("start"))
    found = saved(cut.mapInArrow(_solved, "row bigint, start bigint, end bigint, period bigint"), "run-pieces")
    runs = stitched(found).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    none = F.array().cast(RUNS)
    # Runs grow with the documents, so they are not broadcast; a hashed join spares the texts a sort.
    repeating = texts.join(runs.hint("shuffle_hash"), "row", "left").select("id", "text", F.coalesce("runs", none).alias("runs"))
    plain = scanned.where("numbers is null").select("id", "text", none.alias("runs"))
    return plain.unionByName(repeating).mapInArrow(_collapsed, f"id {kind}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return periodic_runs(docs).withColumn("longest", longest).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
