"""The documents that match search texts best, found by sending the documents through an index of the searches.

The searches are few beside the documents. So their terms are indexed and sent to all executors, and the
documents stream by: each document's terms meet the searches that hold them, and every task keeps a
heap of the best documents for each search. Only the heaps are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved, text_buffers, text_slices
from .words import find_words, folding

#: Searches, and terms in them, that one index holds on average; further ones get an index and a pass over the documents of their own.
SEARCHES, POSTINGS = 65536, 1 << 22
#: Scores held at once, for some documents with all searches of an index.
CELLS = 1 << 22

#: Terms are runs of digits, letters and characters outside ASCII; A-Z count as a-z.
TERMS = folding("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


class Index(NamedTuple):
    """Searches by the terms they hold: those of term i are in ``starts[i]:starts[i + 1]``."""

    numbers: np.ndarray  # of the searches
    terms: np.ndarray  # hashes, sorted
    starts: np.ndarray
    search: np.ndarray  # place in ``numbers``
    times: np.ndarray  # the term in the search
    weight: np.ndarray  # of each term
    documents: int
    length: int  # terms in all documents


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        words = find_words(*text_buffers(part.column("text")), TERMS)
        order = np.lexsort((words.hashes, words.text))
        text, term = words.text[order], words.hashes[order]
        first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (term[1:] != term[:-1])])[:len(text)])
        yield pa.RecordBatch.from_arrays([part.column("number").take(pa.array(text[first])), pa.array(term[first].view(np.int64)),
                                          pa.array(np.diff(np.append(first, len(text))))], ["number", "term", "times"])


def _counts(part: pa.RecordBatch, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms in each text; then text, place in ``terms`` and frequency of each known term."""
    words = find_words(*text_buffers(part.column("text")), TERMS)
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = terms[at] == words.hashes
    key, times = np.unique(words.text[known] * len(terms) + at[known], return_counts=True)
    return np.bincount(words.text, minlength=part.num_rows), key // len(terms), key % len(terms), times


def _statistics(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many texts each term is; as term -1 the texts that have any, as -2 all their terms."""
    found, texts, length = np.zeros(len(terms), np.int64), 0, 0
    for part in text_slices(batches, "text"):
        n, _, term, _ = _counts(part, terms)
        found += np.bincount(term, minlength=len(terms))
        texts, length = texts + int(np.count_nonzero(n)), length + int(n.sum())
    some = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])), pa.array(np.append(found[some], [texts, length]))], ["term", "n"])


def _scores(part: pa.RecordBatch, index: Index) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of all searches (columns) for some texts at a time, with the place of the first."""
    n, text, term, times = _counts(part, index.terms)
    m = 25 + 75 * n * index.documents // max(1, index.length)
    gain = index.weight[term] * (10**9 * times // (1000 * times + 8 * m[text]))
    searches = len(index.numbers)
    step = max(1, CELLS // searches)
    for a in range(0, part.num_rows, step):
        i, j = np.searchsorted(text, [a, a + step])
        count = index.starts[term[i:j] + 1] - index.starts[term[i:j]]
        match = np.repeat(np.arange(i, j), count)
        place = np.arange(len(match)) + np.repeat(index.starts[term[i:j]] - np.cumsum(count) + count, count)
        scores = np.zeros((min(step, part.num_rows - a), searches), np.int64)
        np.add.at(scores.reshape(-1), (text[match] - a) * searches + index.search[place], gain[match] * index.times[place])
        yield a, scores


def _best(batches: Iterator[pa.RecordBatch], index: Index, k: int) -> Iterator[pa.RecordBatch]:
    """The k best of these documents for each search."""
    heaps: list[list[tuple[int, int]]] = [[] for _ in index.numbers]  # worst first: lowest score, then largest id
    least = np.ones(len(heaps), np.int64)
    for part in text_slices(batches, "text"):
        ids = part.column("id").to_numpy()
        for a, scores in _scores(part, index):
            if len(scores) > k:
                least = np.maximum(least, np.partition(scores, -k, axis=0)[-k])
            i, j = np.nonzero(scores >= least)
            for doc, search, score in zip(ids[a + i].tolist(), j.tolist(), scores[i, j].tolist()):
                heap = heaps[search]
                if len(heap) < k:
                    heapq.heappush(heap, (score, -doc))
                elif (score, -doc) > heap[0]:
                    heapq.heapreplace(heap, (score, -doc))
            for search in np.unique(j).tolist():
                if len(heaps[search]) == k:
                    least[search] = max(least[search], heaps[search][0][0])
    rows = [(number, -doc, score) for number, heap in zip(index.numbers.tolist(), heaps) for score, doc in heap]
    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], []))], ["number", "id", "score"])


def _indexed(postings: pa.Table, rows: DataFrame) -> Index:
    """The index of some searches, with the terms' weights from all ``rows``."""
    terms, at = np.unique(postings.column("term").to_numpy().view(np.uint64), return_inverse=True)
    numbers, search = np.unique(postings.column("number").to_numpy(), return_inverse=True)
    order = np.argsort(at, kind="stable")
    counted = rows.select("text").mapInArrow(lambda batches: _statistics(batches, terms), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    n = dict(zip(*(c.to_pylist() for c in counted.toArrow().columns)))
    documents, length = n.get(-1, 0), n.get(-2, 0)
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n.get(i, 0) + 1))) for i in range(len(terms))]
    return Index(numbers, terms, np.searchsorted(at[order], np.arange(len(terms) + 1)), search[order],
                 postings.column("times").to_numpy()[order], np.array(weight, np.int64), documents, length)


def best_documents(docs: DataFrame, searches: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   search_col: str = "item_id", search_text_col: str = "text") -> DataFrame:
    """``search, rank, id, score``: for each search text the k documents that match it best, equal ones by smaller id.

    A document gains by each term of the search, by more the rarer the term is among documents,
    the more often it occurs in the document and the shorter the document is. Scores are whole
    numbers, so they don't depend on how the rows are dealt out. Documents that share no
    term aren't listed, and neither is a search without terms. Null texts have no terms. Documents without an id count in the statistics,
    but can't be listed; those that repeat an id are ranked each by itself. Searches that repeat id and text count once, and
    those that repeat only an id are ranked each by itself. No other column is read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = searches.select(F.col(search_col).alias("search"), F.col(search_text_col).cast("string").alias("text")).distinct()
    asked = saved(asked.withColumn("number", F.monotonically_increasing_id()), "searches")
    postings = saved(asked.select("number", "text").mapInArrow(_postings, "number bigint, term bigint, times bigint"), "postings")
    terms, holding = postings.agg(F.count("*"), F.count_distinct("number")).first()
    blocks = max(-(-holding // SEARCHES), -(-terms // POSTINGS))
    found = spark.createDataFrame([], "number bigint, id bigint, score bigint")
    for block in range(blocks):
        some = postings.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).toArrow()
        if some.num_rows:
            found = found.unionByName(_heaps(rows, spark.sparkContext.broadcast(_indexed(some, rows)), k))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("number", "search"), "number").select("search", "rank", "id", "score")


def _heaps(rows: DataFrame, index: Broadcast, k: int) -> DataFrame:
    named = rows.where("id is not null")
    return named.mapInArrow(lambda batches: _best(batches, index.value, k), "number bigint, id bigint, score bigint")


def ranking_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return best_documents(docs, benchmark).select(F.col("search").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
