"""Find benchmark passages in documents by winnowed fingerprints.

Of the k-word grams in every run of consecutive grams only those with the
smallest hash are kept, on both sides. Two texts that share a span of
``window`` words share every gram in it, so they keep at least one gram in
common: no shared span of that length goes unnoticed. A kept gram of a
document that also occurs in the benchmark is then extended to the windows around
it, which are joined with the benchmark's distinct windows.

What is sent to all executors is a bit map of fixed size. It only thins out
the grams of the documents; those left are joined with the benchmark's grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import keyed, saved, text_buffers, text_slices, without
from .words import Words, find_words, folding, grams

#: Words are runs of digits, letters a-z and characters outside ASCII.
WORD_TABLE = folding("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Words in a compared window, and in a fingerprinted gram.
WINDOW, GRAM = 10, 5
#: log2 of the bits in the map of benchmark grams: 4 MB for every benchmark.
MAP_BITS = 25

GRAMS = "array<struct<gram: bigint, length: int, place: int, before: int, around: array<string>>>"


def _winnowed(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all grams, and whether each is the smallest of some run of them."""
    hashes, valid = grams(words, gram)
    hashes = np.where(valid, hashes, np.uint64(2**64 - 1))
    run, n = window - gram + 1, len(hashes)
    padded = np.concatenate([np.full(run - 1, 2**64 - 1, np.uint64), hashes, np.full(run - 1, 2**64 - 1, np.uint64)])
    least = padded[:n + run - 1].copy()
    for k in range(1, run):
        np.minimum(least, padded[k:k + n + run - 1], out=least)
    most = least[:n].copy()
    for k in range(1, run):
        np.maximum(most, least[k:k + n], out=most)
    return hashes, valid & (hashes == most)


def _scan(batches: Iterator[pa.RecordBatch], window: int, gram: int, short: list[int] | None,
          known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Per text its number of words and its kept grams.

    ``short``: lengths of the items below a window, or None for the items
    themselves, which give their whole sequence instead of grams then.
    """
    for part in text_slices(batches, "text"):
        data, offsets = text_buffers(part.column("text"))
        words = find_words(data, offsets, WORD_TABLE)
        counts = np.bincount(words.text, minlength=part.num_rows)
        first = np.concatenate([[0], np.cumsum(counts)])
        kept = []
        hashes, keep = _winnowed(words, window, gram)
        if len(hashes):
            keep &= counts[words.text] >= window
        kept.append((gram, hashes, keep))
        for n in range(1, window) if short is None else short:
            if short is None and not (counts == n).any():
                continue
            hashes, keep = grams(words, n)
            if short is None:
                keep = keep & (counts[words.text] == n)
            kept.append((-n, hashes, keep))
        found: list[list[dict]] = [[] for _ in range(part.num_rows)]
        for length, hashes, keep in kept:
            if known is not None:
                slot = hashes & np.uint64((1 << MAP_BITS) - 1)
                keep = keep & ((known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            reach = window - length if length > 0 else 0
            for i in np.flatnonzero(keep).tolist():
                row = int(words.text[i])
                a = max(int(first[row]), i - reach)
                b = min(int(first[row + 1]), i + abs(length) + reach)
                around = words.folded[words.starts[a]:words.ends[b - 1]].tobytes().split(b"\0")
                found[row].append({"gram": int(hashes[i].astype(np.int64)), "length": length, "place": i - int(first[row]),
                                   "before": i - a, "around": [w.decode() for w in around if w]})
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(counts, pa.int64()), pa.array(found, _GRAM_TYPE)], ["id", "n_words", "grams"])


_GRAM_TYPE = pa.list_(pa.struct([("gram", pa.int64()), ("length", pa.int32()), ("place", pa.int32()),
                                 ("before", pa.int32()), ("around", pa.list_(pa.string()))]))


def _scanned(df: DataFrame, id_col: str, text_col: str, name: str, **options) -> DataFrame:
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return saved(rows.mapInArrow(lambda batches: _scan(batches, **options), f"id {kind}, n_words bigint, grams {GRAMS}"),
                 name)


def _windows(grams_: DataFrame, window: int, gram: int, *kept: str) -> DataFrame:
    """``start, length, print`` of each window that holds a kept gram; equal windows have equal prints.

    A short item, and what may equal it in a document, is one window.
    """
    return grams_.selectExpr(*kept, f"""
        inline(if(length < 0,
            array(named_struct('start', place, 'length', -length, 'print', unhex(md5(array_join(around, ' '))))),
            transform(filter(sequence(0, {window - gram}), back -> back <= before and size(around) >= before - back + {window}),
                back -> named_struct('start', place - back, 'length', {window},
                                     'print', unhex(md5(array_join(slice(around, before - back + 1, {window}), ' ')))))))""")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
               gram: int = GRAM) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(texts, leaks, sources)``: words per text, the benchmark windows that it repeats, and whose they are.

    ``texts`` has ``id, n_words``, a row for each document; ``leaks`` has ``id,
    source, start, length`` in words, each place once; ``sources`` has ``source,
    items``, a row for each set of items that have a window in common. A
    stem that thousands of items share thus adds one row to a document, not thousands.

    An item of fewer than ``window`` words, but not none, is one window. Null and empty texts have no words
    and no leaks, as has everything beside an empty benchmark. Rows that repeat
    an id are taken as parts of one document. Other columns are not read.
    """
    spark = docs.sparkSession
    items = _scanned(benchmark, item_col, item_text_col, "benchmark-grams",
                     window=window, gram=gram, short=None, known=None)
    entries = items.select(F.col("id").alias("item"), F.inline("grams"))
    short = [-r[0] for r in entries.where("length < 0").select("length").distinct().collect()]  # below a window: few
    slot = F.col("gram").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    bits = (entries.groupBy(F.shiftright(slot, 3).alias("byte"))
            .agg(F.bit_or(F.expr(f"shiftleft(1, cast(gram & 7 as int))")).alias("bits")).toArrow())
    known = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    known[bits.column("byte").to_numpy()] = bits.column("bits").to_numpy().astype(np.uint8)
    shared = spark.sparkContext.broadcast(known)

    def scan(batches):
        return _scan(batches, window, gram, short, shared.value)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    texts = saved(rows.mapInArrow(scan, f"id {kind}, n_words bigint, grams {GRAMS}"), "document-grams")

    wanted = saved(_windows(entries, window, gram, "item").groupBy("print").agg(F.array_sort(F.collect_set("item")).alias("items"))
                   .withColumn("source", F.md5(F.to_json("items"))), "benchmark-windows")
    met = texts.select("id", F.inline("grams")).join(entries.select("gram", "length").distinct(), ["gram", "length"], "left_semi")
    leaks = (_windows(met, window, gram, "id").join(wanted.select("print", "source"), "print")
             .select("id", "source", "start", "length").distinct())
    return texts.select("id", "n_words"), leaks, wanted.select("source", "items").dropDuplicates(["source"])


def covered_words(leaks: DataFrame) -> DataFrame:
    """``id, n_hit``: words of each text that lie inside any leak."""
    earlier = Window.partitionBy("id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    return (leaks.select("id", F.greatest(fresh, F.lit(0)).alias("fresh"))
            .groupBy("id").agg(F.sum("fresh").cast("bigint").alias("n_hit")))


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those in benchmark passages, and a digest of the items found.

    ``items_sha256`` is of the item ids as strings, sorted and joined by commas. Rows that repeat
    an id each return a row for their own text.
    """
    texts, leaks, sources = find_leaks(keyed(docs, "doc_id", "text"), benchmark, "row")
    leaks = saved(leaks, "leaks")
    items = (leaks.select("id", "source").distinct().join(sources, "source")
             .groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.col("items").cast("array<string>"))))).alias("items")))
    found = covered_words(leaks).join(items, "id")
    return (texts.join(found, "id", "left")
            .select(F.col("id.id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
                    F.sha2(F.concat_ws(",", F.coalesce("items", F.array().cast("array<string>"))), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that repeat no benchmark window, with all their columns."""
    leaks = find_leaks(keyed(docs, id_col, text_col), benchmark, "row")[1]
    leaking = saved(leaks.select(F.col("id").alias("row")).distinct(), "leaking")
    return without(docs, leaking, id_col, text_col)
