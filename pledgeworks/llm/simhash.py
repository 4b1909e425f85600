"""Near-duplicate documents by SimHash fingerprints, linked with BK-trees.

A text's fingerprint has a bit for each bit that is set in over half of the
hashes of its word shingles. Texts are linked when their fingerprints differ in
few bits; a component is everything that links reach.

Fingerprints are first cut into shards that share a part of their bits, chosen
so that two fingerprints within the radius share at least one shard. Each shard
is kept as BK-trees: children hang below their parent by their Hamming distance
to it, so a search follows only the edges within the radius of the distance
found. A shard with many fingerprints gets several trees, and its
fingerprints are sent to each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .tables import keyed, row_key, saved, text_buffers, text_slices, without

#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE, RADIUS = 3, 3
#: Fingerprints in one BK-tree at most, on average.
TREE_SIZE = 8192
#: Fingerprints, over all its shards, that one task holds on average.
TASK_SIZE = 65536

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text: 64 bits, unsigned; 0 for a text without words.

    Letters A-Z count as a-z, words end at ASCII white space, and a text of fewer
    words than a shingle is one shingle.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist())), np.uint64, len(starts))
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    ones, lanes = 0, np.uint64(0x0101010101010101)
    runs = np.arange(0, len(hashes), 255)  # so many ones fit into the eight bits of a lane
    for shift in range(8):
        lane = np.add.reduceat((hashes >> np.uint64(shift)) & lanes, runs)
        counts = lane.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)  # little-endian: lane 0 first
        for byte in np.flatnonzero(2 * counts > len(hashes)).tolist():
            ones |= 1 << (8 * byte + shift)
    return ones


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        data, offsets = text_buffers(part.column("text"))
        data, offsets = data.tobytes(), offsets.tolist()
        prints = np.array([fingerprint(data[a:b], shingle) for a, b in zip(offsets, offsets[1:])], np.uint64)
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``id, fingerprint`` (as a signed long) of every row; a null text counts as an empty one."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _fingerprints(batches, shingle), f"id {kind}, fingerprint bigint")


def shard_masks(radius: int) -> list[int]:
    """Bits whose values name a shard, for each way of dealing fingerprints out.

    The 64 bits make radius + 2 blocks. Fingerprints that differ in up to
    ``radius`` bits are equal in two blocks at least, so every pair of blocks is
    the key of one way.
    """
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def plant(tree: np.ndarray, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent (-1: a root) and edge of each point, for many BK-trees at once.

    ``tree`` names the tree of each point. A point goes down from the root along
    the edge with its distance until it finds that edge free.
    """
    parent, edge = np.full(len(point), -1), np.zeros(len(point), np.int64)
    rest = np.argsort(tree, kind="stable")
    key = tree[rest]
    while len(rest):
        first = np.concatenate([[True], key[1:] != key[:-1]])
        node = rest[first][np.cumsum(first) - 1]
        rest, node = rest[~first], node[~first]
        edge[rest] = np.bitwise_count(point[rest] ^ point[node])
        parent[rest] = node
        key = node * 65 + edge[rest]
        order = np.argsort(key, kind="stable")
        rest, key = rest[order], key[order]
    return parent, edge


def search(tree: np.ndarray, point: np.ndarray, parent: np.ndarray, edge: np.ndarray, query_tree: np.ndarray,
           query: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) within the radius, following only edges within it of the distance found."""
    by_parent = np.argsort(parent, kind="stable")
    first = np.searchsorted(parent[by_parent], np.arange(len(point) + 1))
    roots = np.flatnonzero(parent < 0)
    roots = roots[np.argsort(tree[roots], kind="stable")]
    at = np.minimum(np.searchsorted(tree[roots], query_tree), max(0, len(roots) - 1))
    who = np.flatnonzero(tree[roots][at] == query_tree) if len(roots) else np.zeros(0, np.int64)
    node, found = roots[at[who]] if len(roots) else who, []
    while len(who):
        distance = np.bitwise_count(query[who] ^ point[node]).astype(np.int64)
        near = distance <= radius
        found.append((who[near], node[near]))
        children = first[node + 1] - first[node]
        source = np.repeat(np.arange(len(who)), children)
        place = np.arange(len(source)) - np.repeat(np.cumsum(children) - children, children)
        child = by_parent[first[node][source] + place]
        follow = np.abs(edge[child] - distance[source]) <= radius
        who, node = who[source[follow]], child[follow]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after points a[i] and b[i] are joined; a label is the smallest point of its set."""
    while True:
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            return label
        a, b, low, high = a[open_], b[open_], np.minimum(x, y)[open_], np.maximum(x, y)[open_]
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]


def _tree_links(batch: pa.Table, radius: int) -> pa.Table:
    """Links that join all fingerprints of these trees that are within the radius; one less than points at most."""
    tree = batch.column("tree").to_numpy()
    point = batch.column("fingerprint").to_numpy().view(np.uint64)
    planted = batch.column("planted").to_numpy()
    asks = batch.column("asks").to_numpy()
    rows = np.flatnonzero(planted)
    parent, edge = plant(tree[rows], point[rows])
    label = np.arange(len(point))
    queries = np.flatnonzero(asks)
    sizes = np.zeros(len(queries), np.int64)
    names, counts = np.unique(tree[rows], return_counts=True)
    if len(names):
        at = np.minimum(np.searchsorted(names, tree[queries]), len(names) - 1)
        sizes = np.where(names[at] == tree[queries], counts[at], 0)
    run = np.cumsum(sizes) // 2_000_000  # pairs that one round of searches can meet
    for k in np.unique(run):
        some = queries[run == k]
        who, node = search(tree[rows], point[rows], parent, edge, tree[some], point[some], radius)
        label = _joined(label, some[who], rows[node])
    linked = np.flatnonzero(label != np.arange(len(label)))
    return pa.table({"a": point[linked].view(np.int64), "b": point[label[linked]].view(np.int64)})


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a, b``: links that connect all fingerprints within the radius of each other.

    ``prints`` holds each ``fingerprint`` once. Not every near pair is listed, but
    each is connected by listed ones.
    """
    masks = F.array(*[F.lit(np.uint64(m).astype(np.int64).item()) for m in shard_masks(radius)])
    dealt = prints.select("fingerprint", F.posexplode(masks).alias("way", "mask")).select(
        "fingerprint", F.xxhash64("way", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("shard"))
    shared = dealt.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    members = saved(dealt.join(shared, "shard").select("shard", "fingerprint", parts.alias("parts"),
                                                       F.pmod(F.xxhash64("fingerprint"), parts).cast("int").alias("part")), "shards")
    # A fingerprint goes to as many trees as its shard has parts.
    tasks = max(1, (members.agg(F.sum("parts")).first()[0] or 0) // TASK_SIZE)
    # Part i of a shard is planted in trees (i, j) and asks trees (j, i): each pair of parts meets once.
    sent = members.select("fingerprint", "shard", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "fingerprint", F.xxhash64("shard", F.least("part", "other"), F.greatest("part", "other")).alias("tree"),
        (F.col("part") <= F.col("other")).alias("planted"), (F.col("part") >= F.col("other")).alias("asks"))
    return (sent.groupBy(F.pmod("tree", F.lit(tasks)).alias("task"))
            .applyInArrow(lambda table: _tree_links(table, radius), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    radius: int = RADIUS) -> DataFrame:
    """``id, fingerprint, component``: component is the smallest id that links reach.

    Texts with equal fingerprints are one component, and texts without words
    have fingerprint 0 and link like any other. Rows that repeat an id each
    return a row. Only the id and text columns are read.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "classes")
    roots = components(near_links(classes, radius))
    sets = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = sets.groupBy("root").agg(F.min("first_id").alias("component"))
    named = sets.join(least, "root").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")


def duplicate_report(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint as 16 hex digits, and the smallest ``doc_id`` of its component."""
    return near_duplicates(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                         radius: int = RADIUS) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    A null id is smaller than any other. Of rows that repeat id and text one stays, and of
    near copies that share an id, too; different texts with one id all stay.
    """
    found = saved(near_duplicates(keyed(docs, id_col, text_col), "row", "text", shingle, radius)
                  .groupBy("id", "component").agg(F.count("*").alias("n")).select(F.col("id").alias("row"), "component", "n"), "found")
    kept = without(docs, found.where("row <> component").select("row"), id_col, text_col)
    repeated = found.where("row = component and n > 1").select("row")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, row_key(kept[id_col], kept[text_col]) == repeated["row"], "left_semi")
    return without(kept, repeated, id_col, text_col).unionByName(again.dropDuplicates([id_col, text_col]))
