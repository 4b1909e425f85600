"""Deal records into shards of nearly equal size by sampled key ranges.

Keys are drawn with a chance in proportion to their record's size, so ranges
between quantiles of the draw hold about equal bytes. A heavy key gets a range of
its own. The ranges' true sizes are then summed; a key above a shard's even share is
subdivided by id. Many ranges make a shard: the largest go first, each to the
shard with the fewest bytes, so shards end up within one small range of each other.

Everything runs as DataFrame expressions. What is collected is the draw and the
sums by range, both of a fixed size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved

#: Keys drawn on average, and ranges aimed at for each shard.
DRAWN, RANGES = 65536, 64


def _boundaries(rows: DataFrame, value: str, size: str, total: int, ranges: int, drawn: int, heavy: float) -> list:
    """Upper ends of ranges of about equal size, from a size-weighted draw of ``value``.

    A value that holds the part ``heavy`` of all bytes is alone in its range. A record is drawn if a hash of it falls below its share, so a repeated run
    draws the same ones.
    """
    chance = F.pmod(F.xxhash64("id", value, F.lit("draw")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    picked = (rows.select(value, (F.col(size) * F.lit(float(drawn)) / F.lit(float(total))).alias("share"), chance.alias("chance"))
              .where("chance < share").select(value, F.greatest(F.lit(1.0), "share").alias("share"))
              .groupBy(value).agg(F.sum("share").alias("share")).collect())
    picked.sort(key=lambda r: r[value])
    whole = sum(r["share"] for r in picked)
    step, passed, ends = whole / ranges, 0.0, set()
    for r in picked:
        before, passed = passed, passed + r["share"]
        alone = r["share"] >= heavy * whole
        if alone and r[value] > -1 << 63:
            ends.add(r[value] - 1)
        if alone or int(passed / step) > int(before / step):
            ends.add(r[value])
    return sorted(ends)


def _range_of(value: Column, ends: list) -> Column:
    """Number of ``ends`` below the value, by binary search."""
    if not ends:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(ends).bit_length()))]
    array = F.array(*[F.lit(e) for e in ends])
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda at, step: F.when(
        (at + step <= len(ends)) & (F.get(array, at + step - 1) < value), at + step).otherwise(at))


def deal(records: DataFrame, shards: int, id_col: str, key: Column, size: Column, extra: dict[str, Column] | None = None,
         ranges: int = RANGES, drawn: int = DRAWN) -> DataFrame:
    """``id, size, shard, slot`` and the ``extra`` columns of each record.

    ``key`` is a long that is never null; records with one key stay in one shard unless
    they alone hold more than a shard's even share. ``size`` is a long of at least 1.
    ``slot`` counts a shard's records from 0 without gaps. Rows that repeat an
    id each get a slot; an empty table gives an empty result. No other column
    is read.
    """
    extra = extra or {}
    rows = saved(records.select(F.col(id_col).alias("id"), key.cast("bigint").alias("key"), size.cast("bigint").alias("size"),
                                *[c.alias(k) for k, c in extra.items()]), "records")
    total = rows.agg(F.sum("size")).first()[0] or 1
    ends = _boundaries(rows, "key", "size", total, shards * ranges, drawn, 0.5 / shards)
    placed = rows.withColumn("range", _range_of(F.col("key"), ends))
    sums = placed.groupBy("range").agg(F.sum("size").alias("size"), (F.min("key") < F.max("key")).alias("mixed")).collect()
    # Ranges far above their quantile are subdivided by id. One that is dealt to several shards and holds more than one key is subdivided by key.
    even, aim = total / shards, total / (shards * ranges)
    parts = [(r["range"], max(1, round(r["size"] / aim)), r["mixed"] and r["size"] > even) for r in sums]
    spark = records.sparkSession
    known = spark.createDataFrame(parts, "range int, parts int, by_key boolean")
    part = F.pmod(F.when(F.col("by_key"), F.xxhash64("key")).otherwise(F.xxhash64("id")), "parts").cast("int")
    placed = placed.join(F.broadcast(known), "range").withColumn("part", part)
    pieces = placed.groupBy("range", "part").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    whole = {r["range"] for r in sums if r["size"] <= even}  # these stay in one shard
    units: dict[tuple, list[dict]] = {}
    for r in sorted(pieces, key=lambda r: (r["range"], r["part"])):
        units.setdefault((r["range"], -1 if r["range"] in whole else r["part"]), []).append(r)
    loads, counts, plan = [(0, s) for s in range(shards)], [0] * shards, []
    for _, unit in sorted(units.items(), key=lambda u: (-sum(r["size"] for r in u[1]), u[0])):
        load, shard = heapq.heappop(loads)
        for r in unit:
            plan.append((r["range"], r["part"], shard, counts[shard]))
            counts[shard] += r["n"]
        heapq.heappush(loads, (load + sum(r["size"] for r in unit), shard))
    where = spark.createDataFrame(plan, "range int, part int, shard int, first long")
    order = Window.partitionBy("range", "part").orderBy("key", "id", *extra)
    return (placed.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(where), ["range", "part"])
            .select("id", "size", *extra, "shard", (F.col("first") + F.col("place")).alias("slot")))


def shard_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Every document's shard and slot; shards hold nearly equal bytes, and equal texts share one.

    A record takes its text's UTF-8 bytes and one more; a null text has none.
    """
    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1
    dealt = deal(docs, shards, "doc_id", F.xxhash64(F.coalesce(text, F.lit(""))), size,
                 {"text_crc32": F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))})
    return dealt.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
