"""Connected components of a graph given as links, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root``: every node of ``links`` (``a``, ``b``) with the smallest node it is connected to.

    Each round first hangs the larger neighbours of a node on the smallest one
    around, then the smaller ones, until all links point at a root. A round's
    links are no more than the last one's, however large a component is, and
    the number of rounds grows with the logarithm of the longest chain. Null
    ends and links from a node to itself are left out; the roots are included.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        links = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct())
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = saved(links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
                      .unionByName(least.select("a", F.col("root").alias("b"))).distinct(), "links")
        before, now = now, _state(links)
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
