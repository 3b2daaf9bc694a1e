"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (two columns of longs); the root is the
    smallest node its component holds.

    Every round ties each node's larger neighbours, then its smaller ones, to the smallest
    node next to it, which shortens paths by a large factor. Rounds end when the links stay as
    they are. Each round is joins and grouped minima over the links alone and is checkpointed,
    so lost executors cost one round. An empty table has no nodes.
    """
    first, second = (F.col(f"`{c}`") for c in links.columns)
    pairs = links.where(first != second)
    pairs = pairs.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct()
    pairs, before = pairs.checkpoint(), None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(_lowest(both), "a")
        star = larger.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = _lowest(star)
        smaller = star.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = smaller.union(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        state = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
