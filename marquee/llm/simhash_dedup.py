"""Near-duplicate documents by SimHash, found by hashing balls around every fingerprint."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components

#: Bit positions of the parts, one of which is left out when candidates are looked for.
_PARTS = (range(0, 22), range(22, 43), range(43, 64))

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    A-Z is lower-cased; words are what ASCII white space separates. A text of fewer words than
    a shingle is one shingle, and a text without words has fingerprint zero. A bit is set if
    more than half of the shingles' hashes (XXH64, seed 42) set it; repeats count.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    cuts = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(42)), np.uint64, n)
    columns = hashes.view(np.uint8).reshape(n, 8)
    votes = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def simhash(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, print)`` for every row of ``documents``."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return documents.select("doc_id", prints("text").alias("print"))


def _crowded(prints: DataFrame) -> DataFrame:
    """``(print, key, kept, mask)``: where a fingerprint may have neighbours, and the bits they
    differ in. ``kept`` marks the bits that are not left out.

    Two fingerprints within three bits of each other differ in at most two once the part that
    holds one of those bits is left out. So they share a variant there that flips one bit at
    most. Variants that only one fingerprint has drop out here.
    """
    everything = (1 << 64) - 1
    variants = []
    for part in _PARTS:
        kept = everything ^ sum(1 << b for b in part)
        variants += [(kept, 0)] + [(kept, 1 << b) for b in range(64) if b not in part]
    ball = F.array(*(F.struct(F.lit(_signed(k)).alias("kept"), F.lit(_signed(f)).alias("flip")) for k, f in variants))
    keys = prints.select("print", F.explode(ball).alias("v")).select(
        "print", "v.kept", F.col("print").bitwiseAND(F.col("v.kept")).bitwiseXOR(F.col("v.flip")).alias("key")
    )
    group = Window.partitionBy("key", "kept")
    mask = F.bit_or("print").over(group).bitwiseXOR(F.bit_and("print").over(group))
    return keys.select("print", "key", "kept", mask.alias("mask")).where("mask <> 0")


def _bits(mask: Column) -> Column:
    one = F.array(*(F.lit(_signed(1 << b)) for b in range(64)))
    return F.filter(one, lambda b: b.bitwiseAND(mask) != 0)


def _inner(crowded: DataFrame, flips: int) -> DataFrame:
    """Each fingerprint, with up to ``flips`` (0 or 1) of the bits flipped in which a neighbour can differ."""
    rows = crowded.groupBy("print").agg(F.bit_or("mask").alias("mask"))
    ball = F.array(F.lit(0).cast("long"))
    ball = F.concat(ball, _bits(F.col("mask"))) if flips else ball
    return rows.select("print", F.explode(ball).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("variant"), F.lit(False).alias("outer"))


def _outer(crowded: DataFrame, flips: int) -> DataFrame:
    """Each fingerprint with ``flips`` (1 or 2) bits flipped that lead towards a neighbour.

    Of three differing bits, one lies alone in its part, or all lie in one part. With that part
    left out, the two fingerprints met after one flip of each, or as they are. So it is enough
    to flip the bit that was flipped there and one of the part, or two of the part.
    """
    left_out = _bits(F.col("mask").bitwiseAND(F.bitwise_not("kept")))
    own = F.col("print").bitwiseXOR(F.col("key")).bitwiseAND(F.col("kept"))
    pairs = F.flatten(F.transform("bits", lambda b: F.transform(F.filter("bits", lambda c: c > b), lambda c: b.bitwiseXOR(c))))
    rows = crowded.withColumn("own", own).withColumn("bits", left_out if flips == 2 else _bits(F.col("mask")))
    ball = F.when(F.col("own") == 0, pairs).otherwise(F.transform("bits", lambda b: b.bitwiseXOR(F.col("own")))) if flips == 2 else F.col("bits")
    return rows.select("print", F.explode(ball).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("variant"), F.lit(True).alias("outer"))


def _meet(variants: DataFrame) -> DataFrame:
    """Link all that meet at a variant to the smallest of the inner ones there."""
    centre = F.min(F.when(~F.col("outer"), F.col("print"))).over(Window.partitionBy("variant"))
    return variants.select(F.col("print").alias("a"), centre.alias("b")).where("a <> b").distinct()


def near_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints ``max_distance`` (1 to 3) or fewer bits apart.

    ``prints`` has distinct values in its column ``print``. Each emits every variant within
    half the distance, rounded down, and is linked to those it meets there. For an odd distance
    that leaves the pairs that are just so far apart. One of each pair must emit the variants
    one bit further out. That falls to the fingerprints which are not in the group that
    already has most members nearby. Whatever meets at a variant is linked to one of the inner
    ones, which is never further away than allowed. So a group of thousands of near copies
    gives as many links, not all its pairs.
    """
    if not 1 <= max_distance <= 3:
        raise ValueError("max_distance must be 1, 2 or 3")
    half = max_distance // 2
    crowded = _crowded(prints).checkpoint()
    links = _meet(_inner(crowded, half)).checkpoint()
    if max_distance % 2:
        roots = connected_components(links)
        placed = crowded.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
        sizes = placed.groupBy("key", "kept", "root").agg(F.count("*").alias("n"))
        hosts = sizes.groupBy("key", "kept").agg(F.max(F.struct("n", "root")).alias("host"), F.count("*").alias("groups"))
        apart = placed.join(hosts.where("groups > 1"), ["key", "kept"]).withColumn("guest", F.col("root") != F.col("host.root"))
        apart = apart.select("print", "key", "kept", "mask", "guest").checkpoint()
        links = links.union(_meet(_inner(apart, half).union(_outer(apart.where("guest"), half + 1))))
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(documents: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents``.

    ``fingerprint`` is the SimHash in 16 hexadecimal digits. Documents whose fingerprints
    differ in ``max_distance`` or fewer bits are linked; ``component_id`` is the smallest
    ``doc_id`` that links lead to. Equal fingerprints are one node, so copies are never paired
    up. Null texts count as empty, and all texts without words are linked to one another. Rows
    without a ``doc_id`` take part; their component is null only if no member has an id.
    """
    rows = simhash(documents, shingle).checkpoint()
    nodes = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(nodes.select("print"), max_distance))
    linked = nodes.join(roots, nodes["print"] == roots["node"])
    components = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = linked.join(components, "root").select(F.col("print").alias("node"), "component_id")
    named = nodes.join(linked, nodes["print"] == linked["node"], "left").select(
        F.col("print").alias("node"), F.coalesce("component_id", "first").alias("component_id")
    )
    joined = rows.join(named, rows["print"] == named["node"])
    return joined.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_representatives(documents: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``documents`` without near duplicates: of each component the row named by its id stays.

    Rows that share an id count as one document. Columns stay as they are.
    """
    found = near_duplicates(documents, shingle, max_distance)
    kept = found.where("doc_id <=> component_id").select(F.col("doc_id").alias("_kept")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
