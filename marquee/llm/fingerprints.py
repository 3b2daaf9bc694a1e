"""SimHash fingerprints of texts, and search for those within a few bits of each other."""

from __future__ import annotations

from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64

#: Documents of neighbouring ids that are put side by side in one task.
ROWS_PER_RANGE = 5000

#: Blocks a fingerprint is cut into; a table is keyed by those that need not differ.
BLOCKS = 6


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def simhash(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``print``, the fingerprint of each row's ``text`` as a long.

    Terms are pairs of neighbouring words and weigh as much as they have characters, so rare
    long words outvote frequent short ones. Each term's hash votes for or against every bit by
    its weight; a bit is set if the votes for it prevail. ``keys`` must tell rows apart. Two
    votes are added up in each of 32 sums, so a text is reduced where it is read and only its
    sums are shuffled. A null or empty text has fingerprint zero.
    """
    words = texts.select(*keys, F.split(F.coalesce("text", F.lit("")), r"\s+").alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("one"), F.slice("words", F.lit(2), F.size("words")).alias("two"))
    terms = words.select(*keys, F.explode(pairs).alias("term")).select(
        *keys, F.xxhash64("term.one", "term.two").alias("hash"),
        (F.length("term.one") + F.coalesce(F.length("term.two"), F.lit(0))).cast("long").alias("weight"),
    )
    half = BITS // 2
    votes = [
        F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit((1 << half) + 1)) * F.col("weight")).alias(f"v{i}") for i in range(half)
    ]
    summed = terms.groupBy(*keys).agg(F.sum("weight").alias("all"), *votes)
    bits = [F.when(2 * F.col(f"v{i}").bitwiseAND(F.lit((1 << half) - 1)) > F.col("all"), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(half)]
    bits += [
        F.when(2 * F.shiftrightunsigned(f"v{i}", half) > F.col("all"), F.lit(_signed(1 << (i + half)))).otherwise(F.lit(0)) for i in range(half)
    ]
    value = bits[0].cast("long")
    for bit in bits[1:]:
        value = value.bitwiseOR(bit.cast("long"))
    return summed.select(*keys, value.alias("print"))


def likeness(one: Column, other: Column) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / BITS


def _block_tables(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each fingerprint once for every choice of blocks that may hold all differing bits."""
    edges = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    block = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(BLOCKS)]
    keep = [sum(block[i] for i in c) for c in combinations(range(BLOCKS), BLOCKS - max_distance)]
    tables = F.array(*(F.struct(F.lit(i).alias("table"), F.lit(_signed(mask)).alias("mask")) for i, mask in enumerate(keep)))
    rows = prints.select("print", F.explode(tables).alias("t"))
    return rows.select("print", F.col("t.table").alias("table"), F.col("print").bitwiseAND(F.col("t.mask")).alias("key"))


def within_distance(queries: DataFrame, prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(query, print)``: for each fingerprint asked for, all others up to ``max_distance`` bits away.

    Both tables have distinct values in ``print``. Fingerprints are cut into six blocks. Those
    that differ in three bits agree in at least three blocks, so the table keyed by these
    blocks brings them together; the distance is checked where they meet.
    """
    if not 0 <= max_distance < BLOCKS:
        raise ValueError(f"max_distance must be from 0 to {BLOCKS - 1}")
    asked = _block_tables(queries, max_distance).withColumnRenamed("print", "query")
    met = asked.join(_block_tables(prints, max_distance), ["table", "key"])
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("print")))
    return met.where(distance.between(1, max_distance)).select("query", "print").distinct()


def _side_by_side(documents: DataFrame) -> DataFrame:
    """Every document with the text of the next one in order of ``doc_id``.

    Ids are cut into ranges of about ``ROWS_PER_RANGE`` rows at ids that occur. The first
    documents of a range also go to the end of the range before (those of the first to the
    last), as ``guard`` rows, so each range finds its last document's successor in itself.
    Gives ``range, place, guard, doc_id, text, next_text``.
    """
    rows = documents.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("order"), F.coalesce("text", F.lit("")).alias("text"))
    total, lowest = rows.agg(F.count("*"), F.min("order")).first()
    parts = max(1, ceil(total / ROWS_PER_RANGE))
    shares = F.array(*(F.lit(i / parts) for i in range(1, parts))) if parts > 1 else None
    inner = rows.agg(F.percentile_approx("order", shares, 10 * parts + 1000)).first()[0] if parts > 1 else []
    bounds = sorted({lowest or 0, *(inner or [])})
    # Two short lookups find the range among any number of bounds.
    step = ceil(len(bounds) ** 0.5)
    runs = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    literal = F.from_json(F.lit(str(runs)), "array<array<bigint>>")
    starts = F.from_json(F.lit(str([r[0] for r in runs])), "array<bigint>")
    run = F.size(F.filter(starts, lambda b: b <= F.col("order"))) - 1
    rows = rows.withColumn("run", run).withColumn("within", F.get(literal, F.col("run")))
    before = F.size(F.filter("within", lambda b: b <= F.col("order")))
    rows = rows.withColumn("range", F.col("run") * step + before - 1).withColumn("first", F.get("within", before - 1) == F.col("order"))
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("guard"))
    guard = F.struct(F.pmod(F.col("range") - 1, F.lit(len(bounds))).alias("range"), F.lit(True).alias("guard"))
    rows = rows.select("doc_id", "order", "text", F.explode(F.when(F.col("first"), F.array(own, guard)).otherwise(F.array(own))).alias("p"))
    rows = rows.select("doc_id", "order", "text", "p.range", "p.guard")
    line = Window.partitionBy("range").orderBy("guard", "order", "text")
    return rows.select(
        "range", F.row_number().over(line).alias("place"), "guard", "doc_id", "text", F.lead("text").over(line).alias("next_text")
    )


def edit_sensitivity(documents: DataFrame, max_distance: int = 3, ask_every: int = 50) -> DataFrame:
    """How far fingerprints move when half of a text is replaced.

    For every row: ``doc_id``, ``n_chars``, the SHA-256 of its edited text (the last half
    replaced by the beginning of the next document, in order of id; the first follows the
    last), both fingerprints in hexadecimal, and ``near_edited`` and ``near_next``, the
    likeness of the fingerprint to the edited text's and to the next document's. Documents
    whose id is divisible by ``ask_every`` also get ``n_near``: how many other fingerprints lie
    within ``max_distance`` bits. Null texts count as empty; null ids come first. Texts are
    shuffled once.
    """
    size = F.length("text")
    edited = F.concat(F.substr("text", F.lit(1), size - F.floor(size / 2).cast("int")), F.substr("next_text", F.lit(1), F.floor(size / 2).cast("int")))
    rows = _side_by_side(documents).withColumn("edited", F.when(~F.col("guard"), edited))
    keys = ["range", "place", "guard", "doc_id", "n_chars", "sha", "kind"]
    own = F.struct(F.lit(0).alias("kind"), F.col("text").alias("text"), F.lit(None).cast("string").alias("sha"))
    other = F.struct(F.lit(1).alias("kind"), F.col("edited").alias("text"), F.sha2("edited", 256).alias("sha"))
    texts = rows.select("range", "place", "guard", "doc_id", size.cast("long").alias("n_chars"), F.explode(F.when(F.col("guard"), F.array(own)).otherwise(F.array(own, other))).alias("t"))
    prints = simhash(texts.select(*keys[:5], "t.sha", "t.kind", "t.text"), keys)
    by_row = prints.groupBy("range", "place", "guard", "doc_id", "n_chars").agg(
        F.max(F.when(F.col("kind") == 0, F.col("print"))).alias("print"), F.max(F.when(F.col("kind") == 1, F.col("print"))).alias("edited"), F.max("sha").alias("sha")
    )
    following = F.lead("print").over(Window.partitionBy("range").orderBy("place"))
    done = by_row.withColumn("next", following).where(~F.col("guard")).select("doc_id", "n_chars", "sha", "print", "edited", "next").checkpoint()
    asked = done.where(F.col("doc_id") % ask_every == 0).select("print").distinct()
    near = within_distance(asked, done.select("print").distinct(), max_distance).groupBy("query").agg(F.count("*").alias("found"))
    found = done.where(F.col("doc_id") % ask_every == 0).join(near, F.col("print") == F.col("query"), "left").withColumn("n_near", F.coalesce("found", F.lit(0)))
    rest = done.where(F.coalesce(F.col("doc_id") % ask_every != 0, F.lit(True))).withColumn("n_near", F.lit(None).cast("long"))
    hexadecimal = lambda name: F.lower(F.lpad(F.hex(name), BITS // 4, "0"))
    return found.select(*rest.columns).union(rest).select(
        "doc_id", "n_chars", F.col("sha").alias("edited_sha256"), hexadecimal("print").alias("fingerprint"),
        hexadecimal("edited").alias("edited_fingerprint"), likeness(F.col("print"), F.col("edited")).alias("near_edited"),
        likeness(F.col("print"), F.col("next")).alias("near_next"), "n_near",
    )
