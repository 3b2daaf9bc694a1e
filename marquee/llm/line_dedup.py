"""Linking lines of a corpus that are equal or nearly so, and removing those that repeat an earlier one."""

from __future__ import annotations

import uuid
from math import log2

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.word_sets import COUNTS, ENDS, LANDMARKS, RARITY_SLOTS, SETS, count_words, matches, word_sets
from marquee.plans.paths import run_folder

#: About how many near copies are compared at once with as many others.
BLOCK = 256


def word_rarity(documents: DataFrame) -> np.ndarray:
    """An array of ``RARITY_SLOTS`` classes from 0 (rare) to 127: how often words of a slot occur.

    All words of all texts are counted; the result has the same size for any corpus.
    """
    counts = documents.where(F.col("text").isNotNull()).select("text").mapInArrow(count_words, COUNTS)
    classes = np.zeros(RARITY_SLOTS, np.uint8)
    for slot, n in counts.groupBy("slot").agg(F.sum("n")).collect():
        classes[slot] = min(127, int(3 * log2(n + 1)))
    return classes


def _line_sets(documents: DataFrame) -> DataFrame:
    """Each distinct line with words once: ``key``, its first place, copies, words as tokens, and what ``word_sets`` tells of them."""
    schema = SETS.format(id=documents.schema["doc_id"].dataType.simpleString())
    lines = _lines(documents).select("key", "doc_id", "line", "text").mapInArrow(word_sets(word_rarity(documents)), schema)
    same = [F.first(c).alias(c) for c in ("tokens", "near", "odd0", "odd1")]
    sets = lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies"), *same)
    return sets.select("key", "first.*", "copies", "tokens", F.size("tokens").alias("n"), "near", "odd0", "odd1")


def _stored_sets(documents: DataFrame, folder: str) -> DataFrame:
    """``_line_sets`` stored in ``folder``.

    They are stored in buckets by ``key``, so that joins on it read them where they are instead
    of shuffling all tokens again.
    """
    spark, name = documents.sparkSession, f"line_sets_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _line_sets(documents).write.bucketBy(buckets, "key").sortBy("key").saveAsTable(name, format="parquet", path=f"{folder}/sets")
    sets = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its entry in the catalog; the files stay
    return sets


def _lines(documents: DataFrame) -> DataFrame:
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return lines.withColumn("key", F.xxhash64("text"))


def _side(df: DataFrame, side: str, *shared: str) -> DataFrame:
    return df.select(*(F.col(c) if c in shared else F.col(c).alias(f"{c}_{side}") for c in df.columns))


def _near_firsts(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(apart, a, b)`` of a set and the first set of a group with tokens in common, if they seem to match.

    A set joins one group for each of ``LANDMARKS``: that of its tokens nearest to this and to the
    next landmark, which similar sets mostly share and others hardly ever. Groups are split in eight
    by different bits of the key, so no group is hot and a set meets different first sets. ``apart``
    is the number of parities in which two sets differ. Each takes a token that only one of them
    has, and similar sets have few of these.
    """
    groups = []
    for i in range(len(LANDMARKS)):
        part = F.shiftright("key", 3 * i).bitwiseAND(F.lit(7))
        groups.append(F.xxhash64(F.lit(i), F.get("near", F.lit(i)), F.get("near", F.lit((i + 1) % len(LANDMARKS))), part))
    known = ["key", "n", "odd0", "odd1"]
    each = sets.select(*known, F.explode(F.array(*groups)).alias("group"))
    pairs = each.withColumn("first", F.min(F.struct(*known)).over(Window.partitionBy("group")))
    apart = sum(F.bit_count(F.col(f"odd{h}").bitwiseXOR(F.col(f"first.odd{h}"))) for h in (0, 1))
    seem = (F.col("key") != F.col("first.key")) & _alike(apart, F.col("n") + F.col("first.n"), similarity)
    return pairs.where(seem).select(apart.alias("apart"), F.col("key").alias("a"), F.col("first.key").alias("b"))


def _prefix(similarity: float) -> Column:
    """The rarest tokens of a set, one of which any similar set shares."""
    size = F.size("tokens")
    return F.slice("tokens", F.lit(1), size - F.ceil(similarity * size - 1e-9).cast("int") + 1)


def _families(sets: DataFrame, similarity: float) -> DataFrame:
    """``(key, centre, away, fits, block)`` for sets that seem to be near copies of one another.

    ``away`` is in how many tokens a set differs from the ``centre`` of its family, and ``fits``
    whether that makes the two match. Large families are split into blocks of about ``BLOCK``
    sets. A family only saves work: what matches is decided elsewhere, for each pair.
    """
    closest = _near_firsts(sets, similarity).groupBy("a").agg(F.min(F.struct("apart", "b")).alias("best"))
    found = connected_components(closest.select("a", "best.b")).select(F.col("node").alias("key"), F.col("root").alias("centre"))
    sizes = found.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    centres = sizes.join(sets.select(F.col("key").alias("centre"), F.col("tokens").alias("middle")), "centre")
    members = found.join(sets.select("key", "tokens"), "key").join(centres, "centre")
    total = F.size("tokens") + F.size("middle")
    away = total - 2 * F.size(F.array_intersect("tokens", "middle"))
    block = F.xxhash64("centre", F.pmod(F.xxhash64("key"), "parts"))
    return members.select("key", "centre", away.alias("away"), _alike(away, total, similarity).alias("fits"), block.alias("block"))


def _alike(away: Column, total: Column, similarity: float) -> Column:
    """Whether two sets of ``total`` tokens, ``away`` of them in one set only, are similar enough."""
    return away * (1 + similarity) <= (1 - similarity) * total + 1e-9


def _blocks_to_compare(sets: DataFrame, families: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of blocks or single sets that may match, and whether they are ``blocks``; each pair once.

    Two matching sets share one of their rarest tokens. Those that share one are compared by their
    sizes, by the places of the token, and by their parities. Members of families meet other
    sets one by one, named by their key, but one another only as blocks, whose parities count where
    they are the same throughout the block.
    """
    rare = lambda df, *more: df.select("key", "n", "odd0", "odd1", *more, F.posexplode(_prefix(similarity)).alias("i", "token"))
    reach = lambda before, after: F.least(f"{before}_a", f"{before}_b") + F.least(after("a"), after("b"))
    enough = lambda most, total: most * (1 + similarity) + 1e-9 >= similarity * total
    differ = [F.col(f"odd{h}_a").bitwiseXOR(F.col(f"odd{h}_b")) for h in (0, 1)]
    meet = lambda df: _side(df, "a", "token").join(_side(df, "b", "token"), "token")

    inside = families.select("key", F.lit(True).alias("member"))
    each = rare(sets.select("key", "n", "odd0", "odd1", "tokens").join(inside, "key", "left"), F.col("member").isNotNull().alias("member"))
    total = F.col("n_a") + F.col("n_b")
    single = meet(each).where(
        (F.col("key_a") < F.col("key_b")) & ~(F.col("member_a") & F.col("member_b")) & _alike(F.abs(F.col("n_a") - F.col("n_b")), total, similarity)
        & enough(reach("i", lambda x: F.col(f"n_{x}") - F.col(f"i_{x}")), total) & _alike(sum(map(F.bit_count, differ)), total, similarity)
    ).select(F.col("key_a").alias("a"), F.col("key_b").alias("b"), F.lit(False).alias("blocks"))

    fixed = lambda h: F.bitwise_not(F.bit_or(f"odd{h}").bitwiseXOR(F.bit_and(f"odd{h}"))).alias(f"fixed{h}")
    shared = rare(sets.join(families.select("key", "block"), "key"), "block").groupBy("token", "block").agg(
        F.max("i").alias("before"), F.max(F.col("n") - F.col("i")).alias("after"), F.min("n").alias("low"), F.max("n").alias("high"),
        *(c for h in (0, 1) for c in (F.bit_and(f"odd{h}").alias(f"odd{h}"), fixed(h))),
    )
    fits = (F.col("high_a") + 1e-9 >= similarity * F.col("low_b")) & (F.col("high_b") + 1e-9 >= similarity * F.col("low_a"))
    apart = sum(F.bit_count(d.bitwiseAND(F.col(f"fixed{h}_a")).bitwiseAND(F.col(f"fixed{h}_b"))) for h, d in enumerate(differ))
    close = _alike(apart, F.col("high_a") + F.col("high_b"), similarity)
    whole = meet(shared).where(
        (F.col("block_a") <= F.col("block_b")) & fits & close
        & enough(reach("before", lambda x: F.col(f"after_{x}")), F.col("low_a") + F.col("low_b"))
    ).select(F.col("block_a").alias("a"), F.col("block_b").alias("b"), F.lit(True).alias("blocks"))
    return single.union(whole).distinct().checkpoint()


def _linked(sets: DataFrame, families: DataFrame, similarity: float, groups: DataFrame | None = None) -> DataFrame:
    """``(key, group, n, later, others)``: how many lines match each set, and the other groups they are in.

    ``groups`` gives the ``group`` of documents; without it all are in one.
    Whole blocks meet in one row, so a family of near copies makes far fewer rows than pairs.
    Two members of a family that are both close to its centre match without a look at their tokens.
    """
    pairs = _blocks_to_compare(sets, families, similarity)
    wanted = pairs.select("blocks", F.explode(F.array("a", "b")).alias("block")).distinct()
    near = families.select("key", "block", "centre", "away").join(wanted.where("blocks").select("block"), "block", "left_semi")
    alone = wanted.where("not blocks").select(F.col("block").alias("key"), "block", F.col("block").alias("centre"), F.lit(0).cast("int").alias("away"))
    members = near.union(alone).join(sets, "key")
    if groups is None:
        members = members.withColumn("group", F.lit(0).cast("bigint"))
    else:
        members = members.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    member = F.struct("key", "group", "copies", "odd0", "odd1", "centre", "away", "doc_id", "line", "tokens")
    blocks = members.groupBy("block").agg(F.collect_list(member).alias("sets")).checkpoint()
    for side in "ab":
        pairs = pairs.join(blocks.select(F.col("block").alias(side), F.col("sets").alias(f"sets_{side}")), side)

    return pairs.select("a", "b", "sets_a", "sets_b").mapInArrow(matches(similarity), ENDS)


def line_links(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, class_id, n_links, lines)`` for every row of ``documents``.

    Two lines match as in ``repeated_lines``, and each match is a link. ``n_links`` counts the
    links of all lines of a document, copies included. ``class_id`` is the smallest ``doc_id``
    that links lead to, so one line that all documents have puts them in one class. ``lines``
    are the numbers of the lines that repeat an earlier one. Rows without an id are not compared.

    Documents are first grouped by their equal lines, and by lines that match the centre of a
    family of near copies. Only links that lead out of these groups are then kept for the classes.
    """
    spark, stored = documents.sparkSession, run_folder(documents.sparkSession, "lines")
    named = documents.where(F.col("doc_id").isNotNull())
    sets = _stored_sets(named, stored)
    _lines(named).where(F.col("text").rlike(r"\S")).select("doc_id", "line", "key").write.parquet(f"{stored}/places")
    places = spark.read.parquet(f"{stored}/places")
    _families(sets, similarity).write.parquet(f"{stored}/families")
    families = spark.read.parquet(f"{stored}/families")
    firsts = sets.select("key", F.col("doc_id").alias("first"))
    equal = places.join(sets.where("copies > 1").select("key", F.col("doc_id").alias("first")), "key").select("doc_id", "first")
    near = families.where("fits").join(sets.select("key", "doc_id"), "key").join(firsts.withColumnRenamed("key", "centre"), "centre")
    groups = connected_components(equal.union(near.select("doc_id", "first")).distinct())
    groups = groups.select(F.col("node").alias("doc_id"), F.col("root").alias("group"))
    _linked(sets, families, similarity, groups).write.parquet(f"{stored}/links")
    links = spark.read.parquet(f"{stored}/links")
    classes = connected_components(links.select("group", F.explode("others").alias("other")).distinct())
    near = links.groupBy("key").agg(F.sum("n").alias("near"), F.max("later").alias("later"))
    judged = sets.select("key", "copies", F.struct("doc_id", "line").alias("first")).join(near, "key", "left")
    gone = F.coalesce("later", F.lit(False)) | (F.struct("doc_id", "line") != F.col("first"))
    counted = places.join(judged, "key").groupBy("doc_id").agg(
        F.sum(F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        F.sort_array(F.collect_set(F.when(gone, F.col("line")))).alias("lines"),
    )
    found = documents.select("doc_id").join(counted, "doc_id", "left").join(groups, "doc_id", "left")
    found = found.withColumn("group", F.coalesce("group", "doc_id"))
    found = found.join(classes.select(F.col("node").alias("group"), F.col("root").alias("class_id")), "group", "left")
    return found.select(
        "doc_id", F.coalesce("class_id", "group").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("lines"),
    )


def repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, lines)``: the numbers, from 0, of the lines to remove from each document.

    Two lines match if the sets of their words have a Jaccard similarity of ``similarity`` or
    more. A line goes if any earlier line matches it, in order of ``doc_id``, then line; the
    first stays. Short lines count like any others; lines without words always stay. Documents
    that keep all lines have no row. Equal lines are compared once, for all of them. The words
    of each distinct line are stored once, as 32-bit hashes, in the session's shared folder.
    """
    spark, stored = documents.sparkSession, run_folder(documents.sparkSession, "lines")
    sets = _stored_sets(documents, stored)
    _families(sets, similarity).write.parquet(f"{stored}/families")
    later = _linked(sets, spark.read.parquet(f"{stored}/families"), similarity).where("later").select("key", "later").distinct()
    judged = sets.select("key", F.struct("doc_id", "line").alias("first")).join(later, "key", "left")
    repeats = _lines(documents).select("doc_id", "line", "key").join(judged, "key")
    repeats = repeats.where(F.col("later") | (F.struct("doc_id", "line") != F.col("first")))
    return repeats.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` without the lines that ``repeated_lines`` names.

    Columns stay as they are; ``n_chars``, where there is one, follows the new text. Every
    document stays, even if no line is left. Null texts stay null. Rows that share an id lose
    the same lines; rows without an id keep theirs.
    """
    gone = repeated_lines(documents.select("doc_id", "text").where(F.col("doc_id").isNotNull()), similarity)
    gone = gone.select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    joined = documents.join(gone, documents["doc_id"] == gone["_id"], "left")
    before, numbers = documents["text"], gone["_lines"]
    kept = F.filter(F.split(before, "\n"), lambda line, i: ~F.array_contains(numbers, i))
    text = F.when(numbers.isNull(), before).otherwise(F.array_join(kept, "\n"))
    changed = {"text": text.alias("text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(numbers.isNull(), documents["n_chars"]).otherwise(F.length(text)).cast("long").alias("n_chars")
    return joined.select(*(changed.get(c, documents[f"`{c}`"]) for c in documents.columns))
