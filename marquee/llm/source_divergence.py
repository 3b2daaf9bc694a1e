"""How far the sources of each language differ in the words they use."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.paths import run_folder

#: Shares are whole numbers of billionths.
BILLION = 10**9
#: Added to every count, so that a term that a source lacks has a share too.
SMOOTHING = 5
#: Different terms that a task counts before it passes the counts on.
TERMS_HELD = 200_000
#: Terms compared in one task, for all sources of a language.
TERMS_PER_BLOCK = 1024

#: Lower-cases A-Z and turns every other ASCII byte but a-z into a space.
_LETTERS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: unbroken runs of ASCII letters and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_LETTERS).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language, source and term over many documents: occurrences and documents."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, holders) in counts.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(times), pa.string()), "source": pa.array([source] * len(times), pa.string()),
                "term": pa.array(times.keys(), pa.binary()), "n": pa.array(times.values(), pa.int64()),
                "docs": pa.array(map(holders.__getitem__, times), pa.int64()),
            })
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            times, holders = counts.setdefault((lang, source), (Counter(), Counter()))
            found = terms(text)
            times.update(found)
            holders.update(set(found))
        if sum(len(times) for times, _ in counts.values()) > TERMS_HELD:
            yield from passed_on()
    yield from passed_on()


def kept_terms(documents: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, source, term, n, is_first)``: how often each source of a language uses each of its terms.

    Only terms in ``min_docs`` or more documents of the language are kept. ``is_first`` marks
    one row for each language and term.
    """
    texts = documents.select("lang", "source", F.col("text").cast("binary"))
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
    together = counted.withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
    summed = together.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    in_language = summed.select("*", F.sum("docs").over(term).alias("all_docs"), (F.col("source") == F.min("source").over(term)).alias("is_first"))
    return in_language.where(F.col("all_docs") >= min_docs).select("lang", "source", "term", "n", "is_first")


def share(count: np.ndarray, total: int) -> np.ndarray:
    """``floor(BILLION * count / total)``, by long division so that large counts stay exact."""
    whole, rest = np.divmod(count, max(total, 1))
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, max(total, 1))
        whole = whole * 1000 + digits
    return whole


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare all sources of one language over one block of its terms.

    Rows without a term name the sources, with the sum of their counts and the number of terms
    in the language. Terms are put in order of their counts, source by source, so that equal
    counts stand together, and every source becomes a column of runs. Two sources then differ
    by one number for each stretch in which neither changes, times its length.
    """
    groups, cells = rows[rows["term"].isna()], rows[rows["term"].notna()]
    sources, lang = groups["source"].to_list(), groups["lang"].iloc[0]
    code, names = pd.factorize(cells["term"])
    counts = np.zeros((len(sources), len(names)), np.int64)
    counts[pd.Index(sources).get_indexer(cells["source"]), code] = cells["n"]
    order = np.lexsort(counts)
    counts, names = counts[:, order], np.asarray(names, object)[order]
    smoothing = SMOOTHING * int(groups["terms"].iloc[0])
    in_language = 1 + share(counts.sum(axis=0) + SMOOTHING, int(groups["n"].sum()) + smoothing)
    runs, found = [], []
    for source, column, total in zip(sources, counts, groups["n"], strict=True):
        starts = np.flatnonzero(np.diff(column, prepend=-1))
        values = 1 + share(column[starts] + SMOOTHING, int(total) + smoothing)
        runs.append((starts, values))
        more = np.repeat(values, np.diff(starts, append=len(column))) - in_language
        typical = np.flatnonzero((column > 0) & (more > 0))
        found.append(pd.DataFrame({"source": source, "part": "term", "item": names[typical], "value": more[typical]}))
    pairs = []
    for a, (starts_a, values_a) in enumerate(runs):
        for b, (starts_b, values_b) in enumerate(runs[:a]):
            starts = np.union1d(starts_a, starts_b)
            apart = np.abs(values_a[np.searchsorted(starts_a, starts, "right") - 1] - values_b[np.searchsorted(starts_b, starts, "right") - 1])
            value = int(apart @ np.diff(starts, append=len(names)))
            pairs += [(sources[a], "pair", sources[b], value), (sources[b], "pair", sources[a], value)]
    found.append(pd.DataFrame(pairs, columns=["source", "part", "item", "value"]))
    return pd.concat([f for f in found if len(f)] or found[-1:]).assign(lang=lang)


def source_divergence(documents: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    The share of a term in a source is ``1 + floor(BILLION * (count + 5) / (total + 5 * terms))``
    over the terms that ``min_docs`` or more documents of the language have. Rows of part
    ``pair`` give for each other source of the language the summed differences of all shares,
    those of part ``term`` the ``top`` terms whose share is higher than in the language as a
    whole. Ranks start at 1 for the highest value; ties go to the lowest item by code point.

    Null texts, languages and sources count as empty. A source without any term takes part with
    counts of zero; where a language has no terms, its pairs have the value 0. Every row counts,
    repeated ones too. An empty table gives no rows.

    Terms are counted in the tasks that read the texts. Each block of ``TERMS_PER_BLOCK`` terms
    is then compared in a task of its own, however many terms a language has.
    """
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = kept_terms(texts, min_docs).checkpoint()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = kept.where("is_first").groupBy("lang").agg(F.count("*").alias("terms"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    stored = run_folder(documents.sparkSession, "sources")
    groups.fillna(0, ["n", "terms"]).write.parquet(stored)  # read again, its size tells Spark how to join it
    groups = documents.sparkSession.read.parquet(stored)

    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS_PER_BLOCK)).cast("int")
    cells = kept.join(groups.select("lang", "terms").distinct(), "lang")
    cells = cells.select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "source", "term", "n", "terms")
    named = groups.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), "n", "terms")
    found = cells.union(named).groupBy("lang", "block").applyInPandas(_compare, "lang string, source string, part string, item string, value long").checkpoint()

    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    typical = found.where("part = 'term'").select("lang", "source", "part", "item", "value")
    rank = F.row_number().over(best_first)
    return pairs.withColumn("rank", rank).union(typical.withColumn("rank", rank).where(F.col("rank") <= top))
