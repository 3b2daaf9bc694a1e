"""How document filters interact: what each removes in every order in which they can be applied."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The characters that separate words, as a pattern.
SPACE = r"[\x20\x09-\x0D]+"

#: What one filter does to the documents of a cell at one step of an order.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of a text, by filter: A short, B repetitive, C upper case, D markup signs."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(documents: DataFrame) -> DataFrame:
    """``(doc_id, part, failed)`` for every row of ``documents``.

    ``failed`` lists the letters of the filters that reject the document, and ``part`` is its
    language. To the filters of ``text_filters`` comes E: the text is also that of a document
    with a smaller id. Null texts and languages count as empty ones. A row without an id never
    fails E and makes no other row fail it; rows that share an id are no copies of one another.

    Texts are read once. The rest works on their digests, so one text that many documents
    share is a minimum per task, and its copies are spread over all tasks by their ids.
    """
    text = F.coalesce("text", F.lit(""))
    letters = F.filter(F.array(*(F.when(fails, F.lit(f)) for f, fails in text_filters(text).items())), lambda f: f.isNotNull())
    judged = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), letters.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")
    ).checkpoint()
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    failed = F.when(copy, F.array_append("failed", F.lit("E"))).otherwise(F.col("failed"))
    return judged.join(firsts, ["digest", "doc_id"], "left").select("doc_id", "part", failed.alias("failed"))


def _steps(order: Column) -> Column:
    """One struct of ``COUNTS`` for each filter of ``order``, for a cell of documents that fail the same filters."""
    kind = "array<struct<filter_order:string,step:int," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"
    none = F.lit(0).cast("bigint")

    def apply(state: Column, letter: Column) -> Column:
        fails, gone = F.array_contains("failed", letter), state["gone"]
        here = fails & ~gone
        counts = (
            F.when(fails | gone, none).otherwise(F.col("n")),
            F.when(here, F.col("n")).otherwise(none),
            F.when(fails & gone, F.col("n")).otherwise(none),
            F.when(fails & (F.size("failed") == 1), F.col("n")).otherwise(none),
            F.when(here, F.col("good")).otherwise(none),
            F.when(here, F.col("toxic")).otherwise(none),
        )
        step = F.struct(order.alias("filter_order"), (F.size(state["steps"]) + 1).alias("step"), *(v.alias(c) for c, v in zip(COUNTS, counts, strict=True)))
        return F.struct(F.concat(state["steps"], F.array(step)).cast(kind).alias("steps"), (gone | fails).alias("gone"))

    start = F.struct(F.array().cast(kind).alias("steps"), F.lit(False).alias("gone"))
    return F.aggregate(F.split(order, ""), start, apply, lambda state: state["steps"])


def order_audit(judged: DataFrame, letters: str) -> DataFrame:
    """What every filter does at its step of every order of ``letters``, for each ``part``.

    ``judged`` has a row per document: ``part``, ``failed`` (letters of the filters that reject
    it, in one fixed order), ``good`` and ``toxic`` (0 or 1). Returns ``part, filter_order,
    step``, the counts ``COUNTS`` and ``shapley``: what the filter of that step removes, summed
    over all orders. An empty table has no parts and gives no rows.

    Documents are first counted by part and failed filters, at most ``2 ** len(letters)`` cells
    a part. Each cell is then folded over the list of all orders, and the results are summed.
    """
    cells = judged.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").cast("bigint").alias("good"), F.sum("toxic").cast("bigint").alias("toxic"))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(letters)))
    steps = cells.select("part", F.inline(F.flatten(F.transform(orders, _steps))))
    summed = steps.groupBy("part", "filter_order", "step").agg(*(F.sum(c).alias(c) for c in COUNTS))
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return summed.withColumn("shapley", F.sum("removed").over(same_filter))


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``order_audit`` of the filters A to E of ``failed_filters`` over all ``documents``.

    A document is good or toxic if any row of ``labels`` with its id says so; those without
    labels are neither.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = failed_filters(documents).join(marks, "doc_id", "left").select(
        "part", "failed", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))
    )
    return order_audit(judged, "ABCDE")
