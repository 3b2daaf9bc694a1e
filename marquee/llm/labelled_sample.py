"""A bounded sample of labelled documents, to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(doc_id, text, target)`` of up to ``per_class`` documents of either label.

    Labels of held-out documents are never read. Which rows are taken depends on a hash of
    their id alone. Only the chosen ids, at most twice ``per_class``, are sent to every task;
    texts are not shuffled. Rows with a null id or label are left out.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    target = F.col(label).cast("int").alias("target")
    usable = usable.select(F.col("doc_id").alias("_id"), target)
    chosen = [
        usable.where(F.col("target") == value).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for value in (0, 1)
    ]
    ids = F.broadcast(chosen[0].union(chosen[1]).dropDuplicates(["_id"]))
    joined = documents.join(ids, documents["doc_id"] == ids["_id"])
    return joined.select(documents["doc_id"], documents["text"], ids["target"])
