"""Exact nearest vectors by inner product."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors compared in one task: so many candidates with so many queries.
CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 1024

#: Components added to the scores at a time before candidates are dropped.
DIMENSIONS_PER_STEP = 16


def quantize(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def block_top_k(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int,
                columns: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the ``k`` vectors nearest to one query, without the query itself.

    ``columns`` holds the vectors dimension by dimension and ``rest`` the length of what is
    left of each after every step. After a step a candidate's score lies within the product of
    both remaining lengths; candidates that cannot reach the k-th best any more are dropped.
    The scores of those left are then computed exactly, in integers.
    """
    alive = np.flatnonzero(ids != query_id)
    score = np.zeros(len(alive))
    values = query.astype(float)
    for step, at in enumerate(range(0, len(query), DIMENSIONS_PER_STEP)):
        if len(alive) <= k:
            break
        part = slice(at, at + DIMENSIONS_PER_STEP)
        block = columns[part] if len(alive) == len(ids) else columns[part][:, alive]
        score += values[part] @ block
        margin = np.linalg.norm(values[part.stop :]) * rest[step][alive] * (1 + 1e-9) + 1e-9 * np.abs(score) + 0.5
        low = score - margin
        keep = score + margin >= np.partition(low, len(low) - k)[len(low) - k]
        alive, score = alive[keep], score[keep]
    exact = vectors[alive] @ query
    best = np.lexsort((ids[alive], -exact))[:k]
    return ids[alive][best], exact[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` highest inner products with the other rows of ``vectors``.

    Both tables have ``vec_id`` and an array column ``embedding``, whose components are scaled
    and rounded down to integers. Returns ``query_id, rank, vec_id, score``; ties go to the
    smaller ``vec_id``, and fewer than ``k`` rows come back if there are no more. Rows without
    an id, and vectors that are null or hold a null or non-finite component, take no part;
    only vectors of equal length are compared. Queries meet candidates block by block, each
    pair of blocks in a task of its own, whose best ``k`` are merged afterwards.
    """

    def usable(table: DataFrame, size: int) -> tuple[DataFrame, int]:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        rows = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
        blocks = max(1, math.ceil(rows.count() / size))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        return rows.select("vec_id", quantize(F.col("embedding")).alias("vector"), block.alias("own")), blocks

    candidates, n = usable(vectors, CANDIDATES_PER_BLOCK)
    asked, m = usable(queries, QUERIES_PER_BLOCK)
    width = F.size("vector").alias("width")
    left = candidates.select("vec_id", "vector", width, F.col("own").alias("c"), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("q"))
    right = asked.select("vec_id", "vector", width, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("c"), F.col("own").alias("q"))

    def search(rows: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(questions):
            ids, table = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_list()).astype(np.int64)
            columns = np.ascontiguousarray(table.T).astype(float)
            rest = [np.sqrt((columns[i + DIMENSIONS_PER_STEP :] ** 2).sum(axis=0)) for i in range(0, len(columns), DIMENSIONS_PER_STEP)]
            for name, vector in zip(questions["vec_id"], questions["vector"], strict=True):
                near, scores = block_top_k(ids, table, name, np.asarray(vector, np.int64), k, columns, rest)
                found.append(pd.DataFrame({"query_id": name, "vec_id": near, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = left.groupBy("c", "q", "width").cogroup(right.groupBy("c", "q", "width")).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
