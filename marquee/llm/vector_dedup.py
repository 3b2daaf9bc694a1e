"""Near-duplicate vectors by cosine, found by hashing them with quantised random projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.plans.paths import run_folder

#: Width of the steps into which projections of vectors of length one are cut.
STEP = 2.0
#: Unrelated vectors that may share a bucket with a vector.
BUCKET = 512
#: Vectors of one bucket that are compared in one piece.
PIECE = 2048
#: Rows that one task compares, about.
ROWS_PER_TASK = 4096


def _same_step(distance: float) -> float:
    """How likely two points so far apart fall into the same step of a random projection."""
    w = STEP / distance
    return erf(w / sqrt(2)) - 2 / (sqrt(2 * pi) * w) * (1 - exp(-w * w / 2))


def tables_for(vectors: int, similarity: float, missed: float) -> tuple[int, int]:
    """``(projections, tables)`` for so many vectors.

    Each table has enough projections to spread unrelated (orthogonal) vectors over buckets of
    ``BUCKET``. There are enough tables that a pair that is just ``similarity`` alike shares no
    bucket with a probability of ``missed`` at most. Closer pairs are missed far less often.
    """
    projections = max(1, ceil(log(max(vectors, 1) / BUCKET) / -log(_same_step(sqrt(2)))))
    together = _same_step(sqrt(2 - 2 * similarity)) ** projections
    return projections, ceil(log(missed) / log(1 - together))


def bucket_codes(vectors: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """The bucket of every row of ``vectors`` (each of length one) in every table, as signed 64-bit codes."""
    draw = np.random.default_rng(vectors.shape[1])
    axes, offsets = draw.standard_normal((vectors.shape[1], tables * projections)), draw.uniform(0, STEP, tables * projections)
    steps = np.floor((vectors @ axes + offsets) / STEP).astype(np.int64).reshape(len(vectors), tables, projections)
    factors, salts = draw.integers(-(2**63), 2**63 - 1, (tables, projections)) | 1, draw.integers(-(2**63), 2**63 - 1, tables)
    return (steps * factors).sum(axis=2) + salts


def _unit(vectors: pd.Series) -> np.ndarray:
    table = np.stack(vectors.to_list()).astype(float)
    table /= np.abs(table).max(axis=1, keepdims=True)  # keeps very long and very short ones in range
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: all components are finite and one is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _linked_in_piece(left: pd.DataFrame, right: pd.DataFrame | None, similarity: float) -> list[pd.DataFrame]:
    """Links between two parts of a bucket, or within one part: counted for each vector, and its group.

    A pair counts in the first table in which its vectors share a bucket, so it is counted once.
    """
    rows = left if right is None else pd.concat([left, right])
    table = _unit(rows["vector"])
    likeness = table[: len(left)] @ table[0 if right is None else len(left) :].T
    a, b = np.nonzero(np.triu(likeness >= similarity, 1) if right is None else likeness >= similarity)
    b = b if right is None else b + len(left)
    codes = np.stack(rows["codes"].to_list())
    for earlier in range(int(rows["place"].iloc[0])):
        new = codes[a, earlier] != codes[b, earlier]
        a, b = a[new], b[new]
    if not len(a):
        return []
    copies, nodes = rows["copies"].to_numpy(), rows["node"].to_numpy()
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    group, before = nodes.copy(), None
    while before is None or (group != before).any():  # the smallest node that links lead to
        before = group.copy()
        np.minimum.at(group, a, before[b])
        np.minimum.at(group, b, before[a])
    return [pd.DataFrame({"node": nodes, "links": links.astype(np.int64), "group": group})[links > 0]]


def _links(hashed: DataFrame, similarity: float) -> DataFrame:
    """``(node, links, group)``: links of vectors that share a bucket, in one row or more for each vector that has any.

    A bucket of more than ``PIECE`` vectors is cut into parts, and every two parts are compared
    in a piece of their own. So no task gets a large group as a whole, and no pair is left out.
    """
    spark = hashed.sparkSession
    stored = run_folder(spark, "buckets")
    sizes = hashed.select(F.explode("codes").alias("code")).groupBy("code").count().where(F.col("count") > PIECE)
    sizes.select("code", F.ceil(F.col("count") / PIECE).cast("int").alias("parts")).write.parquet(stored)
    entries = hashed.select("*", F.posexplode("codes").alias("place", "code")).join(spark.read.parquet(stored), "code", "left")
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.coalesce("parts", F.lit(1))).cast("int")
    others = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    pieces = entries.withColumn("part", part).select("*", F.explode(others).alias("other"))
    piece = F.xxhash64("code", F.least("part", "other"), F.greatest("part", "other"))
    tasks = max(1, ceil(hashed.select(F.sum(F.size("codes"))).first()[0] / ROWS_PER_TASK))
    pieces = pieces.select("node", "copies", "vector", "codes", "place", "part", (F.col("part") != F.col("other")).alias("mixed"), piece.alias("piece"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"node": [], "links": [], "group": []}, dtype="int64")]
        for (_, mixed), members in rows.groupby(["piece", "mixed"], sort=False):
            if mixed:
                first = members["part"] == members["part"].min()
                if not first.all():
                    found += _linked_in_piece(members[first], members[~first], similarity)
            elif len(members) > 1:
                found += _linked_in_piece(members, None, similarity)
        return pd.concat(found)

    return pieces.groupBy(F.pmod("piece", F.lit(tasks))).applyInPandas(compare, "node long, links long, group long")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.9, missed: float = 0.02) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id, embedding``).

    Two vectors are linked if their cosine, in double precision, is ``similarity`` or more.
    ``n_links`` counts a vector's links, ``component_id`` is the smallest ``vec_id`` that links
    lead to, itself included, and ``kept`` marks the vector that has it. A pair that is just
    ``similarity`` alike is overlooked with a probability of ``missed`` at most; none below it is linked.

    Vectors that are null or zero, or hold a null or non-finite component, are linked with
    nothing, and so are rows without an id. Only vectors of equal length are compared. Equal
    vectors are all linked, but compared with others only once. Different vectors that share an
    id count as one, with the links of both. An empty table gives no rows.
    """
    same = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    taking_part = F.col("vec_id").isNotNull() & _usable(F.col("embedding"))
    usable = vectors.where(taking_part).select("vec_id", "embedding", *same)
    distinct = usable.groupBy("h1", "h2").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("vector")).checkpoint()
    projections, tables = tables_for(distinct.count(), similarity, missed)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, alike in rows.groupby(rows["vector"].map(len)):
                yield alike.assign(codes=list(bucket_codes(_unit(alike["vector"]), projections, tables)))

    kind = distinct.schema["vector"].dataType.simpleString()
    coded = distinct.select("node", "copies", "vector").mapInPandas(hashed, f"node long, copies long, vector {kind}, codes array<long>").checkpoint()
    if coded.isEmpty():
        found = distinct.select("node", F.lit(0).alias("links"), F.col("node").alias("group")).limit(0)
    else:
        found = _links(coded, similarity).checkpoint()
    roots = connected_components(found.select("node", "group").distinct())
    linked = found.groupBy("node").agg(F.sum("links").alias("links")).join(roots, "node")
    nodes = distinct.select("h1", "h2", "node", "copies").join(linked, "node", "left")
    rows = vectors.select("vec_id", *(F.when(taking_part, h).alias(f"h{i}") for i, h in enumerate(same, 1)))
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    component = F.coalesce("root", "node", "vec_id")
    return rows.join(nodes, ["h1", "h2"], "left").select(
        "vec_id", n_links.cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")
    )
