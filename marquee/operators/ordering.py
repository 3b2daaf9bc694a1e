"""Numbering rows of a sorted result without gathering a group into one task.

A ranking window (``row_number`` over ``partitionBy(group)``) sends each group to one task, so
one large group (a selection holding a third of the catalog) would be sorted by one core. This
sorts globally instead: the range-partitioned sort spreads even a single group over all
partitions; each row's position is then its index within its partition plus the number of
rows of its group in earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Counts sent to every task at most, about 50 bytes each.
MOST_BROADCAST_RUNS = 100_000


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order``, computed with a global sort.

    The sorted rows are checkpointed with their partition and place. Both the counts of each
    partition and the rows they number are read from there, so they always agree, whatever
    the planner reuses and whichever executors are lost.
    """
    keys = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
        .checkpoint()
    )
    # One row per (partition, group): at most partitions + groups rows, because the sort puts
    # each group in a contiguous run and each partition boundary splits at most one run.
    runs = tagged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        F.col("_part").alias("_run_part"),
        *[F.col(g).alias(f"_run_{g}") for g in groups],
        "_first",
        "_before",
    )
    cond = [F.col("_part") == F.col("_run_part")]
    cond += [F.col(g).eqNullSafe(F.col(f"_run_{g}")) for g in groups]
    # Runs are few and short, so as a rule the rows stay where they are; very many are shuffled.
    runs = runs.checkpoint()
    numbered = tagged.join(F.broadcast(runs) if runs.count() <= MOST_BROADCAST_RUNS else runs, on=cond)
    position = (F.col("_before") + F.col("_idx") - F.col("_first") + 1).cast("int")
    return numbered.select(*df.columns, position.alias(name))
