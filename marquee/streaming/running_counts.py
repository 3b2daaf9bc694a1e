"""Running counts over a stream of title records.

The counts are a streaming aggregation: Spark keeps them in its state store, versioned with
the checkpoint, so a restart resumes from the last committed batch and no record is lost or
counted twice. Each batch merges the counts it changed into a stored table by their keys, so the
table stays as small as the number of keys, however long the stream runs. A batch re-run after a
failure merges the same values again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.cleaning import explode_genres, prepare_catalog
from marquee.sources.versioned import VersionedTables
from marquee.streaming.ingest import parquet_stream


def write_running_counts(
    counts: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming ``(keys..., titles)`` aggregate, merging each batch's changed rows into ``table``."""
    keys = [c for c in counts.columns if c != "titles"]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        tables = VersionedTables(batch.sparkSession, table)
        changed = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        tables.publish({"counts": tables.merged("counts", changed, keys, ["batch_id"])})

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Current counts: for each key, ``titles`` at its latest batch."""
    return VersionedTables(spark, table).read("counts", keys, ["batch_id"]).select(*keys, "titles")


def titles_per_year_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Titles per catalog year over every record of the stream (no year range applies)."""
    cat = prepare_catalog(parquet_stream(spark, source, file_glob, max_files_per_trigger))
    counts = (
        cat.where(F.col("catalog_year").isNotNull())
        .groupBy("catalog_year")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    return write_running_counts(counts, table, checkpoint, available_now)


def genre_counts_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Mentions per genre token over every record of the stream."""
    cat = prepare_catalog(parquet_stream(spark, source, file_glob, max_files_per_trigger))
    counts = explode_genres(cat.select("listed_in")).groupBy("genre").agg(F.count(F.lit(1)).alias("titles"))
    return write_running_counts(counts, table, checkpoint, available_now)
