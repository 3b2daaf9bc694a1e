"""Alerts: each saved selection hears once of every title that newly matches it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.cleaning import prepare_catalog
from marquee.operators.saved_selections import resolve_selections, searched_titles
from marquee.sources.versioned import VersionedTables
from marquee.streaming.ingest import parquet_stream

_MATCH = ("filter_id", "show_id")


def _earliest_first() -> list[Column]:
    # Of records received at one time the lowest counts, as in the current catalog.
    return [F.col("matched_at").asc(), F.col("type").asc_nulls_last(), F.col("title").asc_nulls_last()]


def selection_matches(saved: DataFrame, raw: DataFrame) -> DataFrame:
    """``(filter_id, show_id, matched_at, type, title, created_at)`` of raw records that saved selections keep and find.

    As the catalog still grows, a selection without a last year has no upper end. Selections
    whose search term is not a valid pattern match nothing.
    """
    found = searched_titles(resolve_selections(saved, None), prepare_catalog(raw), ["show_id", "ingested_at", "type", "title"])
    matches = found.select(*_MATCH, F.col("ingested_at").alias("matched_at"), "type", "title")
    return matches.join(saved.select("filter_id", "created_at"), "filter_id")


def watch_selections(
    spark: SparkSession, source: str, saved: DataFrame, folder: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Match title records in ``source`` that no run has seen yet with ``saved``, and keep the first match of each title.

    ``folder`` holds, for every selection and title, the earliest matching record. Merging a
    batch again changes nothing, and neither does the order of files or of runs; so a stopped
    run neither loses nor repeats an alert. Records read before a selection was in ``saved`` are
    not matched with it later.
    """
    def merge(batch: DataFrame, _: int) -> None:
        tables = VersionedTables(batch.sparkSession, folder)
        tables.publish({"matches": tables.merged("matches", selection_matches(saved, batch), _MATCH, _earliest_first())})

    records = parquet_stream(spark, source, file_glob, max_files_per_trigger)
    if not VersionedTables(spark, folder).version():  # so that there is a table to read, even before the first record
        merge(spark.createDataFrame([], records.schema), 0)
    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def selection_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """``(filter_id, show_id, matched_at, title)`` of titles that first matched after the selection was saved."""
    matches = VersionedTables(spark, folder).read("matches", _MATCH, _earliest_first())
    return matches.where("matched_at > created_at").select(*_MATCH, "matched_at", "title")
