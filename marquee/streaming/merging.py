"""Keeping the current catalog and its totals up to date from delivered files.

Files are read as a stream, whose checkpoint records which of them are done. Each batch of files
is merged into the stored tables and published as one new version, so a run may stop anywhere: a
batch that was not published is merged again, and one that was changes nothing when it is.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.cleaning import prepare_catalog
from marquee.sources.csv_files import missing_columns, read_catalog_csv
from marquee.sources.versioned import VersionedTables, latest_rows
from marquee.streaming.ingest import parquet_stream

#: A title's records in the order in which they apply.
DELIVERED = ("received_at", "file_name", "record")
#: What titles are counted by.
TOTAL_KEYS = ("catalog_year", "type", "country_primary", "rating")

_TITLE, _REJECT = ("show_id",), ("file_name", "record")


def rejected_files(files: DataFrame) -> DataFrame:
    """``(file_name, received_at, record, reason)`` of the files that lack a required column; ``record`` is NULL."""
    reason = F.concat(F.lit("missing columns: "), F.array_join("missing", ", "))
    lacking = files.select("file_name", "received_at", missing_columns(F.col("body")).alias("missing")).where("size(missing) > 0")
    return lacking.select("file_name", "received_at", F.lit(None).cast("int").alias("record"), reason.alias("reason"))


def delivered_titles(files: DataFrame) -> DataFrame:
    """Cleaned records of all files that have the required columns, with their file, place in it and time of receipt."""
    usable = files.where(F.size(missing_columns(F.col("body"))) == 0)
    return prepare_catalog(read_catalog_csv(usable, keep_source=True, keep=("received_at",)))


def _moved(before: DataFrame | None, new: DataFrame) -> DataFrame:
    """How many titles each combination of ``TOTAL_KEYS`` gains or loses when ``new`` records come in."""
    slim = new.select(*_TITLE, *DELIVERED, *TOTAL_KEYS)
    if before is None:
        return latest_rows(slim, _TITLE, DELIVERED).select(*TOTAL_KEYS, F.lit(1).alias("titles"))
    old = before.select(*slim.columns).join(slim.select(*_TITLE).distinct(), list(_TITLE), "left_semi")
    now = latest_rows(old.union(slim), _TITLE, DELIVERED)
    return old.select(*TOTAL_KEYS, F.lit(-1).alias("titles")).union(now.select(*TOTAL_KEYS, F.lit(1).alias("titles")))


def merge_files(tables: VersionedTables, files: DataFrame) -> None:
    """Merge ``files`` (``file_name, received_at, body``) into ``titles``, ``totals`` and ``rejected`` as one version."""
    records = delivered_titles(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new = records.where("show_id IS NOT NULL")
        nameless = records.where("show_id IS NULL").select("file_name", "received_at", "record", F.lit("no show_id").alias("reason"))
        moved, parts = _moved(tables.read("titles", _TITLE, DELIVERED), new), tables.parts("totals")
        moved = tables.read_parts(parts).union(moved) if parts else moved
        totals = moved.groupBy(*TOTAL_KEYS).agg(F.sum("titles").alias("titles")).where("titles <> 0")
        tables.publish({
            "totals": [tables.write_part(totals)],
            "titles": tables.merged("titles", new, _TITLE, DELIVERED),
            "rejected": tables.merged("rejected", rejected_files(files).union(nameless), _REJECT, ("received_at",)),
        })
    finally:
        records.unpersist()


def merge_deliveries(
    spark: SparkSession, source: str, folder: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Merge the files that tables in ``source`` hold, and no run has merged yet, into the catalog in ``folder``.

    ``source`` has Parquet files of ``(file_name, received_at, body)`` rows. A file that lacks a
    required column is set aside whole, and so is a record without ``show_id``. Every other
    record replaces the stored one of its title unless that was delivered later. Files may come
    in any order and in any number of runs: the stored tables end up the same.
    """
    files = parquet_stream(spark, source, file_glob, max_files_per_trigger).select("file_name", "received_at", "body")
    tables = VersionedTables(spark, folder)
    if not tables.version():  # so that there are tables to read, even before the first file
        merge_files(tables, spark.createDataFrame([], files.schema))
    merge = lambda batch, _: merge_files(VersionedTables(batch.sparkSession, folder), batch)
    writer = files.writeStream.foreachBatch(merge).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def merged_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalog in ``folder``: one cleaned row per title, with the file it came in."""
    titles = VersionedTables(spark, folder).read("titles", _TITLE, DELIVERED)
    return titles.select(*(c for c in titles.columns if c not in DELIVERED), "file_name", "received_at")


def catalog_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Titles of the current catalog per combination of ``TOTAL_KEYS`` that has any."""
    tables = VersionedTables(spark, folder)
    return tables.read_parts(tables.parts("totals"))


def rejected_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """What was set aside, ``(file_name, received_at, record, reason)``; ``record`` is NULL for a whole file."""
    return VersionedTables(spark, folder).read("rejected", _REJECT, ("received_at",))
