"""Appending cleaned title records to a stored catalog table as they arrive.

Both jobs are Structured Streaming queries from a file source to the Parquet file sink. The
checkpoint records which source files each micro-batch read, and the sink's commit log records
which output files each batch committed, so a job stopped at any point and started again with
the same checkpoint resumes where it stopped: every input row lands in the table exactly once.
The table is partitioned by ``catalog_year``; read it with ``sources.read_cleaned_catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.cleaning import prepare_catalog
from marquee.sources.csv_files import missing_required_columns, read_catalog_csv


def parquet_stream(
    spark: SparkSession, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files in folder ``source`` (only names matching ``file_glob``)."""
    static = spark.read
    reader = spark.readStream
    if file_glob:
        static = static.option("pathGlobFilter", file_glob)
        reader = reader.option("pathGlobFilter", file_glob)
    reader = reader.schema(static.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _append(df: DataFrame, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    # Stored by catalog year, so year-range selections read only the years they keep.
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("catalog_year")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_catalog_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean raw title records from the Parquet files in folder ``source`` into ``table``.

    With ``available_now`` the query processes every file present and stops; otherwise it
    keeps running and picks up new files. Returns the started query.
    """
    cleaned = prepare_catalog(parquet_stream(spark, source, file_glob, max_files_per_trigger))
    return _append(cleaned, table, checkpoint, available_now)


def delivered_files(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    file_glob: str | None = None,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivered files as ``(file_name, body)``: Parquet rows of bodies, or raw CSV files."""
    if source_format == "csv":
        reader = spark.readStream if stream else spark.read
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if stream and max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.text(source, wholetext=True).select(
            F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")
        )
    if stream:
        return parquet_stream(spark, source, file_glob, max_files_per_trigger).select("file_name", "body")
    reader = spark.read.option("pathGlobFilter", file_glob) if file_glob else spark.read
    return reader.parquet(source).select("file_name", "body")


def ingest_catalog_files(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    source_format: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse and clean delivered CSV files in folder ``source`` into the cleaned catalog ``table``.

    ``source`` holds either Parquet files of ``(file_name, body)`` rows or raw CSV files
    (``source_format="csv"``). Before starting, the headers of the files present are checked;
    a required column that no file names raises ``ValueError`` naming it. No record is dropped
    or merged; restarting with the same checkpoint ingests each delivery exactly once. Deliveries
    in tables of bodies are known by ``file_name``, so such a table may be written anew with more
    of them. Raw CSV files are known by their whole path, so folders may repeat a name.
    """
    missing = missing_required_columns(delivered_files(spark, source, source_format, file_glob))
    if missing:
        raise ValueError(f"delivered files are missing required column {missing[0]!r}")
    files = delivered_files(spark, source, source_format, file_glob, True, max_files_per_trigger)
    if source_format != "csv":
        files = files.dropDuplicates(["file_name"])
    cleaned = prepare_catalog(read_catalog_csv(files))
    return _append(cleaned, table, checkpoint, available_now)
