"""Stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder`` (as ``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_cleaned_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned catalog stored by the ingest jobs, partitioned by ``catalog_year``.

    Filters on the year (the dashboard's range) then read only the partitions they keep.
    The partition column is put back in its place, just before ``country_primary``.
    """
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != "catalog_year"]
    at = cols.index("country_primary") if "country_primary" in cols else len(cols)
    year = F.col("catalog_year").cast("int").alias("catalog_year")  # untyped where no title has a year
    return df.select(*cols[:at], year, *cols[at:])
