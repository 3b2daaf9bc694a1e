"""Ingest and stream jobs run again over a table that has grown."""

from __future__ import annotations

import os

from marquee.operators.cleaning import explode_genres, prepare_catalog
from marquee.plans import jobs
from marquee.sources.csv_files import read_catalog_csv
from marquee.sources.tables import read_table
from tests.compare import same_rows
from tests.test_csv_source import FILES


def test_deliveries_arrive_once(spark, scratch):
    path = os.path.join(scratch, "catalog_files.parquet")
    more = ("c.csv", "show_id,type,country,rating,listed_in\n5,Movie,Chile,G,Dramas\n5,Movie,Chile,G,Dramas\n")
    for files in (FILES[:1], FILES, [*FILES, more], [*FILES, more]):
        table = spark.createDataFrame(files, "file_name string, body string")
        table.write.mode("overwrite").parquet(path)
        got = jobs.catalog_csv_ingest(spark, scratch)
        want = prepare_catalog(read_catalog_csv(table))
        assert got.dtypes == want.dtypes
        assert same_rows(got.collect(), want.collect())


def test_streams_go_on_where_they_stopped(spark, small_dir, scratch):
    path = os.path.join(scratch, "catalog_raw.parquet")
    early, late = read_table(spark, small_dir, "catalog_raw").randomSplit([0.5, 0.5], seed=3)
    for part in (early, late):
        part.write.mode("append").parquet(path)
        catalog = prepare_catalog(read_table(spark, scratch, "catalog_raw"))
        assert same_rows(jobs.catalog_stream_ingest(spark, scratch).collect(), catalog.collect())
        years = catalog.where("catalog_year IS NOT NULL").groupBy("catalog_year").count()
        assert same_rows(jobs.titles_per_year_stream(spark, scratch).collect(), years.collect())
        genres = explode_genres(catalog).groupBy("genre").count()
        assert same_rows(jobs.genre_counts_stream(spark, scratch).collect(), genres.collect())
