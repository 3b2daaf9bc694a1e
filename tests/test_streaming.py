"""Streams: every input row lands exactly once across stops, restarts and new files."""

from __future__ import annotations

import os
import re
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marquee.operators import selection
from marquee.operators.cleaning import explode_genres, prepare_catalog
from marquee.sources.tables import read_cleaned_catalog
from marquee.streaming import ingest, running_counts
from tests.compare import same_rows
from tests.test_csv_source import FILES


def land_parts(small_dir: str, landing: str, parts: range, of: int = 4) -> None:
    """Write slices of catalog_raw, in ingested_at order, as separate files of a landing folder."""
    table = pq.read_table(os.path.join(small_dir, "catalog_raw.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending"), ("show_id", "ascending")]))
    size = -(-table.num_rows // of)
    for i in parts:
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"part-{i}.parquet"))


def expected_catalog(spark, small_dir):
    return prepare_catalog(spark.read.parquet(os.path.join(small_dir, "catalog_raw.parquet")))


def test_ingest_resumes_with_new_files(spark, small_dir, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    land_parts(small_dir, landing, range(0, 2))
    ingest.ingest_catalog_stream(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    first = read_cleaned_catalog(spark, table).count()
    land_parts(small_dir, landing, range(2, 4))
    ingest.ingest_catalog_stream(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    ingest.ingest_catalog_stream(spark, landing, table, ckpt).awaitTermination()
    want = expected_catalog(spark, small_dir)
    got = read_cleaned_catalog(spark, table)
    assert 0 < first < want.count()
    assert got.columns == want.columns
    assert same_rows(got.collect(), want.collect())


def test_ingest_survives_a_stop(spark, small_dir, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    land_parts(small_dir, landing, range(0, 4))
    query = ingest.ingest_catalog_stream(
        spark, landing, table, ckpt, max_files_per_trigger=1, available_now=False
    )
    deadline = time.time() + 120
    while time.time() < deadline and not any(p["numInputRows"] for p in query.recentProgress):
        time.sleep(0.2)
    query.stop()
    ingest.ingest_catalog_stream(spark, landing, table, ckpt).awaitTermination()
    want = expected_catalog(spark, small_dir)
    assert same_rows(read_cleaned_catalog(spark, table).collect(), want.collect())


def test_running_counts_across_restarts(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    runs = {
        "years": (running_counts.titles_per_year_stream, ["catalog_year"]),
        "genres": (running_counts.genre_counts_stream, ["genre"]),
    }
    land_parts(small_dir, landing, range(0, 2))
    for name, (job, _) in runs.items():
        job(spark, landing, os.path.join(scratch, name), os.path.join(scratch, name + "-ckpt"),
            max_files_per_trigger=1).awaitTermination()
    land_parts(small_dir, landing, range(2, 4))
    for name, (job, _) in runs.items():
        job(spark, landing, os.path.join(scratch, name), os.path.join(scratch, name + "-ckpt"),
            max_files_per_trigger=1).awaitTermination()
    cat = expected_catalog(spark, small_dir)
    want_years = cat.where("catalog_year IS NOT NULL").groupBy("catalog_year").count().collect()
    want_genres = explode_genres(cat).groupBy("genre").count().collect()
    got_years = running_counts.latest_counts(spark, os.path.join(scratch, "years"), ["catalog_year"])
    got_genres = running_counts.latest_counts(spark, os.path.join(scratch, "genres"), ["genre"])
    assert same_rows(got_years.collect(), want_years)
    assert same_rows(got_genres.collect(), want_genres)


def test_csv_file_ingest_once_per_file(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    for name, body in FILES:
        with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)
    ingest.ingest_catalog_files(spark, landing, table, ckpt, source_format="csv").awaitTermination()
    with open(os.path.join(landing, "c.csv"), "w", encoding="utf-8") as f:
        f.write("show_id,type,country,rating,listed_in,year_added\n5,Movie,Chile,G,Dramas,2020\n")
    ingest.ingest_catalog_files(spark, landing, table, ckpt, source_format="csv").awaitTermination()
    ingest.ingest_catalog_files(spark, landing, table, ckpt, source_format="csv").awaitTermination()
    got = read_cleaned_catalog(spark, table)
    assert sorted(r.show_id for r in got.collect()) == [1, 2, 3, 4, 5]
    assert {r.show_id: r.catalog_year for r in got.collect()}[5] == 2020
    assert "country_primary" in got.columns and "ingested_at" not in got.columns


def test_csv_files_of_one_name_are_all_ingested(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    for day in (1, 2):
        os.makedirs(os.path.join(landing, f"day={day}"))
        with open(os.path.join(landing, f"day={day}", "catalog.csv"), "w", encoding="utf-8") as f:
            f.write(f"show_id,type,country,rating,listed_in,year_added\n{day},Movie,Chile,G,Dramas,2020\n")
    ingest.ingest_catalog_files(spark, landing, table, ckpt, source_format="csv").awaitTermination()
    assert sorted(r.show_id for r in read_cleaned_catalog(spark, table).collect()) == [1, 2]


def test_file_ingest_names_a_missing_column(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "x.csv"), "w", encoding="utf-8") as f:
        f.write("show_id,type,country,rating\n1,Movie,India,PG\n")
    with pytest.raises(ValueError, match="listed_in"):
        ingest.ingest_catalog_files(
            spark, landing, os.path.join(scratch, "t"), os.path.join(scratch, "c"), source_format="csv"
        )


def test_stored_catalog_prunes_years(spark, small_dir, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    land_parts(small_dir, landing, range(0, 4))
    ingest.ingest_catalog_stream(spark, landing, table, ckpt).awaitTermination()
    stored = read_cleaned_catalog(spark, table)
    sel = selection.default_selection(stored)
    text = sel._jdf.queryExecution().executedPlan().toString()
    # The default range, a scalar subquery, prunes the stored year partitions at run time.
    assert re.search(r"PartitionFilters: \[isnotnull\(catalog_year#\d+\), \(catalog_year#\d+ >= Subquery", text)
    want = selection.default_selection(expected_catalog(spark, small_dir))
    assert stored.columns == want.columns
    assert same_rows(sel.collect(), want.collect())
