"""The stored current catalog: files in any order, over several runs, some stopped, some unusable."""

from __future__ import annotations

import datetime
import os

import pytest

from marquee.operators.cleaning import prepare_catalog
from marquee.plans import jobs
from marquee.plans.paths import job_folder
from marquee.sources.csv_files import read_catalog_csv
from marquee.sources.versioned import VersionedTables
from marquee.streaming import merging
from tests.compare import same_rows

HEAD = "show_id,type,title,country,rating,listed_in,year_added\n"
SCHEMA = "file_name string, received_at timestamp_ntz, body string"


def at(day: int) -> datetime.datetime:
    return datetime.datetime(2021, 1, day)


#: Deliveries made up for the test, as sent; the second was held up until after the third.
FILES = [
    ("f1.csv", at(1), HEAD + "1,Movie,One,Chile,G,Dramas,2019\n2,Movie,Two,Chile,PG,Dramas,2019\n1,Movie,One again,Chile,G,Dramas,2019\n"),
    ("f2.csv", at(9), HEAD + "2,TV Show,Two,,bad,Dramas,2020\n,Movie,Nameless,Chile,G,Dramas,2019\n"),
    ("f3.csv", at(3), HEAD + "2,Movie,Too early,Peru,PG,Dramas,2018\n3,Movie,Three,Peru,PG,Dramas,\n"),
    ("f4.csv", at(3), HEAD + "3,Movie,Same moment,Peru,PG,Dramas,2018\n"),
    ("f5.csv", at(9), "show_id,title,country,listed_in\n1,Lost,Chile,Dramas\n"),
    ("f6.csv", at(9), HEAD),
]


def test_runs_in_any_order_end_alike(spark, scratch):
    for number, runs in enumerate(([FILES], [FILES[3:], FILES[1:3], FILES[:1]], [[f] for f in reversed(FILES)])):
        data_dir = os.path.join(scratch, str(number))
        for files in runs:
            spark.createDataFrame(files, SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(data_dir, "catalog_deliveries.parquet"))
            titles, totals = jobs.merge_deliveries(spark, data_dir), jobs.live_catalog_totals(spark, data_dir)
            assert same_rows(totals.collect(), titles.groupBy(*merging.TOTAL_KEYS).count().collect())
        got = {r.show_id: (r.title, r.country, r.rating, r.catalog_year, r.file_name, r.received_at) for r in titles.collect()}
        assert got == {
            1: ("One again", "Chile", "G", 2019, "f1.csv", at(1)),
            2: ("Two", None, "Unknown", 2020, "f2.csv", at(9)),
            3: ("Same moment", "Peru", "PG", 2018, "f4.csv", at(3)),
        }
        kept = job_folder(spark, "merge_deliveries", data_dir)
        aside = {(r.file_name, r.record, r.reason) for r in merging.rejected_deliveries(spark, kept).collect()}
        assert aside == {("f2.csv", 1, "no show_id"), ("f5.csv", None, "missing columns: type, rating")}


def test_a_stopped_run_leaves_the_old_version(spark, scratch, monkeypatch):
    tables = VersionedTables(spark, scratch)
    first, rest = (spark.createDataFrame(files, SCHEMA) for files in (FILES[:1], FILES[1:]))
    merging.merge_files(tables, first)
    before = merging.merged_titles(spark, scratch).collect()
    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTables, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merging.merge_files(tables, rest)
    assert same_rows(merging.merged_titles(spark, scratch).collect(), before)
    for _ in range(2):  # the second time, nothing changes
        merging.merge_files(tables, rest)
        assert sorted(tuple(r) for r in merging.catalog_totals(spark, scratch).collect()) == [
            (2018, "Movie", "Peru", "PG", 1), (2019, "Movie", "Chile", "G", 1), (2020, "TV Show", None, "Unknown", 1)
        ]
    assert same_rows(tables.read("titles", ["show_id"], merging.DELIVERED, version=1).select("show_id", "title").collect(), [(1, "One again"), (2, "Two")])


def test_stored_deliveries_match_one_pass(spark, small_dir):
    files = spark.read.parquet(os.path.join(small_dir, "catalog_deliveries.parquet"))
    headers = {r.file_name: r.body.lstrip("\ufeff").splitlines()[0].split(",") for r in files.collect()}
    usable = [name for name, header in headers.items() if {"type", "country", "rating", "listed_in"} <= set(header)]
    records = prepare_catalog(read_catalog_csv(files, keep_source=True, keep=["received_at"])).collect()
    last = {}
    for r in sorted(records, key=lambda r: (r.received_at, r.file_name, r.record)):
        if r.file_name in usable and r.show_id is not None:
            last[r.show_id] = r
    got = jobs.merge_deliveries(spark, small_dir)
    assert len(usable) < len(headers) and got.columns[-2:] == ["file_name", "received_at"]
    assert same_rows(got.collect(), [tuple(r[c] for c in got.columns) for r in last.values()])


def test_a_table_follows_its_keys_not_its_updates(spark, scratch):
    tables = VersionedTables(spark, scratch)
    for update in range(12):
        rows = spark.range(20).selectExpr("id % 10 AS key", f"{update} AS at", "id AS value").where(f"key < {10 - update % 3}")
        tables.publish({"t": tables.merged("t", rows, ["key"], ["at", "value"])})
    parts = tables.parts("t")
    assert tables.version() == 12 and len(parts) <= 4 and sum(n for _, n in parts) <= 20
    want = [(k, 11 if k < 8 else 10 if k < 9 else 9, k + 10) for k in range(10)]
    assert same_rows(tables.read("t", ["key"], ["at", "value"]).collect(), want)
    assert same_rows(tables.read("t", ["key"], ["at", "value"], version=1).select("at").distinct().collect(), [(0,)])
