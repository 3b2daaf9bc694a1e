"""Alerts of saved selections: in one run or many, each title once, and only new ones."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from marquee.plans import jobs

RAW = (
    "show_id long, type string, title string, country string, date_added string, year_added string, rating string, "
    "listed_in string, description string, ingested_at timestamp_ntz"
)
SAVED = (
    "filter_id long, type string, country string, rating string, year_from int, year_to int, search_term string, "
    "sort_by string, sort_desc boolean, created_at timestamp_ntz"
)


def at(day: int) -> datetime:
    return datetime(2021, 1, day)


def record(show_id, title, day, year="2019", rating="PG", kind="Movie"):
    return (show_id, kind, title, "Chile", None, year, rating, "Dramas", "A story.", at(day))


#: Records made up for the test, in the order in which they were received.
RECORDS = [
    record(1, "Known before", 1), record(1, "Known before", 12), record(2, "Too old", 11, year="2014"),
    record(3, "Corrected later", 11, rating="R"), record(3, "Corrected later", 13), record(3, "Corrected again", 14, rating="R"),
    record(4, "Same moment B", 12), record(4, "Same moment A", 12), record(4, "Same moment A", 12),
    record(5, "Far ahead", 15, year="2090"), record(6, None, 15), record(7, "No year", 15, year=None), record(8, "At once", 10),
]
SELECTIONS = [
    (1, "Movie", None, "PG", None, None, None, None, False, at(10)),
    (2, None, "Chile", None, 2014, 2019, "MOMENT|old", "title", False, at(10)),
    (3, None, None, None, None, None, "([", None, False, at(1)),
]
ALERTS = {
    (1, 3, at(13), "Corrected later"), (1, 4, at(12), "Same moment A"), (1, 5, at(15), "Far ahead"), (1, 6, at(15), None),
    (2, 2, at(11), "Too old"), (2, 4, at(12), "Same moment A"),
}


@pytest.mark.parametrize("runs", [[RECORDS], [RECORDS[6:], RECORDS[:3], RECORDS[3:6]]], ids=["one run", "three runs, late records last"])
def test_each_new_title_raises_one_alert(spark, scratch, caplog, runs):
    spark.createDataFrame(SELECTIONS, SAVED).write.parquet(os.path.join(scratch, "saved_filters.parquet"))
    for records in runs:
        spark.createDataFrame(records, RAW).write.mode("append").parquet(os.path.join(scratch, "catalog_raw.parquet"))
        got = jobs.selection_alerts(spark, scratch).collect()
    assert len(got) == len(ALERTS) and set(map(tuple, got)) == ALERTS
    assert "saved selection 3 has an invalid search pattern" in caplog.text
    assert set(map(tuple, jobs.selection_alerts(spark, scratch).collect())) == ALERTS  # nothing new
