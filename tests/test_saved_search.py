"""Saved searches and sorted listings, checked against a brute-force version in Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marquee.operators import saved_selections
from marquee.operators.cleaning import prepare_catalog
from marquee.operators.explorer import LISTING_COLUMNS
from marquee.sources.tables import read_table
from tests.compare import same_rows


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    cat = prepare_catalog(read_table(spark, small_dir, "catalog_raw"))
    saved = read_table(spark, small_dir, "saved_filters")
    return saved, cat


def brute_force_listing(saved, cat):
    """Search and number each saved selection's rows with Python's re and a stable sort."""
    rows = saved_selections.select_catalog(saved, cat).collect()
    settings = {r.filter_id: r for r in saved.collect()}
    out, invalid = [], set()
    by_filter = {}
    for r in rows:
        by_filter.setdefault(r.filter_id, []).append(r)
    for fid, s in settings.items():
        term = s.search_term
        if term is not None:
            try:
                pattern = re.compile(term, re.IGNORECASE)
            except re.error:
                invalid.add(fid)
                continue
        listing = []
        for r in by_filter.get(fid, []):
            row = (r.title, r.type, r.country_primary, r.catalog_year, r.release_year, r.rating,
                   r.duration, r.listed_in, r.description)
            if not term or any(t is not None and pattern.search(t) for t in (r.title, r.description)):
                listing.append(row)
        listing.sort(key=lambda row: tuple((v is None, v if v is not None else 0) for v in row))
        if s.sort_by is None:
            out += [(fid, None, *row) for row in listing]
            continue
        i = LISTING_COLUMNS.index(s.sort_by)
        present = [row for row in listing if row[i] is not None]
        present.sort(key=lambda row: row[i], reverse=s.sort_desc)
        ordered = present + [row for row in listing if row[i] is None]
        out += [(fid, pos, *row) for pos, row in enumerate(ordered, start=1)]
    return out, invalid


def test_search_listing_matches_brute_force(spark, inputs):
    saved, cat = inputs
    want, invalid = brute_force_listing(saved, cat)
    got = saved_selections.search_listing(saved, cat)
    assert got.columns == ["filter_id", "position", *LISTING_COLUMNS]
    assert same_rows(got.collect(), want)
    reported = {r.filter_id for r in saved_selections.invalid_search_selections(saved).collect()}
    assert reported == invalid and invalid


def test_match_counts_match_brute_force(spark, inputs):
    saved, cat = inputs
    want, invalid = brute_force_listing(saved, cat)
    counts = {}
    for r in want:
        counts[r[0]] = counts.get(r[0], 0) + 1
    expected = [(f.filter_id, counts.get(f.filter_id, 0)) for f in saved.collect() if f.filter_id not in invalid]
    got = saved_selections.search_match_counts_by_filter(saved, cat).collect()
    assert same_rows(got, expected)


def test_selections_match_the_same_titles_without_a_broadcast(spark, small_dir):
    saved, cat = read_table(spark, small_dir, "saved_filters"), prepare_catalog(read_table(spark, small_dir, "catalog_raw"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    count = lambda: sorted(map(tuple, saved_selections.select_catalog(saved, cat).groupBy("filter_id").agg(F.count("*"), F.bit_xor("show_id")).collect()))
    want = count()
    spark.conf.set(setting, "-1")
    try:
        assert count() == want and want
    finally:
        spark.conf.set(setting, before)
