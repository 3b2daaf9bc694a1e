"""Properties that hold for any catalog, checked on the stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee import Filters
from marquee.operators import comparison, rankings, saved_selections, selection, sketches, summaries
from marquee.operators.cleaning import prepare_catalog
from marquee.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "catalog_raw")


@pytest.fixture(scope="module")
def cat(raw):
    return prepare_catalog(raw)


def test_cleaning_keeps_every_row(raw, cat):
    assert cat.count() == raw.count()


def test_distributions_sum_to_the_selection(cat):
    sel = selection.default_selection(cat)
    n = summaries.title_count(sel).first().titles
    assert summaries.titles_per_year(sel).agg(F.sum("titles")).first()[0] == n
    assert summaries.rating_distribution(sel).agg(F.sum("titles")).first()[0] == n


def test_deltas_never_positive(cat):
    assert all(r.delta <= 0 for r in comparison.kpi_summary(cat).collect())


def test_adding_a_filter_never_adds_rows(cat):
    base = selection.select_titles(cat, Filters()).count()
    narrower = selection.select_titles(cat, Filters(type="Movie")).count()
    narrowest = selection.select_titles(cat, Filters(type="Movie", country="India")).count()
    assert base >= narrower >= narrowest > 0


def test_results_do_not_depend_on_partitioning(raw):
    results = []
    for n in (1, 7):
        sel = selection.default_selection(prepare_catalog(raw.repartition(n)))
        results.append((
            sorted(tuple(r) for r in rankings.top_genres(sel).collect()),
            sorted(tuple(r) for r in summaries.type_distribution(sel).collect()),
            tuple(rankings.leading_country(sel).first()),
        ))
    assert results[0] == results[1]


def test_approximate_counts_within_allowance(cat):
    known = F.col("country_primary").isNotNull() & (F.col("country_primary") != "Unknown")
    exact = cat.where(known).select("country_primary").distinct().count()
    approx = sketches.approx_country_count(cat).first().countries
    assert abs(approx - exact) <= max(1, 0.05 * exact)
    exact_by_year = {
        r.catalog_year: r.n
        for r in cat.where(F.col("catalog_year").isNotNull())
        .groupBy("catalog_year")
        .agg(F.count_distinct(F.when(known, F.col("country_primary"))).alias("n"))
        .collect()
    }
    for r in sketches.approx_countries_per_year(cat).collect():
        e = exact_by_year[r.catalog_year]
        assert abs(r.countries - e) <= max(1, 0.05 * e)


def test_saved_selections_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, folder, "catalog_raw")
    saved = read_table(spark, folder, "saved_filters")
    results = []
    for n in (1, 5):
        cat = prepare_catalog(raw.repartition(n))
        results.append((
            sorted(map(tuple, saved_selections.search_listing(saved, cat).collect()), key=str),
            sorted(map(tuple, saved_selections.leaders_by_filter(saved, cat).collect()), key=str),
        ))
    assert results[0] == results[1]
