"""Hand-worked results on the eleven-title golden catalog (default selection: 2015 to 2021)."""

from __future__ import annotations

import datetime

import pytest

from marquee import Filters
from marquee.operators import comparison, explorer, facets, rankings, selection, summaries
from tests.golden import golden_catalog


@pytest.fixture(scope="module")
def cat(spark):
    return golden_catalog(spark).cache()


@pytest.fixture(scope="module")
def sel(cat):
    return selection.default_selection(cat)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaned_rows(cat):
    got = {r.show_id: (r.catalog_year, r.rating, r.country_primary) for r in cat.collect()}
    assert got == {
        1: (2014, "PG-13", "United States"),
        2: (2019, "R", "United States"),
        3: (2019, "TV-MA", "Spain"),
        4: (2020, "Unknown", "India"),
        5: (2020, "TV-MA", "Unknown"),
        6: (2021, "Unknown", None),
        7: (2021, "Unknown", ""),
        8: (None, "TV-14", "Japan"),
        9: (2019, "TV-14", "India"),
        10: (2015, "TV-MA", "United States"),
        11: (2008, "G", "Brazil"),
    }


def test_cleaning_keeps_types_and_values(cat):
    by_id = {r.show_id: r for r in cat.collect()}
    assert by_id[10].title is None
    assert by_id[2].description == 'They said "run", twice.'
    assert by_id[9].description == "Two\nlines."
    assert by_id[1].date_added == datetime.datetime(2014, 3, 1)
    assert by_id[8].date_added is None
    assert dict(cat.dtypes)["date_added"] == "timestamp_ntz"
    assert dict(cat.dtypes)["catalog_year"] == "int"


def test_default_selection(sel):
    assert sorted(r.show_id for r in sel.collect()) == [2, 3, 4, 5, 6, 7, 9, 10]


def test_facets(cat):
    assert [r[0] for r in facets.distinct_types(cat).collect()] == ["Movie", "Special", "TV Show"]
    assert [r[0] for r in facets.distinct_countries(cat).collect()] == [
        "", "Brazil", "India", "Japan", "Spain", "United States"
    ]
    assert [r[0] for r in facets.distinct_ratings(cat).collect()] == [
        "G", "PG-13", "R", "TV-14", "TV-MA", "Unknown"
    ]
    assert [r[0] for r in facets.distinct_genres(cat).collect()] == [
        "", "Comedies", "Docuseries", "Dramas", "Stand-Up", "TV Dramas", "Teen TV", "Thrillers"
    ]
    assert rows(selection.year_bounds(cat)) == [(2008, 2021, 2015, 2021)]


def test_sidebar_facets_match_menus(cat):
    got = rows(facets.sidebar_facets(cat))
    want = (
        [("country", r[0]) for r in facets.distinct_countries(cat).collect()]
        + [("rating", r[0]) for r in facets.distinct_ratings(cat).collect()]
        + [("type", r[0]) for r in facets.distinct_types(cat).collect()]
    )
    assert got == want


def test_distributions(sel):
    assert rows(summaries.titles_per_year(sel)) == [(2015, 1), (2019, 3), (2020, 2), (2021, 2)]
    assert rows(summaries.rating_distribution(sel)) == [
        ("TV-MA", 3), ("Unknown", 3), ("R", 1), ("TV-14", 1)
    ]
    assert rows(summaries.type_shares(sel)) == [(62.5, 25.0)]
    assert rows(summaries.type_distribution(sel)) == [
        ("Movie", 5, 62.5, "5 (62.5%)"),
        ("TV Show", 2, 25.0, "2 (25.0%)"),
        ("Special", 1, 12.5, "1 (12.5%)"),
    ]


def test_rankings(sel):
    assert rows(rankings.top_countries(sel)) == [
        ("", 1), ("Spain", 1), ("India", 2), ("United States", 2)
    ]
    assert rows(rankings.top_genres(sel, n=3)) == [("Dramas", 2), ("Thrillers", 2), ("Comedies", 3)]
    assert rows(rankings.peak_year(sel)) == [(2019, 3)]
    assert rows(rankings.dominant_type(sel)) == [("Movie",)]
    assert rows(rankings.leading_country(sel)) == [("India", 2)]
    assert rows(rankings.leading_rating(sel)) == [("TV-MA",)]
    assert rows(rankings.leading_genre(sel)) == [("Comedies",)]


def test_kpis(cat):
    assert rows(comparison.kpi_summary(cat)) == [
        ("titles", 8, 11, -3),
        ("movies", 5, 7, -2),
        ("shows", 2, 3, -1),
        ("countries", 4, 6, -2),
    ]


def test_comparison(cat):
    assert rows(comparison.selection_coverage(cat)) == [(8, 11, 72.7)]
    assert rows(comparison.mean_year_shift(cat)) == [(2019.2, 2017.6, 1.6)]
    assert rows(comparison.international_share_shift(cat)) == [(50.0, 54.5, -4.5)]
    assert rows(comparison.movie_share_shift(cat)) == [(62.5, 63.6, -1.1)]
    assert rows(comparison.year_span(cat)) == [(6, 13)]
    assert rows(comparison.genre_leader_change(cat)) == [("Comedies", "Dramas", True)]
    assert rows(comparison.shift_directions(cat)) == [
        ("mean_year", "up", 1.6), ("international_share", "down", 4.5), ("movie_share", "down", 1.1)
    ]
    report = comparison.comparison_report(cat).collect()
    assert len(report) == 1
    r = report[0].asDict()
    assert (r["selected_titles"], r["overall_titles"], r["coverage_pct"]) == (8, 11, 72.7)
    assert (r["genre_selected"], r["genre_overall"], r["genre_changed"]) == ("Comedies", "Dramas", True)
    assert (r["mean_year_direction"], r["intl_direction"], r["movie_direction"]) == ("up", "down", "down")


def ids(df):
    return sorted(r.show_id for r in df.collect())


def test_filters(cat, sel):
    assert ids(selection.select_titles(cat, Filters(country="India"))) == [4, 9]
    assert ids(selection.international_titles(sel)) == [3, 4, 7, 9]
    assert ids(selection.known_country_titles(sel)) == [2, 3, 4, 6, 7, 9, 10]
    assert ids(selection.filter_rating(cat, "Unknown")) == [4, 6, 7]
    assert ids(selection.filter_year_range(cat, 2019, 2020)) == [2, 3, 4, 5, 9]


def test_search(sel):
    listing = explorer.explorer_view(sel)

    def titles(term):
        return sorted(r.title or "" for r in explorer.search_titles(listing, term).collect())

    assert titles("élite") == ["Delta", "Élite Club"]
    assert titles("ÉLITE") == ["Delta", "Élite Club"]
    assert titles("elite") == []
    assert titles("dr.") == ["Foxtrot", "Golf"]
    assert explorer.search_titles(listing, "").count() == 8
    assert explorer.search_titles(listing, None).count() == 8


def test_listing_columns(sel):
    assert explorer.explorer_view(sel).columns == [
        "title", "type", "country", "year_added", "release_year", "rating", "duration",
        "listed_in", "description",
    ]


def test_home_country_is_a_parameter(cat):
    labels = comparison.Labels(home="India")
    assert rows(comparison.international_share_shift(cat, labels=labels)) == [(50.0, 63.6, -13.6)]
    renamed = comparison.Labels(movie="TV Show", show="Movie")
    assert rows(comparison.movie_share_shift(cat, labels=renamed)) == [(25.0, 27.3, -2.3)]
