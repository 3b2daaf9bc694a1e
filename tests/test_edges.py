"""Edge cases: missing optional columns, empty selections, ties, white space, rounding, dates."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from marquee import Filters
from marquee.functions.numeric import round1, round1n
from marquee.functions.text import strip
from marquee.operators import cleaning, comparison, explorer, rankings, selection, summaries
from tests.golden import golden_catalog, golden_raw


def years(df):
    return {r.show_id: r.catalog_year for r in df.collect()}


def test_date_only(spark):
    y = years(golden_catalog(spark, drop=("year_added",)))
    assert y[4] == 2018 and y[8] is None and y[9] is None


def test_year_only(spark):
    y = years(golden_catalog(spark, drop=("date_added",)))
    assert y[3] is None and y[5] is None and y[8] is None
    assert y[2] == 2019


def test_no_year_source(spark):
    cat = golden_catalog(spark, drop=("date_added", "year_added"))
    assert [tuple(r) for r in selection.year_bounds(cat).collect()] == [(None, None, None, None)]
    assert selection.default_selection(cat).count() == 0


def test_narrow_listing(spark):
    cat = golden_catalog(spark, drop=("duration", "release_year"))
    listing = explorer.explorer_view(selection.default_selection(cat))
    assert listing.columns == [
        "title", "type", "country", "year_added", "rating", "listed_in", "description"
    ]


def test_old_catalog(spark):
    cat = golden_catalog(spark, rows=(1, 11))
    assert [tuple(r) for r in selection.year_bounds(cat).collect()] == [(2008, 2014, 2008, 2014)]
    assert selection.default_selection(cat).count() == 2


def test_empty_selection(spark):
    cat = golden_catalog(spark)
    f = Filters(country="Japan")
    kpis = {r.metric: r.selected for r in comparison.kpi_summary(cat, f).collect()}
    assert kpis == {"titles": 0, "movies": 0, "shows": 0, "countries": 0}
    assert comparison.comparison_report(cat, f).count() == 0
    sel = selection.select_titles(cat, f)
    assert [tuple(r) for r in rankings.peak_year(sel).collect()] == [(None, 0)]
    assert [tuple(r) for r in summaries.type_shares(sel).collect()] == [(0.0, 0.0)]
    assert [tuple(r) for r in rankings.leading_rating(sel).collect()] == [(None,)]
    assert [tuple(r) for r in comparison.movie_share_shift(cat, f).collect()][0][0] == 0.0


def test_no_known_country(spark):
    sel = selection.default_selection(golden_catalog(spark, rows=(5, 6)))
    assert rankings.top_countries(sel).count() == 0
    assert [tuple(r) for r in rankings.leading_country(sel).collect()] == [(None, 0)]


def test_no_genres(spark):
    sel = selection.default_selection(golden_catalog(spark, rows=(6,)))
    assert rankings.top_genres(sel).count() == 0
    assert [tuple(r) for r in rankings.leading_genre(sel).collect()] == [(None,)]


def test_genre_change_is_null_without_selected_genres(spark):
    cat = golden_catalog(spark)
    got = comparison.genre_leader_change(cat, Filters(country="Japan")).collect()
    assert [tuple(r) for r in got] == [(None, "Dramas", None)]


def test_tied_years(spark):
    sel = selection.select_titles(golden_catalog(spark), Filters(year_from=2020, year_to=2021))
    assert [tuple(r) for r in rankings.peak_year(sel).collect()] == [(2020, 2)]


def test_inverted_range_keeps_nothing(spark):
    sel = selection.select_titles(golden_catalog(spark), Filters(year_from=2021, year_to=2015))
    assert sel.count() == 0


def test_whitespace(spark):
    # Made up for the test: a token padded with a tab and a no-break space, and other spaces.
    df = spark.createDataFrame(
        [("\tSpain , France",), ("　Japan ",), (" \x1cIndia\x85 ,",)], "country string"
    )
    got = [r[0] for r in cleaning.primary_country(df).select("country_primary").collect()]
    assert got == ["Spain", "Japan", "India"]
    assert df.select(strip(F.lit(" x ")).alias("s")).first().s == "x"


def test_rounding(spark):
    df = spark.createDataFrame([(1, 16), (3, 2000), (49, 2000), (0, 5)], "k long, n long")
    x = df.withColumn("x", F.col("k") / F.col("n") * 100.0)
    got = [r[0] for r in x.select(round1("x")).collect()]
    assert got == [6.2, 0.1, 2.5, 0.0]
    halves = spark.createDataFrame([(6.25,), (0.15,), (0.25,), (-0.04,)], "x double")
    assert [r[0] for r in halves.select(round1n("x")).collect()] == [6.2, 0.2, 0.2, 0.0]
    assert [r[0] for r in halves.select(round1("x")).collect()] == [6.2, 0.1, 0.2, 0.0]


def test_round1_matches_python(spark):
    pairs = [(k, n) for n in range(1, 200) for k in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "k long, n long").withColumn("x", F.col("k") / F.col("n") * 100.0)
    got = [(r.k, r.n, r.r) for r in df.select("k", "n", round1("x").alias("r")).collect()]
    assert all(r == round(k / n * 100, 1) for k, n, r in got)


def test_dates(spark):
    # Made up for the test: every accepted layout, then text that must not parse.
    texts = [
        " August 4, 2017", "Aug 4, 2017", "2017-8-4", "2017-08-04 10:11:12", "2017-08-04T10:11:12",
        "8/4/2017", "February 30, 2019", "2019-13-45", "1/5/19", "TBD", "not a date", None, "",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "date_added string")
    got = [r[0] for r in cleaning.parse_date_added(df).collect()]
    day = datetime.datetime(2017, 8, 4)
    clock = datetime.datetime(2017, 8, 4, 10, 11, 12)
    assert got == [day, day, day, clock, clock, day] + [None] * 7


def test_dates_do_not_depend_on_time_zone(spark):
    df = spark.createDataFrame([("2019-03-10 02:30:00",)], "date_added string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = cleaning.parse_date_added(df).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == datetime.datetime(2019, 3, 10, 2, 30)


def test_years(spark):
    texts = ["2019", "2019.0", "2019.5", " 2019 ", "abc", "20l9", "", "NaN", "2019d", None]
    df = spark.createDataFrame([(t,) for t in texts], "year_added string")
    got = [r.catalog_year for r in cleaning.coerce_year(df).collect()]
    assert got == [2019, 2019, 2019, 2019, None, None, None, None, None, None]


def test_ratings(spark):
    texts = ["TV-MA", " TV-MA", "pg", "74 min", None, "TV-Y7-FV", "XX"]
    df = spark.createDataFrame([(t,) for t in texts], "rating string")
    got = [r[0] for r in cleaning.clean_rating(df).collect()]
    assert got == ["TV-MA", "Unknown", "Unknown", "Unknown", "Unknown", "TV-Y7-FV", "Unknown"]


def test_genre_tokens(spark):
    df = spark.createDataFrame([(1, "Comedies, Comedies"), (2, "Dramas,"), (3, None), (4, "\tA ,B")], "id int, listed_in string")
    got = [(r.id, r.genre) for r in cleaning.explode_genres(df).collect()]
    assert got == [(1, "Comedies"), (1, "Comedies"), (2, "Dramas"), (2, ""), (4, "A"), (4, "B")]


@pytest.mark.parametrize("column", ["type", "country", "rating", "listed_in"])
def test_missing_required_column(spark, column):
    with pytest.raises(ValueError, match=column):
        cleaning.prepare_catalog(golden_raw(spark, drop=(column,)))


def test_search_needs_a_text_column(spark):
    listing = explorer.explorer_view(golden_catalog(spark)).drop("title", "description")
    with pytest.raises(ValueError):
        explorer.search_titles(listing, "x")


def test_empty_term_keeps_rows_without_text(spark):
    # Made up for the test: a listing row with neither title nor description.
    listing = spark.createDataFrame([(None, None), ("A", None)], "title string, description string")
    assert explorer.search_titles(listing, "").count() == 2
    assert explorer.search_titles(listing, "a").count() == 1


def test_typed_columns_are_cast_not_parsed(spark):
    # Made up for the test: a catalog whose loader already typed the year and the date.
    df = spark.createDataFrame(
        [(1, 2019.0, datetime.date(2018, 5, 6)), (2, None, datetime.date(2017, 1, 2)), (3, None, None)],
        "show_id int, year_added double, date_added date",
    )
    df = df.withColumns({"type": F.lit("Movie"), "country": F.lit("India"), "rating": F.lit("R"),
                         "listed_in": F.lit("Dramas")})
    got = {r.show_id: (r.catalog_year, r.date_added) for r in cleaning.prepare_catalog(df).collect()}
    assert got == {
        1: (2019, datetime.datetime(2018, 5, 6)),
        2: (2017, datetime.datetime(2017, 1, 2)),
        3: (None, None),
    }
    assert dict(cleaning.prepare_catalog(df).dtypes)["date_added"] == "timestamp_ntz"


def test_backfill_parses_text_dates(spark):
    df = spark.createDataFrame([("abc", "March 3, 2016"), ("2020", "March 3, 2016")], "year_added string, date_added string")
    got = [r.catalog_year for r in cleaning.backfill_year(cleaning.coerce_year(df)).collect()]
    assert got == [2016, 2020]


def test_current_catalog_keeps_the_latest_delivery(spark):
    rows = [
        (1, "b", None, "2020-01-01 00:00:00"), (1, "a", "PG", "2021-01-01 00:00:00"), (1, "a", None, "2021-01-01 00:00:00"),
        (2, None, "R", "2020-01-01 00:00:00"), (2, "x", "G", "2020-01-01 00:00:00"), (2, "x", "G", "2020-01-01 00:00:00"),
    ]
    raw = spark.createDataFrame(rows, "show_id long, title string, rating string, at string").select(
        "show_id", "title", "rating", F.lit("US").alias("country"), F.lit("2019").alias("year_added"),
        F.lit(None).cast("string").alias("date_added"), F.to_timestamp("at").alias("ingested_at"),
        F.lit("Movie").alias("type"), F.lit("Dramas").alias("listed_in"),
    )
    got = {r.show_id: (r.title, r.rating) for r in cleaning.current_catalog(raw).collect()}
    assert got == {1: ("a", "PG"), 2: ("x", "G")}
