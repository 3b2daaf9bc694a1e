"""Reports on deliveries and on the mix of titles, with rows worked out by hand."""

from __future__ import annotations

from datetime import datetime

from marquee.operators.breakdowns import catalog_mix_by_year
from marquee.operators.cleaning import current_catalog
from marquee.operators.deliveries import delivery_quality, title_corrections, trend_as_reported
from marquee.operators.people import people_profiles


def test_delivery_quality(spark):
    # Made-up files: one with faults, one lacking two columns, one without records.
    files = [
        ("a.csv", "show_id,date_added,year_added,rating,country\n"
                  '1,"March 3, 2011",2011,PG,India\n2,soon,20x1,74 min," India, Spain"\n3,NA,,,\n3,NA,,,\n'),
        ("b.csv", "show_id,rating,country\n4,R,Chile\n"),
        ("c.csv", "show_id,rating\n"),
    ]
    got = delivery_quality(spark.createDataFrame(files, "file_name string, body string")).collect()
    assert {tuple(r) for r in got} == {
        ("a.csv", 4, 1, 1, 3, 1), ("b.csv", 1, None, None, 0, 0), ("c.csv", 0, None, None, 0, None),
    }


def test_catalog_mix_by_year(spark):
    schema = "catalog_year int, type string, country_primary string, rating string"
    rows = [
        (2020, "Movie", "India", "R"), (2020, "TV Show", "United States", "TV-Y"), (2020, None, None, "Unknown"),
        (2021, "movie", "", "PG"), (None, "Movie", "India", "R"),
    ]
    got = catalog_mix_by_year(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(r) for r in got} == {
        (2020, 3, 33.3, 33.3, 33.3, 33.3, 33.3), (2021, 1, 0.0, 0.0, 100.0, 0.0, 0.0),
    }
    assert catalog_mix_by_year(spark.createDataFrame([], schema)).count() == 0


def test_title_corrections(spark):
    schema = "show_id long, title string, release_year int, rating string, ingested_at timestamp_ntz"
    first, second, third = (datetime(2020, 1, day) for day in (1, 2, 3))
    rows = [
        (1, "A", 2001, None, first), (1, "A", 2001, None, first),  # an exact repeat
        (1, "a", 2002, "", second), (1, "b", 2009, "R", second),  # of two at one time the lower counts
        (1, "A", 2002, None, third),
        (2, "B", None, "PG", first), (2, "B", None, "PG", third),  # delivered again unchanged
        (3, "C", 2003, "PG", second),
    ]
    got = title_corrections(spark.createDataFrame(rows, schema))
    assert got.columns == ["show_id", "corrected_at", "field", "old_value", "new_value"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, second, "title", "A", "a"), (1, second, "release_year", "2001", "2002"), (1, second, "rating", None, ""),
        (1, third, "title", "a", "A"), (1, third, "rating", "", None),
    ], key=str)
    assert title_corrections(spark.createDataFrame([], schema)).count() == 0


CATALOG = (
    "show_id long, type string, director string, cast_members string, country string, date_added string, year_added string, "
    "rating string, listed_in string, ingested_at timestamp_ntz"
)


def record(show_id, year_added, received, director=None, cast=None, genres=None):
    return (show_id, "Movie", director, cast, None, None, year_added, "PG", genres, datetime(received, 6, 1))


def test_trend_as_reported(spark):
    rows = [
        record(1, "2010", 2010), record(1, "2010", 2010), record(2, "2010", 2010),
        record(2, "2011", 2013),  # moves to another year
        record(3, "2010", 2013), record(4, None, 2014),
        record(5, "2009", 2010), record(5, None, 2013),  # loses its year
    ]
    got = {tuple(r) for r in trend_as_reported(spark.createDataFrame(rows, CATALOG)).collect()}
    early = {(y, 2010, 2, 100.0) for y in (2010, 2011, 2012, 2013, 2014)} | {(y, 2009, 1, None) for y in (2010, 2011, 2012)}
    assert got == early | {(2013, 2011, 1, 100.0), (2014, 2011, 1, 100.0)}
    assert trend_as_reported(spark.createDataFrame([], CATALOG)).count() == 0


def test_people_profiles(spark):
    # Made-up names and genres.
    rows = [
        record(1, "2010", 2010, "Ana Bo", "Ana Bo, Cy Di ,Cy Di,,", "Dramas,Comedies"),
        record(2, "2012", 2012, None, "Cy Di,Ana Bo,Ed Fa", "Comedies, Comedies"),
        record(3, None, 2012, "Gi Ha", "", None),
        record(4, "2015", 2015, "Ed Fa,ed fa", None, ","),
    ]
    got = people_profiles(current_catalog(spark.createDataFrame(rows, CATALOG))).collect()
    assert {tuple(r) for r in got} == {
        ("Ana Bo", 1, 2, 2010, 2012, "Comedies", "Cy Di", 2), ("Cy Di", 0, 2, 2010, 2012, "Comedies", "Ana Bo", 2),
        ("Ed Fa", 1, 1, 2012, 2015, "", "Ana Bo", 1), ("ed fa", 1, 0, 2015, 2015, "", "Ed Fa", 1),
        ("Gi Ha", 1, 0, None, None, None, None, 0),
    }
    assert people_profiles(current_catalog(spark.createDataFrame([], CATALOG))).count() == 0


def test_people_move_once_per_title_not_once_per_pair(spark):
    # Made-up names: 20 people in one title make 190 pairs.
    rows = [record(1, "2010", 2010, None, ",".join(f"P{i:02}" for i in range(20)), "Dramas")]
    profiles = people_profiles(current_catalog(spark.createDataFrame(rows, CATALOG)))
    plan = profiles._jdf.queryExecution().optimizedPlan().toString()
    moved = plan.index("RepartitionByExpression [person")
    assert plan[:moved].count("Generate explode") == 2  # cells are made only after the move
    assert {(r.main_partner, r.shared_titles) for r in profiles.collect()} == {("P00", 1), ("P01", 1)}
