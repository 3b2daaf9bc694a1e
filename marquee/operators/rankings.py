"""Top lists and leaders of a selection.

Ties never depend on row order: counts break ties by ascending key (code point order), and the
peak year takes the earliest year. Top lists use ``orderBy(...).limit(n)``, which Spark plans
as a distributed top-k (``TakeOrderedAndProject``) over the already aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.cleaning import UNKNOWN, explode_genres
from marquee.operators.selection import is_known_country

TOP_COUNTRIES = 10
TOP_GENRES = 15


def country_counts(sel: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Titles per known primary country ('' counts; NULL and ``Unknown`` do not)."""
    c = F.col("country_primary")
    return (
        sel.where(is_known_country(c, unknown))
        .groupBy(c.alias("country"))
        .agg(F.count(F.lit(1)).alias("titles"))
    )


def genre_counts(sel: DataFrame) -> DataFrame:
    """Mentions per genre token: every token counts, repeats within a title included."""
    return (
        explode_genres(sel.select("listed_in"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("titles"))
    )


def top_n(counts: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` keys with most titles (ties to the smaller key), in ascending order of titles."""
    return (
        counts.orderBy(F.desc("titles"), F.asc(key))
        .limit(n)
        .orderBy(F.asc("titles"), F.asc(key))
    )


def top_countries(sel: DataFrame, n: int = TOP_COUNTRIES) -> DataFrame:
    """The ``n`` primary countries with most titles, re-sorted by ascending count."""
    return top_n(country_counts(sel), "country", n)


def top_genres(sel: DataFrame, n: int = TOP_GENRES) -> DataFrame:
    """The ``n`` most mentioned genres, re-sorted by ascending count."""
    return top_n(genre_counts(sel), "genre", n)


def leader(key: Column, titles: Column) -> Column:
    """Aggregate: the key with most titles, ties to the smallest key."""
    return F.min_by(key, F.struct((-titles).alias("t"), key.alias("k")))


def peak_year(sel: DataFrame) -> DataFrame:
    """One row: the year with most additions (earliest on a tie) and its count; (NULL, 0) if none."""
    per_year = (
        sel.where(F.col("catalog_year").isNotNull())
        .groupBy("catalog_year")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    return per_year.agg(
        leader(F.col("catalog_year"), F.col("titles")).cast("int").alias("peak_year"),
        F.coalesce(F.max("titles"), F.lit(0)).cast("long").alias("titles"),
    )


def dominant_type(sel: DataFrame) -> DataFrame:
    """One row: the most frequent non-NULL type, ties to the first by code point."""
    return sel.agg(F.mode("type", deterministic=True).alias("type"))


def leading_rating(sel: DataFrame) -> DataFrame:
    """One row: the most frequent cleaned rating, ties to the first by code point."""
    return sel.agg(F.mode("rating", deterministic=True).alias("rating"))


def leading_country(sel: DataFrame) -> DataFrame:
    """One row: the known primary country with most titles and its count; (NULL, 0) if none."""
    return country_counts(sel).agg(
        leader(F.col("country"), F.col("titles")).alias("country"),
        F.coalesce(F.max("titles"), F.lit(0)).cast("long").alias("titles"),
    )


def leading_genre(sel: DataFrame) -> DataFrame:
    """One row: the genre token mentioned most often; NULL when there are no tokens."""
    return genre_counts(sel).agg(leader(F.col("genre"), F.col("titles")).alias("genre"))
