"""Chart series precomputed for every choice of one filter, from the default selection.

Instead of re-running a chart once per menu value, one grouped aggregate computes the series
of all values together; the dashboard then reads the slice of the value picked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.cleaning import explode_genres
from marquee.operators.rankings import TOP_GENRES
from marquee.operators.selection import HOME_COUNTRY, MOVIE, SHOW, is_known_country
from marquee.operators.summaries import with_shares

# Ratings for adults, and for families with children.
ADULT_RATINGS = ("TV-MA", "R")
FAMILY_RATINGS = ("TV-Y", "TV-Y7", "TV-G", "TV-PG")


def _count(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("titles"))


def titles_per_year_by_type(sel: DataFrame) -> DataFrame:
    """Titles per (type, catalog year) of the selection; NULL types and years give no row."""
    rows = sel.where(F.col("type").isNotNull() & F.col("catalog_year").isNotNull())
    return _count(rows, "type", "catalog_year")


def titles_per_year_by_country(sel: DataFrame) -> DataFrame:
    """Titles per (known primary country, catalog year) of the selection."""
    c = F.col("country_primary")
    rows = sel.where(is_known_country(c) & F.col("catalog_year").isNotNull())
    return _count(rows.select(c.alias("country"), "catalog_year"), "country", "catalog_year")


def rating_distribution_by_type(sel: DataFrame) -> DataFrame:
    """Titles per (type, cleaned rating) of the selection; NULL types give no row."""
    return _count(sel.where(F.col("type").isNotNull()), "type", "rating")


def top_genres_by_country(sel: DataFrame, n: int = TOP_GENRES) -> DataFrame:
    """The ``n`` most mentioned genres of each known primary country, ranked from 1.

    Mentions are counted per (country, genre) first, so each window partition holds one
    country's genres, never its titles.
    """
    c = F.col("country_primary")
    rows = sel.where(is_known_country(c)).select(c.alias("country"), "listed_in")
    counts = _count(explode_genres(rows), "country", "genre")
    w = Window.partitionBy("country").orderBy(F.desc("titles"), F.asc("genre"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


def catalog_mix_by_year(titles: DataFrame) -> DataFrame:
    """Per catalog year its titles and the percentages of films, series, foreign, adult and family ones.

    Percentages are of all titles of the year, also those of other or unknown type, country or
    rating. Titles without a year are left out.
    """
    country = F.col("country_primary")
    kinds = {
        "movies": F.col("type") == MOVIE,
        "shows": F.col("type") == SHOW,
        "international": is_known_country(country) & (country != HOME_COUNTRY),
        "adult": F.col("rating").isin(*ADULT_RATINGS),
        "family": F.col("rating").isin(*FAMILY_RATINGS),
    }
    counts = titles.where(F.col("catalog_year").isNotNull()).groupBy("catalog_year").agg(
        F.count(F.lit(1)).alias("titles"), *(F.count_if(test).alias(kind) for kind, test in kinds.items())
    )
    mixed = with_shares(counts, {f"pct_{kind}": (kind, "titles") for kind in kinds})
    return mixed.select("catalog_year", "titles", *(f"pct_{kind}" for kind in kinds))
