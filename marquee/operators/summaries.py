"""Counts and distributions of a selection: headline counts, trend, ratings, type shares.

All are single aggregates over the selection. Grouped results drop NULL keys, as the charts do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import round1, round1n, staged
from marquee.operators.cleaning import UNKNOWN
from marquee.operators.selection import MOVIE, SHOW, is_known_country


def title_count(df: DataFrame) -> DataFrame:
    """One row: ``titles``, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("titles"))


def type_counts(df: DataFrame, movie: str = MOVIE, show: str = SHOW) -> DataFrame:
    """One row: rows whose type is exactly ``movie`` and exactly ``show``."""
    return df.agg(
        F.count_if(F.col("type") == movie).alias("movies"),
        F.count_if(F.col("type") == show).alias("shows"),
    )


def country_count(df: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """One row: distinct known primary countries ('' counts, NULL and ``Unknown`` do not)."""
    c = F.col("country_primary")
    return df.agg(F.count_distinct(F.when(is_known_country(c, unknown), c)).alias("countries"))


def titles_per_year(sel: DataFrame) -> DataFrame:
    """Titles added per catalog year, ascending; years without titles are absent."""
    return (
        sel.where(F.col("catalog_year").isNotNull())
        .groupBy("catalog_year")
        .agg(F.count(F.lit(1)).alias("titles"))
        .orderBy("catalog_year")
    )


def rating_distribution(sel: DataFrame) -> DataFrame:
    """Titles per cleaned rating, largest first, ties by rating."""
    return (
        sel.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("titles"))
        .orderBy(F.desc("titles"), "rating")
    )


def type_shares(sel: DataFrame, movie: str = MOVIE, show: str = SHOW) -> DataFrame:
    """Percentages of movies and of series among all selected rows; 0.0 when empty."""
    counts = sel.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("type") == movie).alias("movies"),
        F.count_if(F.col("type") == show).alias("shows"),
    )
    shares = with_shares(counts, {"pct_movies": ("movies", "n"), "pct_shows": ("shows", "n")})
    return shares.select("pct_movies", "pct_shows")


def percent(part: Column, total: Column) -> Column:
    """``part / total * 100`` as a double; NULL when ``total`` is 0."""
    return F.try_divide(part.cast("double"), total) * 100.0


def with_shares(
    df: DataFrame, shares: dict[str, tuple[str, str]], default: float | None = 0.0
) -> DataFrame:
    """Add ``name = round1(part / total * 100)`` for each ``name: (part, total)``.

    ``default`` replaces the share of an empty total (``None`` keeps it NULL).
    """
    raw = staged(df, {f"_x_{n}": percent(F.col(p), F.col(t)) for n, (p, t) in shares.items()})
    out = {}
    for n in shares:
        pct = round1(f"_x_{n}")
        out[n] = pct if default is None else F.coalesce(pct, F.lit(default))
    return staged(raw, out).drop(*[f"_x_{n}" for n in shares])


def type_distribution(sel: DataFrame) -> DataFrame:
    """Titles per non-NULL type, with its share of those titles and a label like 1,234 (56.7%).

    The share's window runs over the grouped rows only (one per type), never over raw rows.
    """
    grouped = (
        sel.where(F.col("type").isNotNull())
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    return _with_share_and_label(grouped, Window.partitionBy()).orderBy(F.desc("titles"), "type")


def _with_share_and_label(grouped: DataFrame, window) -> DataFrame:
    raw = staged(grouped, {"_x_pct": F.col("titles") / F.sum("titles").over(window) * 100.0})
    return staged(raw, {"pct": round1n("_x_pct")}).drop("_x_pct").withColumn(
        "label", F.format_string("%,d (%.1f%%)", F.col("titles"), F.col("pct"))
    )
