"""Selecting titles: the dashboard's filters, year bounds and default selection.

A selection is a predicate over the cleaned catalog. The default year range comes from the
catalog itself, so it enters the predicate as a scalar subquery: Spark computes the one-row
bounds first and then filters in the same stage as the scan, with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.cleaning import UNKNOWN

# The dashboard opens on titles added from this year on, or from the first year if later.
DEFAULT_FLOOR = 2015
# Home market of the catalog; titles from elsewhere count as international.
HOME_COUNTRY = "United States"
MOVIE = "Movie"
SHOW = "TV Show"


@dataclass(frozen=True)
class Filters:
    """One dashboard selection. ``None`` means no filter on that field.

    The year range always applies: an open end takes the catalog's default bound.
    """

    type: str | None = None
    country: str | None = None
    rating: str | None = None
    year_from: int | None = None
    year_to: int | None = None


def year_bounds(cat: DataFrame, floor: int = DEFAULT_FLOOR) -> DataFrame:
    """One row: first and last catalog year, and the default range the dashboard opens with.

    ``default_lo`` is the later of the first year and ``floor``, or the first year when the
    catalog ends before ``floor``; ``default_hi`` is the last year. No years: all NULL.
    """
    agg = cat.agg(F.min("catalog_year").alias("min_year"), F.max("catalog_year").alias("max_year"))
    lo, hi = F.col("min_year"), F.col("max_year")
    default_lo = F.when(hi < floor, lo).otherwise(F.greatest(lo, F.lit(floor)))
    return agg.select(
        lo.cast("int").alias("min_year"),
        hi.cast("int").alias("max_year"),
        F.when(lo.isNotNull(), default_lo).cast("int").alias("default_lo"),
        hi.cast("int").alias("default_hi"),
    )


def default_range(cat: DataFrame, floor: int = DEFAULT_FLOOR) -> tuple[Column, Column]:
    """The default year range as two scalar-subquery columns (one subquery, reused)."""
    bounds = year_bounds(cat, floor).select(F.struct("default_lo", "default_hi").alias("b"))
    b = bounds.scalar()
    return b.getField("default_lo"), b.getField("default_hi")


def filter_type(cat: DataFrame, value: str | None = None) -> DataFrame:
    """Titles whose type equals ``value`` exactly; ``None`` keeps all."""
    return cat if value is None else cat.where(F.col("type") == value)


def filter_country(cat: DataFrame, value: str | None = None) -> DataFrame:
    """Titles whose primary (first listed) country equals ``value``; ``None`` keeps all."""
    return cat if value is None else cat.where(F.col("country_primary") == value)


def filter_rating(cat: DataFrame, value: str | None = None) -> DataFrame:
    """Titles whose cleaned rating equals ``value``; ``Unknown`` is selectable."""
    return cat if value is None else cat.where(F.col("rating") == value)


def filter_year_range(cat: DataFrame, lo, hi) -> DataFrame:
    """Titles added between ``lo`` and ``hi`` inclusive; NULL years never match."""
    return cat.where(F.col("catalog_year").between(lo, hi))


def selection_predicate(
    cat: DataFrame, filters: Filters = Filters(), floor: int = DEFAULT_FLOOR
) -> Column:
    """The selection as one conjunctive predicate. It is NULL or false for unselected rows."""
    if filters.year_from is None or filters.year_to is None:
        default_lo, default_hi = default_range(cat, floor)
    lo = F.lit(filters.year_from) if filters.year_from is not None else default_lo
    hi = F.lit(filters.year_to) if filters.year_to is not None else default_hi
    pred = F.col("catalog_year").between(lo, hi)
    for column, value in (
        ("type", filters.type),
        ("country_primary", filters.country),
        ("rating", filters.rating),
    ):
        if value is not None:
            pred = pred & (F.col(column) == value)
    return pred


def select_titles(
    cat: DataFrame, filters: Filters = Filters(), floor: int = DEFAULT_FLOOR
) -> DataFrame:
    """Apply a selection: type, country and rating when set, and always the year range."""
    return cat.where(selection_predicate(cat, filters, floor))


def default_selection(cat: DataFrame, floor: int = DEFAULT_FLOOR) -> DataFrame:
    """The titles the dashboard opens on: the default year range and no other filter."""
    return select_titles(cat, Filters(), floor)


def dated_titles(df: DataFrame) -> DataFrame:
    """Titles that have a catalog year."""
    return df.where(F.col("catalog_year").isNotNull())


def known_country_titles(df: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Drop titles whose primary country is the ``Unknown`` sentinel; NULL and '' stay."""
    return df.where(~F.col("country_primary").eqNullSafe(unknown))


def is_known_country(c: Column, unknown: str = UNKNOWN) -> Column:
    """A country that counts: not NULL and not the sentinel ('' counts)."""
    return c.isNotNull() & (c != unknown)


def is_international(c: Column, home: str = HOME_COUNTRY, unknown: str = UNKNOWN) -> Column:
    """A known country other than the home country ('' counts); false for NULL."""
    return F.coalesce(~c.isin(unknown, home), F.lit(False))


def international_titles(
    df: DataFrame, home: str = HOME_COUNTRY, unknown: str = UNKNOWN
) -> DataFrame:
    """Titles whose primary country is known and not ``home``."""
    return df.where(is_international(F.col("country_primary"), home, unknown))
