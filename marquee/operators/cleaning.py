"""Cleaning raw title records into the catalog every other operator reads.

Each function adds or rewrites columns with built-in expressions only, so cleaning is a single
narrow projection that Spark pipelines into the scan; rows are never dropped, merged or
reordered, and columns the functions do not mention pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.dates import DATE_LAYOUTS, parse_timestamp
from marquee.functions.numeric import year_from_text
from marquee.functions.text import strip

# The fourteen standard age-rating codes a rating must equal exactly to be kept.
RATINGS = (
    "G", "PG", "PG-13", "R", "NC-17", "NR", "UR",
    "TV-Y", "TV-Y7", "TV-Y7-FV", "TV-G", "TV-PG", "TV-14", "TV-MA",
)
# Stands for a missing or non-standard rating, and for an unknown country.
UNKNOWN = "Unknown"
# Separator of the country and genre lists.
LIST_SEPARATOR = ","
# Columns the cleaned catalog cannot do without.
REQUIRED_COLUMNS = ("type", "country", "rating", "listed_in")


def _text_to_year(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return year_from_text(c)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.year(c)
    return c.try_cast("double").try_cast("int")


def parse_date_added(raw: DataFrame, layouts: Sequence[str] = DATE_LAYOUTS) -> DataFrame:
    """Rewrite ``date_added`` as ``timestamp_ntz``; text fitting no layout becomes NULL.

    A column that already holds dates or timestamps is cast rather than parsed. A frame
    without ``date_added`` is returned unchanged.
    """
    if "date_added" not in raw.columns:
        return raw
    dtype = raw.schema["date_added"].dataType
    if not isinstance(dtype, T.StringType):
        return raw.withColumn("date_added", F.col("date_added").cast("timestamp_ntz"))
    stripped = raw.withColumn("date_added", strip(F.col("date_added")))
    return stripped.withColumn("date_added", parse_timestamp(F.col("date_added"), layouts, stripped=True))


def coerce_year(raw: DataFrame) -> DataFrame:
    """Add ``catalog_year``: ``year_added`` read as a number, truncated; junk gives NULL."""
    if "year_added" in raw.columns:
        year = _text_to_year(F.col("year_added"), raw.schema["year_added"].dataType)
    else:
        year = F.lit(None)
    return raw.withColumn("catalog_year", year.cast("int"))


def backfill_year(df: DataFrame) -> DataFrame:
    """Fill a NULL ``catalog_year`` from the year of ``date_added``; a stated year wins.

    Expects ``catalog_year`` (see ``coerce_year``) and, when present, a parsed ``date_added``.
    """
    if "date_added" not in df.columns:
        return df
    dtype = df.schema["date_added"].dataType
    if isinstance(dtype, T.StringType):
        date_year = F.year(parse_timestamp(F.col("date_added")))
    else:
        date_year = _text_to_year(F.col("date_added"), dtype)
    return df.withColumn("catalog_year", F.coalesce(F.col("catalog_year"), date_year).cast("int"))


def clean_rating(
    raw: DataFrame, allowed: Sequence[str] = RATINGS, unknown: str = UNKNOWN
) -> DataFrame:
    """Keep a rating equal to one of ``allowed``; anything else, NULL included, is ``unknown``.

    The match is exact: padded or lower-case codes and durations found here become ``unknown``.
    """
    rating = F.col("rating")
    return raw.withColumn("rating", F.when(rating.isin(*allowed), rating).otherwise(F.lit(unknown)))


def primary_country(raw: DataFrame, separator: str = LIST_SEPARATOR) -> DataFrame:
    """Add ``country_primary``: the stripped text before the first separator.

    NULL stays NULL and a leading separator gives the empty string, a value of its own.
    """
    first = F.substring_index(F.col("country"), separator, 1)
    return raw.withColumn("country_primary", strip(first))


def require_columns(df: DataFrame, names: Sequence[str] = REQUIRED_COLUMNS) -> None:
    """Raise ``ValueError`` naming the first required column that ``df`` lacks."""
    for name in names:
        if name not in df.columns:
            raise ValueError(f"catalog is missing required column {name!r}")


def prepare_catalog(raw: DataFrame, layouts: Sequence[str] = DATE_LAYOUTS) -> DataFrame:
    """Clean raw records: parse the date, derive the year, clean ratings, take the country.

    Adapts to the optional columns present: without ``year_added`` the year comes from the
    date alone, without ``date_added`` from the stated year alone. Keeps every row.
    """
    require_columns(raw)
    cat = parse_date_added(raw, layouts)
    cat = clean_rating(cat)
    cat = coerce_year(cat)
    cat = backfill_year(cat)
    return primary_country(cat)


def current_catalog(raw: DataFrame) -> DataFrame:
    """The cleaned catalog with each title once, as its latest delivery states it.

    Records are taken whole. Of several with the latest ``ingested_at`` the one that is lowest
    as delivered stays, compared column by column in table order with nulls last.
    """
    order = [F.col("ingested_at").desc()] + [F.col(c).asc_nulls_last() for c in raw.columns]
    latest = F.row_number().over(Window.partitionBy("show_id").orderBy(*order))
    return prepare_catalog(raw.withColumn("_latest", latest).where("_latest = 1").drop("_latest"))


def explode_genres(df: DataFrame, separator: str = LIST_SEPARATOR) -> DataFrame:
    """One row per stripped genre token of ``listed_in``, in a new ``genre`` column.

    NULL lists give no rows; repeated tokens and empty pieces (``''``) are kept.
    """
    pieces = F.split(F.col("listed_in"), _regex_literal(separator), -1)
    return df.withColumn("genre", F.explode(pieces)).withColumn("genre", strip(F.col("genre")))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
