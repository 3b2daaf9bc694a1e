"""The explorer listing: display columns, regex search and sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.patterns import case_insensitive
from marquee.operators.ordering import number_rows

# Listing columns in display order, as (catalog column, display name).
LISTING = (
    ("title", "title"),
    ("type", "type"),
    ("country_primary", "country"),
    ("catalog_year", "year_added"),
    ("release_year", "release_year"),
    ("rating", "rating"),
    ("duration", "duration"),
    ("listed_in", "listed_in"),
    ("description", "description"),
)
LISTING_COLUMNS = tuple(name for _, name in LISTING)
SEARCHED = ("title", "description")


def explorer_view(sel: DataFrame) -> DataFrame:
    """Project the display columns that exist, in display order, under their display names."""
    return sel.select(*[F.col(src).alias(dst) for src, dst in LISTING if src in sel.columns])


def search_match(listing_columns: list[str], term: Column) -> Column:
    """True when ``term`` (a case-insensitive regex) matches title or description anywhere.

    NULL text never matches; a NULL or empty term keeps every row, even one without text.
    Raises ``ValueError`` when neither searched column exists.
    """
    present = [c for c in SEARCHED if c in listing_columns]
    if not present:
        raise ValueError("search needs a title or description column")
    pattern = case_insensitive(term)
    hit = F.lit(False)
    for c in present:
        hit = hit | F.coalesce(F.regexp_like(F.col(c), pattern), F.lit(False))
    return term.isNull() | (term == "") | hit


def search_titles(listing: DataFrame, term: str | None) -> DataFrame:
    """Rows whose title or description matches ``term``; ``None`` or '' keeps every row.

    The term is a regular expression and is not trimmed. An invalid pattern raises an error.
    """
    if term is None:
        return listing
    return listing.where(search_match(listing.columns, F.lit(term)))


def listing_order(columns: list[str], by: str | None = None, descending: bool = False) -> list[Column]:
    """Sort by ``by`` (nulls last) then every listing column ascending, nulls last."""
    order = []
    if by is not None:
        c = F.col(by)
        order.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in columns]
    return order


def sort_titles(
    listing: DataFrame, by: str = "release_year", descending: bool = True, name: str = "position"
) -> DataFrame:
    """Number the listing from 1 in the chosen order, with a full tie-break.

    Positions come from a distributed sort, not a single-partition window.
    """
    if by not in listing.columns:
        raise ValueError(f"listing has no column {by!r}")
    numbered = number_rows(listing, listing_order(listing.columns, by, descending), name=name)
    return numbered.select(name, *listing.columns)
