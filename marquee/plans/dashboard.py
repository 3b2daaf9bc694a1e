"""The dashboard as one job: every KPI, chart series, leader, listing and comparison.

Results are gathered into one long table of ``(section, payload)`` rows (``payload`` is the
row as JSON), the form a front end reads to draw the page. Sections share their inputs
through Spark's exchange reuse, and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import (
    breakdowns,
    comparison,
    explorer,
    facets,
    rankings,
    saved_selections,
    selection,
    summaries,
)


def payload_rows(sections: dict[str, DataFrame], keys: tuple[str, ...] = ()) -> DataFrame:
    """Union of every section's rows as ``(*keys, section, payload)``; payload is JSON."""
    parts = [
        df.select(*keys, F.lit(name).alias("section"), F.to_json(F.struct(*[c for c in df.columns if c not in keys])).alias("payload"))
        for name, df in sections.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The columns every section but the listing reads: short values, unlike titles and synopses.
SUMMARY_COLUMNS = ("type", "country_primary", "rating", "catalog_year", "listed_in")


def open_dashboard(
    cat: DataFrame, floor: int = selection.DEFAULT_FLOOR, keep: bool = False
) -> dict[str, DataFrame]:
    """Every result the dashboard shows on opening (default selection, no search).

    With ``keep``, the summaries read a persisted copy of only ``SUMMARY_COLUMNS`` of the
    catalog, so the raw records are parsed once for all of them while the wide text columns
    are never cached; the listing reads the catalog itself.
    """
    listing = explorer.explorer_view(selection.default_selection(cat, floor))
    if keep:
        cat = cat.select(*SUMMARY_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    sel = selection.default_selection(cat, floor)
    return {
        "year_bounds": selection.year_bounds(cat, floor),
        "facets": facets.sidebar_facets(cat),
        "kpis": comparison.kpi_summary(cat, floor=floor),
        "titles_per_year": summaries.titles_per_year(sel),
        "peak_year": rankings.peak_year(sel),
        "type_distribution": summaries.type_distribution(sel),
        "type_shares": summaries.type_shares(sel),
        "dominant_type": rankings.dominant_type(sel),
        "top_countries": rankings.top_countries(sel),
        "leading_country": rankings.leading_country(sel),
        "rating_distribution": summaries.rating_distribution(sel),
        "leading_rating": rankings.leading_rating(sel),
        "top_genres": rankings.top_genres(sel),
        "leading_genre": rankings.leading_genre(sel),
        "listing_count": summaries.title_count(listing),
        "listing": listing,
        "comparison": comparison.comparison_report(cat, floor=floor),
        "titles_per_year_by_type": breakdowns.titles_per_year_by_type(sel),
        "titles_per_year_by_country": breakdowns.titles_per_year_by_country(sel),
        "top_genres_by_country": breakdowns.top_genres_by_country(sel),
        "rating_distribution_by_type": breakdowns.rating_distribution_by_type(sel),
    }


def filtered_dashboard(saved: DataFrame, cat: DataFrame, floor: int = selection.DEFAULT_FLOOR) -> dict[str, DataFrame]:
    """Every dashboard result for every saved selection, keyed by ``filter_id``.

    The summaries share one set of matched cells, aggregated once and kept.
    """
    s = saved_selections
    cells = s.selection_cells(saved, cat, floor, keep=True)
    listing = s.search_listing(saved, cat, floor)
    return {
        "kpis": s.kpi_summary_by_filter(saved, cat, floor, cells=cells),
        "titles_per_year": s.titles_per_year_by_filter(saved, cat, floor, cells=cells),
        "type_distribution": s.type_distribution_by_filter(saved, cat, floor, cells=cells),
        "type_shares": s.type_shares_by_filter(saved, cat, floor, cells=cells),
        "top_countries": s.top_countries_by_filter(saved, cat, floor, cells=cells),
        "rating_distribution": s.rating_distribution_by_filter(saved, cat, floor, cells=cells),
        "top_genres": s.top_genres_by_filter(saved, cat, floor, cells=cells),
        "leaders": s.leaders_by_filter(saved, cat, floor, cells=cells),
        "listing_count": s.search_match_counts_by_filter(saved, cat, floor, listing=listing),
        "listing": listing,
        "comparison": s.comparison_reports_by_filter(saved, cat, floor, cells=cells),
    }
