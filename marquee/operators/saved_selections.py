"""Every saved dashboard selection at once.

A saved selection filters on up to three optional values (type, primary country, rating) and a
year range. Matching it against the catalog is made an equi-join: each catalog row (or
pre-aggregated cell) is expanded into the eight patterns in which any of the three values may
be replaced by "any", and a selection joins the one pattern that its unset fields describe.
The year range is a residual condition of the same join. No pair of (row, selection) that
fails the filter is ever produced, and there is no cross join.

Summaries never join raw rows: the catalog is first aggregated into cells keyed by (type,
primary country, rating, year[, genre]) with additive counts, a partial-then-final aggregate
whose size is bounded by the number of distinct keys, not by the number of titles. Only these
cells meet the selections. Spark broadcasts the selections table if it is small; otherwise the
join is shuffled, with keys salted so that none holds the whole catalog.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.patterns import is_valid_pattern
from marquee.operators.cleaning import explode_genres
from marquee.operators.comparison import build_report, kpi_rows, side_totals
from marquee.operators.explorer import LISTING, SEARCHED, search_match
from marquee.operators.ordering import number_rows
from marquee.operators.rankings import TOP_COUNTRIES, TOP_GENRES, leader
from marquee.operators.selection import DEFAULT_FLOOR, default_range, is_known_country
from marquee.operators.summaries import _with_share_and_label, with_shares

#: Parts that titles with equal filter values are dealt into when they meet the selections.
SALTS = 32

#: Upper end of a year range that has none.
LAST_YEAR = 2**31 - 1

CELL_KEYS = ("type", "country_primary", "rating", "catalog_year")
_FIELDS = (("type", "type", 4), ("country", "country_primary", 2), ("rating", "rating", 1))
_SETTINGS = ("search_term", "sort_by", "sort_desc")


def resolve_selections(saved: DataFrame, cat: DataFrame | None, floor: int = DEFAULT_FLOOR) -> DataFrame:
    """Saved selections as join keys: the pattern of set fields, their values and the year range.

    Open year ends take the default bounds of ``cat`` (the catalog, or any aggregate of it
    with a ``catalog_year`` column), as one scalar subquery; without ``cat`` they begin at
    ``floor`` and have no upper end. Also carries the search and sort settings and whether the search term is a valid pattern.
    """
    default_lo, default_hi = default_range(cat, floor) if cat is not None else (F.lit(floor), F.lit(LAST_YEAR))
    mask = sum(F.when(F.col(f).isNotNull(), F.lit(bit)).otherwise(F.lit(0)) for f, _, bit in _FIELDS)
    return saved.select(
        F.col("filter_id"),
        mask.alias("_mask"),
        *[F.col(f).alias(f"_k_{f}") for f, _, _ in _FIELDS],
        F.coalesce(F.col("year_from"), default_lo).alias("_lo"),
        F.coalesce(F.col("year_to"), default_hi).alias("_hi"),
        *_SETTINGS,
        (F.col("search_term").isNull() | is_valid_pattern(F.col("search_term"))).alias("_valid"),
    )


def match_selections(
    df: DataFrame, saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``df`` rows paired with every saved selection that keeps them: ``filter_id`` + columns.

    ``df`` holds catalog rows or cells with ``type``, ``country_primary``, ``rating`` and
    ``catalog_year``. ``carry`` names selection columns to keep (search and sort settings).
    """
    sel = resolve_selections(saved, cat, floor)
    return _join_selections(df, sel, carry)


def _join_selections(df: DataFrame, sel: DataFrame, carry: tuple[str, ...] = (), test: Column | None = None) -> DataFrame:
    """``df`` rows with the ``filter_id`` and the columns ``carry`` of every selection of ``sel`` that keeps them.

    ``test`` is a costly condition, tried last; it names a selection's columns with the prefix ``_of_``.
    """
    unset = F.lit(None).cast("string")
    patterns = F.array(*(
        F.struct(F.lit(m).alias("_mask"), *((F.col(c) if m & bit else unset).alias(f"_k_{f}") for f, c, bit in _FIELDS))
        for m in range(8)
    ))
    # Every title has the key "any type, country and rating". Each selection comes once for every
    # salt, so where Spark shuffles the join such a key is dealt to many tasks.
    spread = ["title"] if "title" in df.columns else df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(SALTS)).cast("int"))
    keyed = salted.withColumn("_pattern", F.explode(patterns))
    asked = sel.select(F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_copy"), *(F.col(c).alias(f"_of_{c}") for c in sel.columns))
    cond = [F.col("_salt") == F.col("_copy"), F.col("_pattern._mask") == F.col("_of__mask")]
    cond += [F.col(f"_pattern._k_{f}").eqNullSafe(F.col(f"_of__k_{f}")) for f, _, _ in _FIELDS]
    # Written so that the optimizer infers no "year is not null" filter for the cells: every
    # branch built on the same cells then keeps one identical subtree, and Spark computes the
    # cells once and reuses them (rows without a year never match either way).
    year = F.col("catalog_year")
    cond += [F.when(year.isNull(), F.lit(False)).when(~year.between(F.col("_of__lo"), F.col("_of__hi")), F.lit(False)).otherwise(F.lit(True) if test is None else test)]
    return keyed.join(asked, on=cond).select(
        F.col("_of_filter_id").alias("filter_id"), *df.columns, *(F.col(f"_of_{c}").alias(c) for c in carry)
    )


def select_catalog(saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR) -> DataFrame:
    """One row per (saved selection, catalog row it keeps): ``filter_id`` and all catalog columns."""
    return match_selections(cat, saved, cat, floor)


def catalog_cells(cat: DataFrame) -> DataFrame:
    """Titles per (type, primary country, rating, year), NULL years included."""
    return cat.groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("titles"))


def genre_cells(cat: DataFrame) -> DataFrame:
    """Genre mentions per (type, primary country, rating, year, genre)."""
    slim = cat.select(*CELL_KEYS, "listed_in")
    return explode_genres(slim).groupBy(*CELL_KEYS, "genre").agg(F.count(F.lit(1)).alias("titles"))


@dataclass(frozen=True)
class SelectionCells:
    """Catalog cells, and the cells each saved selection keeps, shared by the summaries.

    ``cells`` and ``genres`` count titles and genre mentions per (type, primary country,
    rating, year[, genre]); ``matched`` and ``matched_genres`` pair them with ``filter_id``.
    """

    saved: DataFrame
    cells: DataFrame
    genres: DataFrame
    matched: DataFrame
    matched_genres: DataFrame


def selection_cells(
    saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR, keep: bool = False
) -> SelectionCells:
    """Aggregate the catalog into cells once and match them with every saved selection.

    ``keep`` persists the cells and matches (their size is bounded by the distinct keys times
    the selections, not by the titles), for callers that compute many summaries from them.
    """
    cells, genres = catalog_cells(cat), genre_cells(cat)
    # The default year range is taken from the cells, which hold the catalog's years.
    sel = resolve_selections(saved, cells, floor)
    matched, matched_genres = _join_selections(cells, sel), _join_selections(genres, sel)
    if keep:
        cells, genres, matched, matched_genres = (
            d.persist(StorageLevel.MEMORY_AND_DISK) for d in (cells, genres, matched, matched_genres)
        )
    return SelectionCells(saved, cells, genres, matched, matched_genres)


def _cells(saved, cat, floor, cells: SelectionCells | None) -> SelectionCells:
    return cells if cells is not None else selection_cells(saved, cat, floor)


def _sum_titles(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("titles").cast("long").alias("titles"))


def _ranked(counts: DataFrame, group: str, key: str, n: int) -> DataFrame:
    # One window partition per selection over its aggregated keys, never over raw rows.
    w = Window.partitionBy(group).orderBy(F.desc("titles"), F.asc(key))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def titles_per_year_by_filter(
    saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR, cells: SelectionCells | None = None
) -> DataFrame:
    """Titles per (selection, catalog year)."""
    return _sum_titles(_cells(saved, cat, floor, cells).matched, "filter_id", "catalog_year")


def rating_distribution_by_filter(
    saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR, cells: SelectionCells | None = None
) -> DataFrame:
    """Titles per (selection, cleaned rating)."""
    return _sum_titles(_cells(saved, cat, floor, cells).matched, "filter_id", "rating")


def type_distribution_by_filter(
    saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR, cells: SelectionCells | None = None
) -> DataFrame:
    """Titles per (selection, non-NULL type), with the type's share and display label."""
    matched = _cells(saved, cat, floor, cells).matched
    counts = _sum_titles(matched.where(F.col("type").isNotNull()), "filter_id", "type")
    return _with_share_and_label(counts, Window.partitionBy("filter_id"))


def _selection_totals(sc: SelectionCells) -> DataFrame:
    """Per selection ``s_*`` totals, one row for every saved selection (zeros when empty)."""
    per = sc.matched.groupBy("filter_id").agg(
        *side_totals(sc.matched, F.col("titles"), F.lit(True), "s_")
    )
    out = sc.saved.select("filter_id").join(per, on="filter_id", how="left")
    return out.fillna(0, subset=["s_titles", "s_movies", "s_shows", "s_intl"])


def type_shares_by_filter(
    saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR, cells: SelectionCells | None = None
) -> DataFrame:
    """Percentages of movies and of series per selection; 0.0 for an empty selection."""
    t = _selection_totals(_cells(saved, cat, floor, cells))
    shares = with_shares(t, {"pct_movies": ("s_movies", "s_titles"), "pct_shows": ("s_shows", "s_titles")})
    return shares.select("filter_id", "pct_movies", "pct_shows")


def _overall(sc: SelectionCells, names: list[str]) -> Column:
    """Catalog-wide values among ``o_*`` totals, ``o_countries`` and ``o_genre``, as one scalar."""
    known = is_known_country(F.col("country_primary"))
    aggs = side_totals(sc.cells, F.col("titles"), F.lit(True), "o_")
    if "o_countries" in names:
        aggs.append(F.count_distinct(F.when(known, F.col("country_primary"))).alias("o_countries"))
    totals = sc.cells.agg(*aggs)
    fields = [F.col(n) for n in names if n != "o_genre"]
    if "o_genre" in names:
        genre = _sum_titles(sc.genres, "genre").agg(leader(F.col("genre"), F.col("titles")).alias("o_genre"))
        fields.append(genre.select("o_genre").scalar().alias("o_genre"))
    return totals.select(F.struct(*fields).alias("o")).scalar()


def _with_overall(df: DataFrame, sc: SelectionCells, names: list[str]) -> DataFrame:
    o = _overall(sc, names)
    return df.select("*", *[o.getField(n).alias(n) for n in names])


def kpi_summary_by_filter(
    saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR, cells: SelectionCells | None = None
) -> DataFrame:
    """Four KPI rows per selection: titles, movies, shows, countries; selected, overall, delta."""
    sc = _cells(saved, cat, floor, cells)
    known = is_known_country(F.col("country_primary"))
    countries = sc.matched.groupBy("filter_id").agg(
        F.count_distinct(F.when(known, F.col("country_primary"))).alias("s_countries")
    )
    t = _selection_totals(sc).join(countries, on="filter_id", how="left")
    t = t.fillna(0, subset=["s_countries"])
    t = _with_overall(t, sc, ["o_titles", "o_movies", "o_shows", "o_countries"])
    return kpi_rows(t, ["filter_id"])


def top_countries_by_filter(
    saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR, n: int = TOP_COUNTRIES,
    cells: SelectionCells | None = None,
) -> DataFrame:
    """The ``n`` primary countries with most titles per selection, ranked from 1."""
    matched = _cells(saved, cat, floor, cells).matched.where(is_known_country(F.col("country_primary")))
    counts = _sum_titles(matched.withColumnRenamed("country_primary", "country"), "filter_id", "country")
    return _ranked(counts, "filter_id", "country", n).withColumn("rank", F.col("rank").cast("int"))


def top_genres_by_filter(
    saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR, n: int = TOP_GENRES,
    cells: SelectionCells | None = None,
) -> DataFrame:
    """The ``n`` most mentioned genres per selection, ranked from 1."""
    counts = _sum_titles(_cells(saved, cat, floor, cells).matched_genres, "filter_id", "genre")
    return _ranked(counts, "filter_id", "genre", n).withColumn("rank", F.col("rank").cast("int"))


def _leading_genre(matched: DataFrame, alias: str) -> DataFrame:
    """Per selection, the genre with most titles."""
    counts = _sum_titles(matched, "filter_id", "genre")
    return counts.groupBy("filter_id").agg(leader(F.col("genre"), F.col("titles")).alias(alias))


def leaders_by_filter(
    saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR, cells: SelectionCells | None = None
) -> DataFrame:
    """Per selection: peak year and its titles, dominant type, leading country (with titles),
    leading rating and leading genre. Empty selections give NULL leaders and zero counts.

    All of them come from one long table of (selection, dimension, value, titles), so the matched
    cells are read once.
    """
    sc = _cells(saved, cat, floor, cells)
    country = F.when(is_known_country(F.col("country_primary")), F.col("country_primary"))
    values = {"year": F.lit(None), "type": F.col("type"), "country": country, "rating": F.col("rating")}
    each = F.array(*(
        F.struct(F.lit(d).alias("dimension"), (F.col("catalog_year") if d == "year" else F.lit(None)).cast("int").alias("year"), v.cast("string").alias("value"))
        for d, v in values.items()
    ))
    long = sc.matched.select("filter_id", "titles", F.inline(each))
    genres = sc.matched_genres.select("filter_id", "titles", F.lit("genre").alias("dimension"), F.lit(None).cast("int").alias("year"), F.col("genre").alias("value"))
    counts = _sum_titles(long.union(genres).where("year IS NOT NULL OR value IS NOT NULL"), "filter_id", "dimension", "year", "value")
    first = lambda d: F.min(F.when(F.col("dimension") == d, F.struct((-F.col("titles")).alias("n"), "year", "value"))).alias(d)
    leaders = counts.groupBy("filter_id").agg(*map(first, (*values, "genre")))
    count = lambda d: F.coalesce(-F.col(f"{d}.n"), F.lit(0)).cast("long")
    return sc.saved.select("filter_id").join(leaders, on="filter_id", how="left").select(
        "filter_id",
        F.col("year.year").alias("peak_year"),
        count("year").alias("peak_titles"),
        F.col("type.value").alias("dominant_type"),
        F.col("country.value").alias("leading_country"),
        count("country").alias("leading_country_titles"),
        F.col("rating.value").alias("leading_rating"),
        F.col("genre.value").alias("leading_genre"),
    )


def comparison_reports_by_filter(
    saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR, cells: SelectionCells | None = None
) -> DataFrame:
    """The selection-versus-catalog report for every non-empty saved selection."""
    sc = _cells(saved, cat, floor, cells)
    genres = _leading_genre(sc.matched_genres, "s_genre")
    t = _selection_totals(sc).join(genres, on="filter_id", how="left")
    names = ["o_titles", "o_movies", "o_shows", "o_intl", "o_year_sum", "o_year_n", "o_year_min", "o_year_max", "o_genre"]
    t = _with_overall(t, sc, names)
    return build_report(t.where(F.col("s_titles") > 0), ["filter_id"])


def invalid_search_selections(saved: DataFrame) -> DataFrame:
    """Saved selections whose search term does not compile: (filter_id, search_term)."""
    return saved.where(
        F.col("search_term").isNotNull() & ~is_valid_pattern(F.col("search_term"))
    ).select("filter_id", "search_term")


def searched_titles(selections: DataFrame, cat: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """``columns`` of each title once for every selection (see ``resolve_selections``) that keeps and finds it."""
    wanted = [*dict.fromkeys([*CELL_KEYS, *(c for c in SEARCHED if c in cat.columns), *columns])]
    found = search_match(cat.columns, F.col("_of_search_term"))
    return _join_selections(cat.select(*wanted), selections.where("_valid"), _SETTINGS, found)


def search_listing(saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR) -> DataFrame:
    """Per saved selection: its titles matching its search term, numbered in its saved order.

    ``position`` follows ``sort_by`` (descending when ``sort_desc``), nulls last, ties broken
    by every listing column ascending; it is NULL when no sort is saved. Selections whose
    term is not a valid pattern give no rows (see ``invalid_search_selections``). Only the
    titles of selections with a sort are sorted.
    """
    listed = [(src, dst) for src, dst in LISTING if src in cat.columns]
    names, sources = [dst for _, dst in listed], [src for src, _ in listed]
    listing = lambda selections: searched_titles(selections, cat, sources).select(
        "filter_id", *(F.col(src).alias(dst) for src, dst in listed), *_SETTINGS
    )
    by, desc = F.col("sort_by"), F.col("sort_desc")
    numeric = [c for c in ("year_added", "release_year") if c in names]
    num_key = F.lit(None).cast("long")
    for c in numeric:
        num_key = F.when(by == c, F.col(c).cast("long")).otherwise(num_key)
    txt_key = F.lit(None).cast("string")
    for c in names:
        if c not in numeric:
            txt_key = F.when(by == c, F.col(c)).otherwise(txt_key)
    order = [
        F.when(~desc, num_key).asc_nulls_last(),
        F.when(desc, num_key).desc_nulls_last(),
        F.when(~desc, txt_key).asc_nulls_last(),
        F.when(desc, txt_key).desc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in names]
    selections = resolve_selections(saved, cat, floor)
    sortable = F.coalesce(by.isin(*names), F.lit(False))
    numbered = number_rows(listing(selections.where(sortable)), order, groups=["filter_id"])
    unsorted = listing(selections.where(~sortable)).withColumn("position", F.lit(None).cast("int"))
    cols = ["filter_id", "position", *names]
    return numbered.select(*cols).union(unsorted.select(*cols))


def search_match_counts_by_filter(
    saved: DataFrame, cat: DataFrame, floor: int = DEFAULT_FLOOR, listing: DataFrame | None = None
) -> DataFrame:
    """Listing rows per saved selection with a valid (or no) search term; 0 when none match.

    Pass the ``search_listing`` result as ``listing`` when it is computed anyway: the counts
    then read its shuffle instead of searching the catalog again.
    """
    rows = listing if listing is not None else searched_titles(resolve_selections(saved, cat, floor), cat)
    counts = rows.groupBy("filter_id").agg(F.count(F.lit(1)).alias("titles"))
    valid = saved.where(
        F.col("search_term").isNull() | is_valid_pattern(F.col("search_term"))
    ).select("filter_id")
    return valid.join(counts, on="filter_id", how="left").select(
        "filter_id", F.coalesce(F.col("titles"), F.lit(0)).cast("long").alias("titles")
    )
