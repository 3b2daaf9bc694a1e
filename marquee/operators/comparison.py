"""Selection versus the whole catalog: KPIs, coverage, shifts and the comparison report.

Both sides come from one aggregate over the catalog with the selection as a boolean flag, so
the catalog is read once and each side is a conditional count or mean. The baseline is the
entire cleaned catalog, titles without a year included.

Every metric is first reduced to a few additive totals, named ``s_*`` for the selected side and
``o_*`` for the overall side. ``build_report`` turns totals into the reported values, so the
default selection and every saved selection share one definition of each metric.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import round1, round1n, staged
from marquee.operators.cleaning import UNKNOWN, explode_genres
from marquee.operators.rankings import leader
from marquee.operators.selection import (
    DEFAULT_FLOOR,
    HOME_COUNTRY,
    MOVIE,
    SHOW,
    Filters,
    is_international,
    is_known_country,
    selection_predicate,
)
from marquee.operators.summaries import with_shares

KPI_METRICS = ("titles", "movies", "shows", "countries")
SHIFT_METRICS = (
    ("mean_year", "mean_year_diff"),
    ("international_share", "intl_pct_diff"),
    ("movie_share", "movie_pct_diff"),
)
REPORT_COLUMNS = (
    "selected_titles", "overall_titles", "coverage_pct",
    "mean_year_selected", "mean_year_overall", "mean_year_diff",
    "intl_pct_selected", "intl_pct_overall", "intl_pct_diff",
    "movie_pct_selected", "movie_pct_overall", "movie_pct_diff",
    "span_selected", "span_overall",
    "genre_selected", "genre_overall", "genre_changed",
    "mean_year_direction", "intl_direction", "movie_direction",
)


@dataclass(frozen=True)
class Labels:
    """Values the comparison treats specially: the home country and the two type names."""

    home: str = HOME_COUNTRY
    movie: str = MOVIE
    show: str = SHOW


def _label_kwargs(labels: Labels) -> dict:
    return {"home": labels.home, "movie": labels.movie, "show": labels.show}


def flag_selection(
    cat: DataFrame, filters: Filters = Filters(), floor: int = DEFAULT_FLOOR
) -> DataFrame:
    """The catalog with ``_p``: true for selected rows, false (never NULL) otherwise."""
    return cat.withColumn(
        "_p", F.coalesce(selection_predicate(cat, filters, floor), F.lit(False))
    )


def side_totals(
    rows: DataFrame,
    weight: Column,
    side: Column,
    prefix: str,
    home: str = HOME_COUNTRY,
    movie: str = MOVIE,
    show: str = SHOW,
) -> list[Column]:
    """Aggregates of one side: rows, movies, shows, international rows, year sum/count/min/max.

    ``weight`` is 1 for raw rows or a count for pre-aggregated rows; ``side`` says which rows
    belong to the side. All are sums, so partial aggregation absorbs skewed keys.
    """
    year = F.col("catalog_year")
    w = F.when(side, weight).otherwise(F.lit(0)).cast("long")
    dated = side & year.isNotNull()

    def total(cond: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, w).otherwise(F.lit(0))), F.lit(0)).cast("long").alias(prefix + name)

    return [
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias(prefix + "titles"),
        total(F.col("type") == movie, "movies"),
        total(F.col("type") == show, "shows"),
        total(is_international(F.col("country_primary"), home), "intl"),
        F.sum(F.when(dated, year.cast("double") * w)).alias(prefix + "year_sum"),
        F.sum(F.when(dated, w)).alias(prefix + "year_n"),
        F.min(F.when(dated, year)).alias(prefix + "year_min"),
        F.max(F.when(dated, year)).alias(prefix + "year_max"),
    ]


def build_report(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Report rows from ``s_*`` / ``o_*`` totals and the genre leaders ``s_genre``/``o_genre``.

    Values are computed in steps (shares, then rounded values, then rounded differences, then
    directions), so each rounding refers to a plain column.
    """
    shares = with_shares(
        totals,
        {
            "intl_pct_selected": ("s_intl", "s_titles"),
            "intl_pct_overall": ("o_intl", "o_titles"),
            "movie_pct_selected": ("s_movies", "s_titles"),
            "movie_pct_overall": ("o_movies", "o_titles"),
        },
    )
    shares = with_shares(shares, {"coverage_pct": ("s_titles", "o_titles")}, default=None)
    means = staged(
        shares,
        {
            "_x_s_mean": F.col("s_year_sum") / F.col("s_year_n"),
            "_x_o_mean": F.col("o_year_sum") / F.col("o_year_n"),
        },
    )
    means = staged(
        means,
        {
            "mean_year_selected": round1n("_x_s_mean"),
            "mean_year_overall": round1n("_x_o_mean"),
        },
    )
    diffs = staged(
        means,
        {
            "_x_mean_diff": F.col("mean_year_selected") - F.col("mean_year_overall"),
            "_x_intl_diff": F.col("intl_pct_selected") - F.col("intl_pct_overall"),
            "_x_movie_diff": F.col("movie_pct_selected") - F.col("movie_pct_overall"),
        },
    )
    diffs = staged(
        diffs,
        {
            "mean_year_diff": round1n("_x_mean_diff"),
            "intl_pct_diff": round1("_x_intl_diff"),
            "movie_pct_diff": round1("_x_movie_diff"),
        },
    )
    return diffs.select(
        *keys,
        F.col("s_titles").alias("selected_titles"),
        F.col("o_titles").alias("overall_titles"),
        "coverage_pct",
        "mean_year_selected", "mean_year_overall", "mean_year_diff",
        "intl_pct_selected", "intl_pct_overall", "intl_pct_diff",
        "movie_pct_selected", "movie_pct_overall", "movie_pct_diff",
        (F.col("s_year_max") - F.col("s_year_min")).cast("int").alias("span_selected"),
        (F.col("o_year_max") - F.col("o_year_min")).cast("int").alias("span_overall"),
        F.col("s_genre").alias("genre_selected"),
        F.col("o_genre").alias("genre_overall"),
        (F.col("s_genre") != F.col("o_genre")).alias("genre_changed"),
        direction(F.col("mean_year_diff")).alias("mean_year_direction"),
        direction(F.col("intl_pct_diff")).alias("intl_direction"),
        direction(F.col("movie_pct_diff")).alias("movie_direction"),
    )


def direction(diff: Column) -> Column:
    """up, down or same by the sign of a rounded difference; NULL stays NULL."""
    return F.when(diff > 0, "up").when(diff < 0, "down").when(diff == 0, "same")


def _totals(flagged: DataFrame, labels: Labels = Labels()) -> DataFrame:
    one = F.lit(1)
    kw = _label_kwargs(labels)
    return flagged.agg(
        *side_totals(flagged, one, F.col("_p"), "s_", **kw),
        *side_totals(flagged, one, F.lit(True), "o_", **kw),
    )


def _genre_leaders(flagged: DataFrame) -> DataFrame:
    """One row: the leading genre of the selection (``s_genre``) and of the catalog (``o_genre``).

    Genres are exploded once and counted for both sides in one aggregate; a genre with no
    selected mention cannot lead the selection. This reads only ``listed_in`` and the year
    columns, and its shuffle carries one partial count per genre and task. (Pre-aggregating
    titles by genre list first would not help: nearly every title has its own combination
    of list, type, country and year.)
    """
    counts = (
        explode_genres(flagged.select("listed_in", "_p"))
        .groupBy("genre")
        .agg(F.count_if(F.col("_p")).alias("s_n"), F.count(F.lit(1)).alias("o_n"))
    )
    s_n = F.when(F.col("s_n") > 0, F.col("s_n"))
    return counts.agg(
        F.min_by(F.col("genre"), F.when(s_n.isNotNull(), F.struct((-s_n).alias("t"), F.col("genre").alias("k")))).alias("s_genre"),
        leader(F.col("genre"), F.col("o_n")).alias("o_genre"),
    )


def _with_genres(totals: DataFrame, genres: DataFrame) -> DataFrame:
    g = genres.select(F.struct("s_genre", "o_genre").alias("g")).scalar()
    return totals.withColumn("s_genre", g.getField("s_genre")).withColumn("o_genre", g.getField("o_genre"))


def kpi_summary(
    cat: DataFrame, filters: Filters = Filters(), floor: int = DEFAULT_FLOOR, unknown: str = UNKNOWN,
    movie: str = MOVIE, show: str = SHOW,
) -> DataFrame:
    """Four rows (titles, movies, shows, countries): selected, overall and their difference.

    Rows are first grouped by primary country, so the distinct-country counts become plain
    conditional counts over that small result instead of a distinct aggregate over the catalog.
    """
    flagged = flag_selection(cat, filters, floor)
    kw = {"movie": movie, "show": show}
    by_country = flagged.groupBy("country_primary").agg(
        *side_totals(flagged, F.lit(1), F.col("_p"), "s_", **kw)[:3],
        *side_totals(flagged, F.lit(1), F.lit(True), "o_", **kw)[:3],
    )
    known = is_known_country(F.col("country_primary"), unknown)
    totals = by_country.agg(
        *[F.coalesce(F.sum(f"{s}_{m}"), F.lit(0)).cast("long").alias(f"{s}_{m}")
          for s in ("s", "o") for m in ("titles", "movies", "shows")],
        F.count_if(known & (F.col("s_titles") > 0)).alias("s_countries"),
        F.count_if(known & (F.col("o_titles") > 0)).alias("o_countries"),
    )
    return kpi_rows(totals, [])


def kpi_rows(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Stack ``s_<metric>`` / ``o_<metric>`` totals into (metric, selected, overall, delta) rows."""
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"s_{m}").cast("long").alias("selected"),
                F.col(f"o_{m}").cast("long").alias("overall"),
            )
            for m in KPI_METRICS
        ]
    )
    return (
        totals.select(*keys, F.inline(rows))
        .withColumn("delta", F.col("selected") - F.col("overall"))
    )


def comparison_report(
    cat: DataFrame, filters: Filters = Filters(), floor: int = DEFAULT_FLOOR, labels: Labels = Labels()
) -> DataFrame:
    """The one-row selection-versus-catalog report; no row when the selection is empty."""
    flagged = flag_selection(cat, filters, floor)
    report = build_report(_with_genres(_totals(flagged, labels), _genre_leaders(flagged)), [])
    return report.where(F.col("selected_titles") > 0)


def _report_values(cat: DataFrame, filters: Filters, floor: int, labels: Labels = Labels()) -> DataFrame:
    totals = _totals(flag_selection(cat, filters, floor), labels).withColumns(
        {"s_genre": F.lit(None).cast("string"), "o_genre": F.lit(None).cast("string")}
    )
    return build_report(totals, [])


def selection_coverage(
    cat: DataFrame, filters: Filters = Filters(), floor: int = DEFAULT_FLOOR, labels: Labels = Labels()
) -> DataFrame:
    """One row: selected rows, catalog rows and the selection's share of the catalog."""
    return _report_values(cat, filters, floor, labels).select(
        F.col("selected_titles").alias("selected"),
        F.col("overall_titles").alias("overall"),
        F.col("coverage_pct").alias("pct"),
    )


def mean_year_shift(
    cat: DataFrame, filters: Filters = Filters(), floor: int = DEFAULT_FLOOR, labels: Labels = Labels()
) -> DataFrame:
    """One row: rounded mean year of the selection and of the catalog, and their difference."""
    return _report_values(cat, filters, floor, labels).select(
        F.col("mean_year_selected").alias("selected"),
        F.col("mean_year_overall").alias("overall"),
        F.col("mean_year_diff").alias("diff"),
    )


def international_share_shift(
    cat: DataFrame, filters: Filters = Filters(), floor: int = DEFAULT_FLOOR, labels: Labels = Labels()
) -> DataFrame:
    """One row: percentage of international titles on each side and the difference in points."""
    return _report_values(cat, filters, floor, labels).select(
        F.col("intl_pct_selected").alias("selected"),
        F.col("intl_pct_overall").alias("overall"),
        F.col("intl_pct_diff").alias("diff"),
    )


def movie_share_shift(
    cat: DataFrame, filters: Filters = Filters(), floor: int = DEFAULT_FLOOR, labels: Labels = Labels()
) -> DataFrame:
    """One row: percentage of movies on each side and the difference in points."""
    return _report_values(cat, filters, floor, labels).select(
        F.col("movie_pct_selected").alias("selected"),
        F.col("movie_pct_overall").alias("overall"),
        F.col("movie_pct_diff").alias("diff"),
    )


def year_span(
    cat: DataFrame, filters: Filters = Filters(), floor: int = DEFAULT_FLOOR, labels: Labels = Labels()
) -> DataFrame:
    """One row: latest minus earliest year on each side; a single year spans 0."""
    return _report_values(cat, filters, floor, labels).select(
        F.col("span_selected").alias("selected"), F.col("span_overall").alias("overall")
    )


def genre_leader_change(
    cat: DataFrame, filters: Filters = Filters(), floor: int = DEFAULT_FLOOR
) -> DataFrame:
    """One row: the leading genre of each side and whether they differ."""
    g = _genre_leaders(flag_selection(cat, filters, floor))
    return g.select(
        F.col("s_genre").alias("selected"),
        F.col("o_genre").alias("overall"),
        (F.col("s_genre") != F.col("o_genre")).alias("changed"),
    )


def shift_rows(report: DataFrame, keys: list[str]) -> DataFrame:
    """Three rows per report row: metric, direction and magnitude of each rounded shift."""
    rows = F.array(
        *[
            F.struct(
                F.lit(metric).alias("metric"),
                direction(F.col(diff)).alias("direction"),
                F.abs(F.col(diff)).alias("magnitude"),
            )
            for metric, diff in SHIFT_METRICS
        ]
    )
    return report.select(*keys, F.inline(rows))


def shift_directions(
    cat: DataFrame, filters: Filters = Filters(), floor: int = DEFAULT_FLOOR, labels: Labels = Labels()
) -> DataFrame:
    """Three rows: how the mean year, international share and movie share move."""
    return shift_rows(_report_values(cat, filters, floor, labels), [])
