"""Catalog jobs: each reads the stored tables in ``data_dir`` and returns a lazy result.

``data_dir`` holds the tables as ``<name>.parquet``: ``catalog_raw`` (raw title records),
``saved_filters`` (saved dashboard selections) and ``catalog_files`` (delivered CSV files).
Jobs that store a table (ingest, streams) keep it and their progress in one folder per job and
``data_dir`` under the session's ``spark.checkpoint.dir``; a later run adds what is new.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import (
    breakdowns,
    cleaning,
    comparison,
    deliveries,
    explorer,
    facets,
    people,
    rankings,
    saved_selections,
    selection,
    sketches,
    summaries,
)
from marquee.plans import dashboard
from marquee.plans.paths import job_folder
from marquee.sources import csv_files
from marquee.sources.tables import read_cleaned_catalog, read_table
from marquee.streaming import alerts, ingest, merging, running_counts

log = logging.getLogger(__name__)

#: Different reasons for setting deliveries aside that a run logs, those of most files first.
REASONS_LOGGED = 20


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_raw")


def _cat(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_catalog(_raw(spark, data_dir))


def _sel(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.default_selection(_cat(spark, data_dir))


def _saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_filters")


# Cleaning -------------------------------------------------------------------------------

def parse_date_added(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_date_added(_raw(spark, data_dir))


def coerce_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_year(_raw(spark, data_dir))


def backfill_year(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = cleaning.parse_date_added(_raw(spark, data_dir))
    return cleaning.backfill_year(cleaning.coerce_year(raw))


def clean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_rating(_raw(spark, data_dir))


def primary_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.primary_country(_raw(spark, data_dir))


def prepare_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cat(spark, data_dir)


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog with each title once, as its latest delivery states it."""
    return cleaning.current_catalog(read_table(spark, data_dir, "catalog_raw"))


def catalog_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the titles added each year divide into kinds, each title counted once."""
    return breakdowns.catalog_mix_by_year(current_catalog(spark, data_dir))


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, the records that needed cleaning."""
    return deliveries.delivery_quality(read_table(spark, data_dir, "catalog_deliveries"))


def title_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each later delivery of a title changed, column by column."""
    return deliveries.title_corrections(read_table(spark, data_dir, "catalog_raw"))


def trend_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per catalog year as known at the end of each year of receipt."""
    return deliveries.trend_as_reported(read_table(spark, data_dir, "catalog_raw"))


def people_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone who directs or appears in titles: how often, when, in which genre and with whom."""
    return people.people_profiles(current_catalog(spark, data_dir))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.explode_genres(_cat(spark, data_dir))


# Selection ------------------------------------------------------------------------------

def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.year_bounds(_cat(spark, data_dir))


def default_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sel(spark, data_dir)


def dated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.dated_titles(_cat(spark, data_dir))


def filter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles of type TV Show."""
    return selection.filter_type(_cat(spark, data_dir), "TV Show")


def filter_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles whose primary country is India."""
    return selection.filter_country(_cat(spark, data_dir), "India")


def filter_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles whose cleaned rating is Unknown."""
    return selection.filter_rating(_cat(spark, data_dir), "Unknown")


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles added from 2016 to 2019."""
    return selection.filter_year_range(_cat(spark, data_dir), 2016, 2019)


def known_country_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.known_country_titles(_sel(spark, data_dir))


def international_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.international_titles(_sel(spark, data_dir))


def select_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_selections.select_catalog(_saved(spark, data_dir), _cat(spark, data_dir))


# Facets ---------------------------------------------------------------------------------

def distinct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return facets.distinct_types(_cat(spark, data_dir))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return facets.distinct_countries(_cat(spark, data_dir))


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return facets.distinct_ratings(_cat(spark, data_dir))


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return facets.distinct_genres(_cat(spark, data_dir))


def sidebar_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return facets.sidebar_facets(_cat(spark, data_dir))


# Summaries and rankings of the default selection ----------------------------------------

def title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.title_count(_sel(spark, data_dir))


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.type_counts(_sel(spark, data_dir))


def country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.country_count(_sel(spark, data_dir))


def titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.titles_per_year(_sel(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.rating_distribution(_sel(spark, data_dir))


def type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.type_shares(_sel(spark, data_dir))


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.type_distribution(_sel(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_countries(_sel(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_genres(_sel(spark, data_dir))


def peak_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.peak_year(_sel(spark, data_dir))


def dominant_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.dominant_type(_sel(spark, data_dir))


def leading_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.leading_country(_sel(spark, data_dir))


def leading_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.leading_rating(_sel(spark, data_dir))


def leading_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.leading_genre(_sel(spark, data_dir))


# Selection versus catalog ---------------------------------------------------------------

def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.kpi_summary(_cat(spark, data_dir))


def selection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.selection_coverage(_cat(spark, data_dir))


def mean_year_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.mean_year_shift(_cat(spark, data_dir))


def international_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.international_share_shift(_cat(spark, data_dir))


def movie_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.movie_share_shift(_cat(spark, data_dir))


def year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.year_span(_cat(spark, data_dir))


def genre_leader_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.genre_leader_change(_cat(spark, data_dir))


def shift_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.shift_directions(_cat(spark, data_dir))


def comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.comparison_report(_cat(spark, data_dir))


# Explorer -------------------------------------------------------------------------------

def explorer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return explorer.explorer_view(_sel(spark, data_dir))


def sort_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default listing numbered by release year, newest first."""
    return explorer.sort_titles(explorer_view(spark, data_dir), "release_year", descending=True)


def search_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default listing rows whose title or synopsis matches élite, in any case."""
    return explorer.search_titles(explorer_view(spark, data_dir), "élite")


# Series for every value of one filter ---------------------------------------------------

def titles_per_year_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.titles_per_year_by_type(_sel(spark, data_dir))


def titles_per_year_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.titles_per_year_by_country(_sel(spark, data_dir))


def top_genres_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.top_genres_by_country(_sel(spark, data_dir))


def rating_distribution_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.rating_distribution_by_type(_sel(spark, data_dir))


# Every saved selection ------------------------------------------------------------------

def titles_per_year_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_selections.titles_per_year_by_filter(_saved(spark, data_dir), _cat(spark, data_dir))


def top_genres_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_selections.top_genres_by_filter(_saved(spark, data_dir), _cat(spark, data_dir))


def top_countries_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_selections.top_countries_by_filter(_saved(spark, data_dir), _cat(spark, data_dir))


def rating_distribution_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_selections.rating_distribution_by_filter(_saved(spark, data_dir), _cat(spark, data_dir))


def leaders_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_selections.leaders_by_filter(_saved(spark, data_dir), _cat(spark, data_dir))


def type_distribution_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_selections.type_distribution_by_filter(_saved(spark, data_dir), _cat(spark, data_dir))


def type_shares_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_selections.type_shares_by_filter(_saved(spark, data_dir), _cat(spark, data_dir))


def kpi_summary_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_selections.kpi_summary_by_filter(_saved(spark, data_dir), _cat(spark, data_dir))


def comparison_reports_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_selections.comparison_reports_by_filter(_saved(spark, data_dir), _cat(spark, data_dir))


def search_match_counts_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_selections.search_match_counts_by_filter(_saved(spark, data_dir), _cat(spark, data_dir))


def _report_invalid_terms(saved: DataFrame) -> None:
    for row in saved_selections.invalid_search_selections(saved).toLocalIterator():
        log.warning("saved selection %s has an invalid search pattern %r", row.filter_id, row.search_term)


def search_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved selection's searched, sorted listing; logs selections with invalid terms."""
    saved = _saved(spark, data_dir)
    _report_invalid_terms(saved)
    return saved_selections.search_listing(saved, _cat(spark, data_dir))


# Approximate counts ---------------------------------------------------------------------

def approx_country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_country_count(_cat(spark, data_dir))


def approx_countries_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_countries_per_year(_cat(spark, data_dir))


# Delivered files and streams ------------------------------------------------------------

def read_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.read_catalog_csv(read_table(spark, data_dir, "catalog_files"))


def _stream_source(data_dir: str, name: str) -> str:
    """A pattern for the stored table ``name``: streams take a single file only by a pattern."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def catalog_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files delivered since the last run into this source's stored catalog and return it."""
    kept = job_folder(spark, "catalog_csv_ingest", data_dir)
    source = _stream_source(data_dir, "catalog_files")
    ingest.ingest_catalog_files(spark, source, f"{kept}/table", f"{kept}/checkpoint").awaitTermination()
    return read_cleaned_catalog(spark, f"{kept}/table")


def catalog_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw records new since the last run into this source's stored catalog and return it."""
    kept = job_folder(spark, "catalog_stream_ingest", data_dir)
    source = _stream_source(data_dir, "catalog_raw")
    ingest.ingest_catalog_stream(spark, source, f"{kept}/table", f"{kept}/checkpoint").awaitTermination()
    return read_cleaned_catalog(spark, f"{kept}/table")


def _merged_deliveries(spark: SparkSession, data_dir: str, job: str) -> str:
    """Merge files delivered since the last run of ``job``, log what was set aside, and return the job's folder."""
    kept = job_folder(spark, job, data_dir)
    merging.merge_deliveries(spark, _stream_source(data_dir, "catalog_deliveries"), kept).awaitTermination()
    reasons = merging.rejected_deliveries(spark, kept).groupBy("reason").agg(F.count_distinct("file_name").alias("files"), F.count("record").alias("records"))
    for row in reasons.orderBy(F.desc("files"), "reason").limit(REASONS_LOGGED).collect():
        log.warning("set aside in %d files (%d single records): %s", row.files, row.records, row.reason)
    return kept


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring this source's current catalog up to date with the files delivered since the last run and return it."""
    return merging.merged_titles(spark, _merged_deliveries(spark, data_dir, "merge_deliveries"))


def live_catalog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the title totals per year, type, country and rating up to date and return them."""
    return merging.catalog_totals(spark, _merged_deliveries(spark, data_dir, "live_catalog_totals"))


def titles_per_year_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the yearly running counts up to date with the raw records and return them."""
    kept = job_folder(spark, "titles_per_year_stream", data_dir)
    source = _stream_source(data_dir, "catalog_raw")
    running_counts.titles_per_year_stream(spark, source, f"{kept}/table", f"{kept}/checkpoint").awaitTermination()
    return running_counts.latest_counts(spark, f"{kept}/table", ["catalog_year"])


def genre_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the genre running counts up to date with the raw records and return them."""
    kept = job_folder(spark, "genre_counts_stream", data_dir)
    source = _stream_source(data_dir, "catalog_raw")
    running_counts.genre_counts_stream(spark, source, f"{kept}/table", f"{kept}/checkpoint").awaitTermination()
    return running_counts.latest_counts(spark, f"{kept}/table", ["genre"])


def selection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match raw records new since the last run with the saved selections and return all alerts; logs invalid terms."""
    kept, saved = job_folder(spark, "selection_alerts", data_dir), _saved(spark, data_dir)
    _report_invalid_terms(saved)
    alerts.watch_selections(spark, _stream_source(data_dir, "catalog_raw"), saved, kept).awaitTermination()
    return alerts.selection_alerts(spark, kept)


# Whole dashboards -----------------------------------------------------------------------

def open_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every section of the opening dashboard as (section, payload) rows."""
    return dashboard.payload_rows(dashboard.open_dashboard(_cat(spark, data_dir), keep=True))


def filtered_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard section for every saved selection as (filter_id, section, payload)."""
    sections = dashboard.filtered_dashboard(_saved(spark, data_dir), _cat(spark, data_dir))
    return dashboard.payload_rows(sections, keys=("filter_id",))
