"""Structured Streaming jobs: cleaned-catalog ingest and running counts."""

from marquee.streaming.ingest import ingest_catalog_files, ingest_catalog_stream
from marquee.streaming.running_counts import genre_counts_stream, latest_counts, titles_per_year_stream

__all__ = [
    "genre_counts_stream",
    "ingest_catalog_files",
    "ingest_catalog_stream",
    "latest_counts",
    "titles_per_year_stream",
]
