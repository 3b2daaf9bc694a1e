"""Where catalog records come from: stored tables and delivered CSV files."""

from marquee.sources.csv_files import (
    CATALOG_COLUMNS,
    MISSING_TOKENS,
    missing_required_columns,
    read_catalog_csv,
    read_csv_folder,
)
from marquee.sources.tables import read_cleaned_catalog, read_table

__all__ = [
    "CATALOG_COLUMNS",
    "MISSING_TOKENS",
    "missing_required_columns",
    "read_catalog_csv",
    "read_cleaned_catalog",
    "read_csv_folder",
    "read_table",
]
