"""Column expressions shared by the operators: whitespace stripping, rounding, dates, years."""

from marquee.functions.dates import DATE_LAYOUTS, parse_timestamp
from marquee.functions.numeric import round1, round1n, year_from_text
from marquee.functions.patterns import case_insensitive, is_valid_pattern
from marquee.functions.text import WHITESPACE, strip

__all__ = [
    "DATE_LAYOUTS",
    "WHITESPACE",
    "case_insensitive",
    "is_valid_pattern",
    "parse_timestamp",
    "round1",
    "round1n",
    "strip",
    "year_from_text",
]
