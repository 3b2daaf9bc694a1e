"""Parsing free-text dates into timestamps without a time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import strip

# Accepted layouts of a title's added date, tried in this order; the first that matches the
# whole stripped text wins. Month names are English. Each layout comes with the shape of text
# it can match, so text of another shape is never handed to the parser.
DATE_LAYOUTS = (
    ("yyyy-M-d", r"\d{4}-\d{1,2}-\d{1,2}"),
    ("yyyy-M-d HH:mm:ss", r"\d{4}-\d{1,2}-\d{1,2} \d{2}:\d{2}:\d{2}"),
    ("yyyy-M-d'T'HH:mm:ss", r"\d{4}-\d{1,2}-\d{1,2}T\d{2}:\d{2}:\d{2}"),
    ("MMMM d, yyyy", r"[A-Za-z]+ \d{1,2}, \d{4}"),
    ("MMM d, yyyy", r"[A-Za-z]+ \d{1,2}, \d{4}"),
    ("M/d/yyyy", r"\d{1,2}/\d{1,2}/\d{4}"),
)


def _layout(layout: str | tuple[str, str]) -> tuple[str, str | None]:
    return (layout, None) if isinstance(layout, str) else layout


def parse_timestamp(
    text: Column, layouts: Sequence[str | tuple[str, str]] = DATE_LAYOUTS, stripped: bool = False
) -> Column:
    """Parse stripped text with the first matching layout into ``timestamp_ntz``.

    Text that fits no layout, impossible dates (February 30) and two-digit years give NULL.
    A layout is a datetime pattern, optionally paired with a regular expression of the text
    it can match; the cheap shape test keeps failing parse attempts (which are costly) to
    text that looks right but is not a real date. ``try_to_timestamp`` decides whether a
    layout fits; ``to_timestamp_ntz`` then reads the wall-clock value, so the result does not
    depend on the session time zone. Pass ``stripped=True`` for text already stripped.
    """
    s = text if stripped else strip(text)
    parsed = []
    for layout in layouts:
        fmt, shape = _layout(layout)
        fits = F.try_to_timestamp(s, F.lit(fmt)).isNotNull()
        if shape is not None:
            fits = s.rlike(f"^{shape}$") & fits
        parsed.append(F.when(fits, F.to_timestamp_ntz(s, F.lit(fmt))))
    return F.coalesce(*parsed)
