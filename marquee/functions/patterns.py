"""Search patterns: case-insensitive regular expressions with Python-like defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex flags: i ignores case, U makes case folding and classes such as \d and \w follow
# Unicode, d makes only \n a line end, so a dot matches anything but a newline.
SEARCH_FLAGS = "(?iUd)"


def case_insensitive(term: Column) -> Column:
    """The search term as a pattern that ignores case by simple Unicode case mapping."""
    return F.concat(F.lit(SEARCH_FLAGS), term)


def is_valid_pattern(term: Column) -> Column:
    """True when the term compiles as a search pattern, false when it does not.

    Compiles on the executors through ``try_reflect``, which yields NULL on an exception.
    """
    compiled = F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), case_insensitive(term)
    )
    return compiled.isNotNull()
