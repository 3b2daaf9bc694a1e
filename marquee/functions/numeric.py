"""Rounding and number parsing that match the dashboard's displayed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, optionally padded.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def staged(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` in one projection, so later steps refer to them by name.

    Rounding refers to its argument several times; computing the argument first keeps each
    expression small, and Catalyst does not merge the steps back when that would repeat work.
    """
    return df.withColumns(columns)


def round1n(name: str) -> Column:
    """Column ``name`` times 10, rounded half to even, divided by 10 (6.25 gives 6.2).

    This is how a whole column of shares or a mean is rounded. ``+ 0.0`` turns -0.0 into 0.0.
    """
    return F.expr(f"rint(`{name}` * 10.0) / 10.0 + 0.0")


def round1(name: str) -> Column:
    """Column ``name`` rounded by its exact binary value to one decimal, exact halves to even.

    This is Python's ``round(x, 1)``: 0.15 gives 0.1 and 2.45 gives 2.5, because the doubles
    nearest those decimals lie just below and just above the half. ``s = x * 10`` can land on
    an exact half only through rounding, so the exact error of that product decides the side.
    The value is referred to by name: compute it in an earlier step (see ``staged``).
    """
    x = f"`{name}`"
    s = f"({x} * 10.0)"
    half = f"({s} - floor({s}) = 0.5)"
    err = f"({x} * 2.0 - ({s} - {x} * 8.0))"
    return F.expr(
        f"CASE WHEN {half} AND {err} > 0 THEN CAST(ceil({s}) AS DOUBLE) "
        f"WHEN {half} AND {err} < 0 THEN CAST(floor({s}) AS DOUBLE) "
        f"ELSE rint({s}) END / 10.0 + 0.0"
    )


def year_from_text(c: Column) -> Column:
    """Read text as a decimal number and truncate it toward zero to an int year.

    Junk, empty text, NaN, infinities and out-of-range values give NULL.
    """
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double").try_cast("int"))
