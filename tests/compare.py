"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime
import decimal
import math


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def same_rows(got, want) -> bool:
    a = sorted((tuple(normalise(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(normalise(v) for v in r) for r in want), key=_key)
    return a == b
