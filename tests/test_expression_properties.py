"""Column expressions agree with their Python definitions on generated values."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.numeric import round1, round1n, year_from_text
from marquee.functions.text import WHITESPACE, strip

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60))
def test_round1_is_python_round(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round1("x")).collect()]
    assert got == [round(x, 1) + 0.0 for x in xs]


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60))
def test_round1n_is_rint_of_tenfold(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round1n("x")).collect()]
    assert got == [round(x * 10.0) / 10.0 + 0.0 for x in xs]


_pieces = st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("ab ,Éé夜")), max_size=12)


@SETTINGS
@given(st.lists(_pieces, min_size=1, max_size=40))
def test_strip_is_python_strip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strip(F.col("t"))).collect()]
    assert got == [t.strip() for t in texts]


_numbers = st.one_of(
    st.integers(min_value=-3000, max_value=3000).map(str),
    st.floats(min_value=-3000, max_value=3000, allow_nan=False).map(repr),
    st.text(alphabet="0123456789.eE+- abl", max_size=8),
)


def python_year(text):
    try:
        value = float(text)
    except ValueError:
        return None
    if math.isinf(value) or math.isnan(value) or "_" in text or text.strip().lower() in ("inf", "nan"):
        return None
    return int(value)


@SETTINGS
@given(st.lists(_numbers, min_size=1, max_size=40))
def test_year_text_is_truncated_number(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(year_from_text(F.col("t"))).collect()]
    assert got == [python_year(t) for t in texts]
