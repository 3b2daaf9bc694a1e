"""Distributed row numbering: equal to a sort in Python, even with one very large group."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.ordering import number_rows


@pytest.mark.parametrize("most", [0, 100_000])
def test_number_rows_with_a_hot_group(spark, monkeypatch, most):
    monkeypatch.setattr("marquee.operators.ordering.MOST_BROADCAST_RUNS", most)
    rng = random.Random(7)
    # Made up for the test: group 0 holds half of all rows; values repeat to force ties.
    data = [(0 if i % 2 == 0 else rng.randrange(1, 40), rng.randrange(0, 50), rng.choice(["a", "b", None]))
            for i in range(6000)]
    df = spark.createDataFrame(data, "g int, v int, s string").repartition(13)
    got = number_rows(df, [F.col("v").desc_nulls_last(), F.col("s").asc_nulls_last()], groups=["g"])
    got = sorted((r.g, r.position, r.v, r.s) for r in got.collect())
    want = []
    for g in sorted({d[0] for d in data}):
        rows = [d for d in data if d[0] == g]
        rows.sort(key=lambda d: (d[2] is None, d[2] or ""))
        rows.sort(key=lambda d: -d[1])
        want += [(g, i, v, s) for i, (_, v, s) in enumerate(rows, start=1)]
    assert got == sorted(want)


def test_number_rows_without_groups(spark):
    df = spark.range(0, 5000, numPartitions=9).withColumn("k", (F.col("id") * 7919) % 1000)
    got = number_rows(df, [F.col("k").asc(), F.col("id").asc()])
    positions = {r.id: r.position for r in got.collect()}
    want = sorted(range(5000), key=lambda i: ((i * 7919) % 1000, i))
    assert [positions[i] for i in want] == list(range(1, 5001))


def test_number_rows_without_reuse_and_with_a_column_outside_the_keys(spark):
    setting = "spark.sql.exchange.reuse"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        df = spark.range(0, 300_000, numPartitions=7).select((F.col("id") * 7919 % 300_007).alias("k"), F.rand(1).alias("other"))
        got = number_rows(df, [F.col("k").asc()])
        ordered = got.agg(F.count_distinct("position"), F.max("position"), F.min("position")).first()
        assert tuple(ordered) == (300_000, 300_000, 1)
        assert got.where("position = 1").first().k == 0
    finally:
        spark.conf.set(setting, before)
