"""Physical plans: no Python in the hot path, pruned scans, pushed filters, broadcast joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import sql
from marquee.plans import jobs

PLANNED = sorted(set(sql.names()) - {"catalog_stream_ingest", "titles_per_year_stream", "genre_counts_stream", "sort_titles"})


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_evaluation(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(jobs.title_count(spark, small_dir))
    assert "ReadSchema: struct<date_added:string,year_added:string>" in text


def test_filter_reaches_the_scan(spark, small_dir):
    text = plan(jobs.filter_type(spark, small_dir))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,TV Show)]" in text


def test_saved_selections_join_by_broadcast(spark, small_dir):
    text = plan(jobs.titles_per_year_by_filter(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_listing_sorts_by_range(spark, small_dir):
    df = jobs.sort_titles(spark, small_dir)
    text = plan(df)
    # No window runs over the listing's rows: their counts were summed up beforehand.
    assert "Window [" not in text
    # Counts and numbered rows read one stored result, which is sorted only once.
    assert text.count("Scan ExistingRDD") == 2 and "rangepartitioning" not in text
    # The sort spread the listing over several tasks, each with a run of positions of its own.
    parts = df.groupBy(F.spark_partition_id().alias("part")).agg(F.min("position").alias("low"), F.max("position").alias("high"))
    runs = sorted((r.low, r.high) for r in parts.collect())
    assert len(runs) > 1 and all(a[1] + 1 == b[0] for a, b in zip(runs, runs[1:], strict=False))
