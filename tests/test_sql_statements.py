"""Every query with a DuckDB statement returns the rows that statement states."""

from __future__ import annotations

import os

import duckdb
import pytest

from marquee.operators import sql
from marquee.plans import jobs
from tests.compare import same_rows

TABLES = ("catalog_raw", "saved_filters", "catalog_files")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_statement(spark, tables, name):
    folder, con = tables
    result = con.execute(sql.statement(name))
    columns = [d[0] for d in result.description]
    want = result.fetchall()
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == columns
    assert same_rows(df.collect(), want)
