"""Reading delivered CSV files: compared with Python's csv module, plus hand-made files."""

from __future__ import annotations

import csv
import io
import os

import pytest

from marquee.sources.csv_files import CATALOG_COLUMNS, MISSING_TOKENS, missing_required_columns, read_catalog_csv, read_csv_folder
from marquee.sources.tables import read_table
from tests.compare import same_rows


def python_rows(file_name: str, body: str):
    """Brute-force reading of one file with the standard library."""
    text = body[1:] if body.startswith("\ufeff") else body
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r != [] and r != [""]]
    header, data = records[0], records[1:]
    out = []
    for rec in data:
        values = dict(zip(header, rec))
        row = []
        for name, dtype in CATALOG_COLUMNS:
            v = values.get(name)
            if v is not None and (v == "" or v in MISSING_TOKENS):
                v = None
            if v is not None and dtype != "string":
                v = int(v) if v.strip().lstrip("+-").isdigit() else None
            row.append(v)
        out.append(tuple(row))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_python_csv(spark, data_root, folder):
    files = read_table(spark, os.path.join(data_root, folder), "catalog_files")
    want = [r for f in files.collect() for r in python_rows(f.file_name, f.body)]
    got = read_catalog_csv(files).collect()
    assert len(got) == len(want)
    assert same_rows(got, want)


# Made-up deliveries: byte-order mark and CR LF line ends, a shuffled header, quoted commas,
# doubled quotes and a line break inside a field, missing-value tokens, a missing column.
FILES = [
    ("a.csv", "\ufeffshow_id,type,title,country,rating,listed_in\r\n"
              '1,Movie,"Hello, ""World""",India,PG,"Dramas, Comedies"\r\n'
              "2,TV Show,NA,,N/A,null\r\n"),
    ("b.csv", "show_id,listed_in,rating,country,type,title,description\n"
              '3,Dramas,R,Spain,Movie,Line,"two\nlines"\n'
              "4,,None,  Japan  ,Movie,  padded  ,\n"
              "\n"),
]


def test_hand_made_files(spark):
    files = spark.createDataFrame(FILES, "file_name string, body string")
    got = {r.show_id: r for r in read_catalog_csv(files, keep_source=True).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].title == 'Hello, "World"' and got[1].listed_in == "Dramas, Comedies"
    assert got[1].description is None and got[1].date_added is None
    assert got[2].title is None and got[2].country is None and got[2].rating is None
    assert got[2].listed_in is None
    assert got[3].description == "two\nlines" and got[3].type == "Movie"
    assert got[4].country == "  Japan  " and got[4].title == "  padded  "
    assert (got[3].file_name, got[3].record) == ("b.csv", 0)


def test_missing_required_columns(spark):
    files = spark.createDataFrame(
        [("x.csv", "show_id,type,country,listed_in\n1,Movie,India,Dramas\n")], "file_name string, body string"
    )
    assert missing_required_columns(files) == ["rating"]
    both = spark.createDataFrame(FILES, "file_name string, body string")
    assert missing_required_columns(both) == []


def test_folder_of_files(spark, scratch):
    for name, body in FILES:
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)
    got = read_catalog_csv(read_csv_folder(spark, scratch)).collect()
    assert sorted(r.show_id for r in got) == [1, 2, 3, 4]


def test_quotes_and_carriage_returns_inside_plain_fields(spark):
    # Made-up records: a quote that opens no field, a lone carriage return, text after a quoted
    # chunk, empty fields at both ends, and a quote that never closes.
    body = (
        'title,show_id,rating\r\nThe 7" single,1,PG\r\none\rtwo,2,R\n"a ""b"", c" d,3,\n,4,G\n\r\n'
        'say "hi, there",5\n"open,6\nend'
    )
    got = read_catalog_csv(spark.createDataFrame([("q.csv", body), ("none.csv", ""), ("null.csv", None)], "file_name string, body string"))
    want = {
        ('The 7" single', 1, "PG"), ("one\rtwo", 2, "R"), ('a "b", c d', 3, None), (None, 4, "G"),
        ('say "hi', None, "5"), ("open,6\nend", None, None),
    }
    assert {(r.title, r.show_id, r.rating) for r in got.collect()} == want
