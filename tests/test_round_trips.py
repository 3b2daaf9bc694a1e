"""Exact round trips: records written as CSV read back unchanged; dashboard sections agree."""

from __future__ import annotations

import csv
import io
import json

from marquee.operators import comparison
from marquee.operators.cleaning import prepare_catalog
from marquee.plans import dashboard, jobs
from marquee.sources.csv_files import CATALOG_COLUMNS, MISSING_TOKENS, read_catalog_csv
from marquee.sources.tables import read_table
from tests.compare import same_rows

NAMES = [name for name, _ in CATALOG_COLUMNS]


def as_csv(rows, header, crlf=False, bom=False):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n" if crlf else "\n")
    writer.writerow(header)
    for r in rows:
        writer.writerow(["" if r[h] is None else r[h] for h in header])
    return ("\ufeff" if bom else "") + out.getvalue()


def test_csv_round_trip(spark, small_dir):
    raw = read_table(spark, small_dir, "catalog_raw").select(*NAMES)
    rows = [r.asDict() for r in raw.collect()]
    # Three deliveries of the same records with different line ends, marks and column orders.
    shuffled = ["show_id"] + sorted(NAMES[1:], reverse=True)
    bodies = [
        ("a.csv", as_csv(rows[: len(rows) // 2], NAMES)),
        ("b.csv", as_csv(rows[len(rows) // 2:], shuffled, crlf=True, bom=True)),
    ]
    files = spark.createDataFrame(bodies, "file_name string, body string")
    got = read_catalog_csv(files).collect()

    def missing(v):
        return v is None or (isinstance(v, str) and (v == "" or v in MISSING_TOKENS))

    want = [tuple(None if missing(r[n]) else r[n] for n in NAMES) for r in rows]
    assert same_rows(got, want)


def test_csv_ingest_job_matches_batch_reading(spark, small_dir):
    files = read_table(spark, small_dir, "catalog_files")
    want = prepare_catalog(read_catalog_csv(files))
    got = jobs.catalog_csv_ingest(spark, small_dir)
    assert got.columns == want.columns
    assert same_rows(got.collect(), want.collect())


def test_stream_ingest_job_matches_cleaning(spark, small_dir):
    got = jobs.catalog_stream_ingest(spark, small_dir)
    want = prepare_catalog(read_table(spark, small_dir, "catalog_raw"))
    assert same_rows(got.collect(), want.collect())


def sections(df):
    out = {}
    for r in df.collect():
        payload = json.loads(r.payload)
        if "filter_id" in df.columns:
            payload["filter_id"] = r.filter_id
        out.setdefault(r.section, []).append(payload)
    return out


def test_open_dashboard_sections_agree(spark, small_dir):
    cat = prepare_catalog(read_table(spark, small_dir, "catalog_raw"))
    got = sections(dashboard.payload_rows(dashboard.open_dashboard(cat, keep=True)))
    kpis = {(p["metric"], p["selected"], p["overall"]) for p in got["kpis"]}
    assert kpis == {(r.metric, r.selected, r.overall) for r in comparison.kpi_summary(cat).collect()}
    sel_count = got["listing_count"][0]["titles"]
    assert sel_count == len(got["listing"]) == sum(p["titles"] for p in got["titles_per_year"])
    assert len(got["comparison"]) == 1 and got["comparison"][0]["selected_titles"] == sel_count
    years = {p["catalog_year"]: p["titles"] for p in got["titles_per_year"]}
    assert got["peak_year"][0]["titles"] == max(years.values())


def test_filtered_dashboard_sections_agree(spark, small_dir):
    cat = prepare_catalog(read_table(spark, small_dir, "catalog_raw"))
    saved = read_table(spark, small_dir, "saved_filters")
    got = sections(dashboard.payload_rows(dashboard.filtered_dashboard(saved, cat), keys=("filter_id",)))
    assert len(got["leaders"]) == len(got["type_shares"]) == saved.count()
    assert len(got["kpis"]) == 4 * saved.count()
    titles = {p["filter_id"]: p["selected"] for p in got["kpis"] if p["metric"] == "titles"}
    per_year = {}
    for p in got["titles_per_year"]:
        per_year[p["filter_id"]] = per_year.get(p["filter_id"], 0) + p["titles"]
    assert all(per_year.get(f, 0) == n for f, n in titles.items())
    reports = {p["filter_id"] for p in got["comparison"]}
    assert reports == {f for f, n in titles.items() if n > 0}
