"""Operators that return documents keep every column, whatever its name."""

from __future__ import annotations

from marquee.llm.line_dedup import remove_repeated_lines
from marquee.llm.quality import keep_good, quality_scores
from marquee.llm.secrets import redact_secrets, secret_report
from marquee.llm.simhash_dedup import keep_representatives
from marquee.llm.toxicity import toxicity_scores
from tests.llm.test_scans import LABELS, corpus

#: Names that the operators might use for columns of their own.
NAMES = (
    "target", "lines", "_lines", "_spans", "quality_score", "_id", "_hash", "_kept", "candidates", "live", "alone", "hash", "key", "row",
    "print", "component_id", "line", "first", "owner", "repository", "_matches0", "held_out", "predicted",
)


def test_columns_of_any_name_come_back(spark):
    rows, labels = corpus()
    # A made-up credential that stands in the text twice, and a line that repeats.
    rows = [r for r in rows if r[1] is None or len(r[1]) < 10_000][:150] + [(9000 + i, "kalo miren vetu sta kalo\ntoken=q7w2e9r4t1y6 q7w2e9r4t1y6", "s", "x") for i in range(2)]
    extra = ", ".join(f"{name} string" for name in NAMES)
    documents = spark.createDataFrame([(*r[:3], len(r[1] or ""), *(f"{name} of {r[0]}" for name in NAMES)) for r in rows], f"doc_id long, text string, source string, n_chars long, {extra}")
    marks = spark.createDataFrame(labels, LABELS)
    stages = {
        "quality": lambda d: keep_good(d, marks), "lines": remove_repeated_lines, "groups": keep_representatives, "secrets": redact_secrets,
    }
    for name, stage in stages.items():
        kept = stage(documents).collect()
        assert kept and all(r[n] == f"{n} of {r.doc_id}" for r in kept for n in NAMES), name
        assert all(r.n_chars == len(r.text or "") for r in kept), name
    for scores in (quality_scores, toxicity_scores):
        assert scores(documents, marks).count() == len(rows)
    report = {r.doc_id: r for r in secret_report(documents).collect()}[9000]
    assert (report.spans, report.n_live) == ("assign:25:43,alone:44:56", 1)
    clean = {r.doc_id: r.text for r in redact_secrets(documents).collect()}
    assert clean[9001].endswith("\ntoken=[SECRET] [SECRET]")
