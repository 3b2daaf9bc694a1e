"""Audits of filters and sources, and near-duplicate vectors, against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from marquee.llm.filter_audit import filter_interactions
from marquee.llm.source_divergence import share, source_divergence, terms
from marquee.llm.vector_dedup import near_duplicate_vectors, tables_for

#: Columns that documents may have besides the known ones, named like columns used inside.
EXTRA = "part string, failed string, digest string, n string, term string, block string, node string"
DOCUMENTS = f"doc_id long, text string, lang string, source string, {EXTRA}"


def document(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, *["x"] * 7)


def corpus():
    """Documents that fail every mix of filters, made up for the test, with nulls and repeated texts."""
    draw = random.Random(3)
    rows = [document(1, None), document(2, ""), document(3, " \n"), document(None, "", None), document(4, "É" * 20), document(5, "ABC $", "fr")]
    for i in range(10, 90):
        words = [f"w{k}" for k in range(draw.choice([20, 99, 100, 140]))]
        words += words[: draw.choice([0, 30])] + ["LOUD"] * draw.choice([0, 60]) + ["#"] * draw.choice([0, 1])
        rows.append(document(i, "\x0b ".join(words), draw.choice(["en", "fr", "", None])))
    return rows + [document(r[0] + 1000, r[1], r[2]) for r in rows[10:40]] + [rows[20], rows[20]]


def failures(rows):
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and doc_id > first[text],
        }
        yield doc_id, lang or "", "".join(f for f in fails if fails[f])


def test_every_order_counts_what_each_filter_removes(spark):
    rows = corpus()
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 1100, 2)] + [(10, 1, None), (None, 1, 1)]
    marks = {}
    for doc_id, good, toxic in labels:
        old = marks.get(doc_id, (0, 0))
        marks[doc_id] = (max(old[0], good), max(old[1], toxic or 0))
    want, removed = {}, Counter()
    for doc_id, part, failed in failures(rows):
        good, toxic = (0, 0) if doc_id is None else marks.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order):
                fails, gone = letter in failed, any(f in failed for f in order[:step])
                counts = (not fails and not gone, fails and not gone, fails and gone, failed == letter, good * (fails and not gone), toxic * (fails and not gone))
                old = want.get((part, order, step + 1), (0,) * 6)
                want[part, order, step + 1] = tuple(a + b for a, b in zip(old, counts, strict=True))
                removed[part, letter] += fails and not gone
    documents = spark.createDataFrame(rows, DOCUMENTS)
    got = filter_interactions(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == 3 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_interactions(documents.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_terms_are_runs_of_letters():
    assert terms("It's ÉTÉ-Time\x00x_y3z\xa0ok".encode()) == [w.encode() for w in ("it", "s", "ÉtÉ", "time", "x", "y", "z\xa0ok")]
    count = np.array([0, 5, 7 * 10**13, 10**14])
    assert share(count, 10**14 + 1).tolist() == [int(c) * 10**9 // (10**14 + 1) for c in count]


def test_sources_differ_by_the_shares_of_their_terms(spark):
    draw = random.Random(4)
    rows = [document(i, " ".join(draw.choices(["red", "Green", "blue", f"own{i % 3}", "été"], k=draw.randint(0, 9))), draw.choice(["en", None]), f"s{i % 4}") for i in range(120)]
    rows += [document(500, None, "en", None), document(501, "1 2 3", "en", "numbers"), document(502, "few words", "de", "s1"), document(503, "", "de", "s2"), rows[0], rows[0]]
    got = {tuple(r) for r in source_divergence(spark.createDataFrame(rows, DOCUMENTS), min_docs=12, top=2).collect()}
    uses, holders = {}, {}
    for _, text, lang, source, *_ in rows:
        found = [t.decode() for t in terms((text or "").encode())]
        uses.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        holders.setdefault(lang or "", Counter()).update(set(found))
    want = set()
    for lang, sources in uses.items():
        kept = [t for t, n in holders[lang].items() if n >= 12]
        part = lambda counts: {t: 1 + 10**9 * (counts[t] + 5) // (sum(counts[k] for k in kept) + 5 * len(kept)) for t in kept}
        whole, shares = part(sum(sources.values(), Counter())), {s: part(c) for s, c in sources.items()}
        for s, own in shares.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), o) for o, other in shares.items() if o != s]
            typical = [(whole[t] - own[t], t) for t in kept if sources[s][t] and own[t] > whole[t]]
            for name, ranked in (("pair", sorted(pairs)), ("term", sorted(typical)[:2])):
                want |= {(lang, s, name, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    assert got == want and any(r[2] == "term" for r in got) and ("de", "s1", "pair", "s2", 0, 1) in got
    assert source_divergence(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_vectors_are_grouped_by_their_cosine(spark, monkeypatch):
    monkeypatch.setattr("marquee.llm.vector_dedup.PIECE", 40)  # so that large groups are cut into parts
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((30, 24))
    table = np.concatenate([centres, centres[:5].repeat(4, 0) + 0.15 * draw.standard_normal((20, 24)), centres[7] + 0.05 * draw.standard_normal((150, 24)), centres[[9] * 12] * 3])
    ids = draw.permutation(len(table)).tolist()
    rows = [(i, v.tolist(), "x", "y", "z") for i, v in zip(ids, table, strict=True)]
    rows[3] = (rows[3][0], (table[3] * 1e200).tolist(), "x", "y", "z")
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    vectors = spark.createDataFrame(rows + [(1000 + i, v, "x", "y", "z") for i, v in enumerate(odd)] + [(None, rows[0][1], "x", "y", "z")], "vec_id long, embedding array<double>, node string, codes string, copies string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(vectors, missed=1e-6).collect()}

    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    root = np.array(ids)
    for _ in ids:
        root = np.where(linked, root, len(ids)).min(axis=1)
    want = {i: (int(n) - 1, int(r), i == r) for i, n, r in zip(ids, linked.sum(axis=1), root, strict=True)}
    want |= {1000 + i: (0, 1000 + i, True) for i in range(6)} | {1006: (1, 1006, True), 1007: (1, 1006, False), None: (0, None, False)}
    assert got == want
    assert near_duplicate_vectors(vectors.limit(0)).count() == near_duplicate_vectors(vectors.where("vec_id = 1000")).count() - 1 == 0


def test_more_vectors_get_finer_buckets():
    few, many = tables_for(10**4, 0.9, 0.02), tables_for(10**8, 0.9, 0.02)
    assert few[0] < many[0] and few[1] < many[1]
