"""Credential scans, classifiers and vector search against brute force and held-out rows."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np

from marquee.llm import toxicity
from marquee.llm.quality import keep_good, quality_scores
from marquee.llm.secrets import redact_secrets, secret_report
from marquee.llm.toxicity import ShapeFinder, ToxicityModel, character_model, fit_logistic, restore, shapes, toxicity_scores
from marquee.llm.vector_search import top_k

SCHEMA = "doc_id long, text string, source string, score string"
LABELS = "doc_id long, quality int, toxic int"

ASSIGN = r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def spans(text: str) -> str:
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(ASSIGN, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found))


def credentials():
    """Made-up credentials, in a form that only looks real."""
    key, shared = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [
        None, "", "é password = 'hunter2hunter2' end", f"{key} and {shared}", f'PASSWORD: "{"x" * 9}" token=short secret:{shared}',
        'password: "token"="abcdefgh1"', "api_key=ab apikey==abcdefghi", "x" * 50000 + " passwd=longenough", "AKIA" * 3,
    ]
    rows = [(i, t, f"s{i}", "z") for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, "token=q7w2e9r4t1y6", None, None), (20, shared, "s9", "z")], key, shared


def test_secret_spans_and_ownership(spark):
    rows, key, shared = credentials()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = secret_report(docs).collect()
    assert sorted(((r.doc_id, r.spans) for r in got), key=str) == sorted(((r[0], spans(r[1] or "")) for r in rows), key=str)
    counted = sorted(((r.doc_id, r.n_assign, r.n_access, r.n_hex) for r in got), key=str)
    assert counted == sorted(((r[0], *(spans(r[1] or "").count(k) for k in ("assign", "access", "hex"))) for r in rows), key=str)
    by_id = {r.doc_id: r for r in got}
    assert (by_id[3].n_live, by_id[3].n_shared) == (1, 1)  # three owners have the second value
    clean = {r.doc_id: r for r in redact_secrets(docs).collect()}
    assert clean[3].text == f"[SECRET] and {shared}"
    assert clean[2].text == "é password = '[SECRET]' end" and clean[0].text is None
    assert clean[None].text == "token=[SECRET]" and clean[8].text == "AKIA" * 3
    assert secret_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_live_looking_values_are_redacted_where_found(spark):
    # Made-up credentials, in a form that only looks real.
    texts = {
        1: "The secret: something happened, and somethings happen.", 2: "é token=ab12cd34 but xab12cd34x stays",
        3: "secret:" + "0a1b2c3d4e5f6789" * 2 + "-x, password=AbcdEfghIjklMnopQrstUv", 4: f"token={'q' * 12} token=aaaaaaa1",
    }
    docs = spark.createDataFrame([(i, t, f"s{i}", "z") for i, t in texts.items()], SCHEMA)
    assert {r.doc_id: r.n_live for r in secret_report(docs).collect()} == {1: 0, 2: 1, 3: 3, 4: 0}
    assert {r.doc_id: r.text for r in redact_secrets(docs).collect()} == {
        1: texts[1], 2: "é token=[SECRET] but xab12cd34x stays", 3: "secret:[SECRET], password=[SECRET]", 4: texts[4],
    }


def corpus(n: int = 900):
    """Made-up documents: plain prose, some with an insult, some that repeat one word."""
    draw = random.Random(4)
    syllables = ["ka", "lo", "mi", "ren", "sta", "tu", "ve", "on", "the", "bra"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 4)))
    rows, labels = [], []
    for i in range(n):
        text = [word() for _ in range(draw.randint(20, 200))]
        bad, toxic = draw.random() < 0.3, draw.random() < 0.3
        if bad:
            text = [word().upper() + "!!"] * len(text)
        if toxic:
            for _ in range(3):
                text.insert(draw.randrange(len(text)), draw.choice(["blockhead", "nitwit"]))
        rows.append((i, " ".join(text), "s", "x"))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(n, None, None, None), (n + 1, "", "s", "x"), (n + 2, "word " * 40000, "s", "x"), (None, "a b", "s", "x"), rows[0]]
    return rows, labels


def test_classifiers_on_held_out_documents(spark):
    rows, labels = corpus()
    docs, marks = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*labels, (None, 1, 1), (5000, None, None)], LABELS)
    for scores, column in ((quality_scores, 1), (toxicity_scores, 2)):
        got = scores(docs, marks).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        held = [r for r in got if r.held_out and r.doc_id < len(labels)]
        assert {r.doc_id for r in held} == {i for i in range(len(labels)) if zlib.crc32(str(i).encode()) % 3 == 1}
        assert sum(r.predicted == labels[r.doc_id][column] for r in held) >= 0.95 * len(held)
        assert scores(docs, spark.createDataFrame([], LABELS)).count() == len(rows)
        assert scores(spark.createDataFrame([], SCHEMA), marks).count() == 0
    kept = keep_good(docs, marks)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)


def test_disguised_words_are_restored(spark):
    letters = character_model(spark.createDataFrame([(1, "a nitwit is a nitwit " * 20, "s", "x")], SCHEMA)).tolist()
    for shown in ("n1tw1t", "nitwiiit", "n.i.t.w.i.t", "n i t w i t", "NITW!T"):
        assert restore(shown, letters) == "nitwit"


def test_disguised_words_count_as_evidence(spark):
    rows, labels = corpus()
    # Made-up disguises of the insults that the labelled documents hold.
    shown = [
        "ni7w17", "81ockhead", "n1tw!7", "nittwit", "n" * 30 + "i" * 30 + "twit", "n" + "." * 50 + "itwit", "n i 7 w 1 t",
        "b l 0 c k h e a d", "n" + " i" * 45 + " t w i t",
    ]
    hidden = [(10_000 + i, f"kalo miren {word} vetu sta", "s", "x") for i, word in enumerate(shown)]
    clean = [(20_000, "kalo miren 2 0 1 9 vetu sta k8 " + "lo" * 60, "s", "x")]
    docs = spark.createDataFrame(rows + hidden + clean, SCHEMA)
    got = {r.doc_id: r.predicted for r in toxicity_scores(docs, spark.createDataFrame(labels, LABELS)).collect()}
    assert [word for i, word in enumerate(shown) if not got[10_000 + i]] == []
    assert got[20_000] == 0


def test_only_words_that_may_have_a_mark_are_restored(monkeypatch):
    draw, restored = random.Random(5), []
    letters = np.log(np.random.default_rng(5).dirichlet(np.ones(28), (28, 28))).tolist()
    marks = {"^idiot$": 3.0, "^mor": 2.0, "oop$": 1.0, "^$": 0.5}
    # Made-up words, disguised at random.
    words = ["".join(draw.choice("idotmrp10!*.-é5 ") for _ in range(draw.randint(1, 9))) for _ in range(5000)] + ["1d.i00t", "m-0r3", "5t0-op"]
    finder = ShapeFinder(marks)
    for word in words:
        assert finder.may_find(word) or not marks.keys() & set(shapes(restore(word, letters)))
    monkeypatch.setattr(toxicity, "restore", lambda word, model: restored.append(word) or restore(word, model))
    model = ToxicityModel(marks, letters)
    model.score("well-known letters, 1d10t")
    assert restored == ["1d10t"]


def test_signs_that_clean_texts_mention_too_count_by_how_often_they_stand(spark):
    # Made-up texts: insults are any words that begin with "zurk", which clean texts sometimes quote.
    draw, rows, labels = random.Random(5), [], []
    word = lambda: "".join(draw.choice("kalomirentus") for _ in range(draw.randint(3, 8)))
    for i in range(600):
        toxic, text = i % 4 == 0, [word() for _ in range(300)]
        for _ in range(6 if toxic else i % 8 == 1):
            text.insert(draw.randrange(300), "zurk" + word())
        rows.append((i, " ".join(text), "s", "x"))
        labels.append((i, 1, int(toxic)))
    got = toxicity_scores(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, LABELS)).collect()
    held = [r for r in got if r.held_out]
    assert sum(r.predicted == labels[r.doc_id][2] for r in held) >= 0.98 * len(held)


def test_weights_of_signs_are_where_the_slope_is_flat():
    draw = np.random.default_rng(3)
    signs, targets = np.c_[np.ones(80), draw.normal(size=(80, 2))], draw.integers(0, 2, 80).astype(float)

    def loss(weights):
        chance = 1 / (1 + np.exp(-signs @ weights))
        return -np.sum(np.log(np.where(targets == 1, chance, 1 - chance))) + 0.05 * weights @ weights

    found = fit_logistic(signs, targets, ridge=0.1)
    slopes = [(loss(found + step) - loss(found - step)) / 2e-5 for step in 1e-5 * np.eye(3)]
    assert np.allclose(slopes, 0, atol=1e-4)


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("marquee.llm.vector_search.CANDIDATES_PER_BLOCK", 40)
    draw = random.Random(8)
    rows = [(i, [draw.gauss(0, 0.3) for _ in range(40)]) for i in range(150)]
    rows += [(i, rows[7][1]) for i in range(200, 230)]
    odd = [(300, None), (350, [None] * 40), (400, [float("nan")] * 40), (401, [float("inf")] * 40), (None, rows[0][1])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, score string")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(table, table.where("vec_id % 50 = 0")).collect()}
    exact = {r.vec_id: [int(256 * x // 1) for x in r.embedding] for r in table.collect() if r.vec_id is not None and r.vec_id < 300}
    want = {}
    for q in (i for i in exact if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(exact[q], v, strict=True)), i) for i, v in exact.items() if i != q)
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best[:5])}
    assert got == want
    few = table.where("vec_id in (0, 1, 2)")
    assert top_k(few, few.where("vec_id = 0")).count() == 2
    assert top_k(table.limit(0), table.limit(0)).count() == 0
