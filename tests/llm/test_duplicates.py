"""Fingerprints, near-duplicate groups and repeated lines against brute force."""

from __future__ import annotations

import hashlib
import random

import xxhash

from marquee.llm.components import connected_components
from marquee.llm.fingerprints import edit_sensitivity, within_distance
from marquee.llm.line_dedup import _families, _line_sets, line_links, remove_repeated_lines, repeated_lines
from marquee.llm.simhash_dedup import fingerprint, keep_representatives, near_duplicates, near_links

SCHEMA = "doc_id long, text string, n_chars long, line string, component_id string"


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def groups(nodes, linked):
    """Smallest reachable node of each node, by repeated passes over all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("One  two\tTHREE four É five", "one", "a b", "x y z x y z x"):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text) == signed(want)
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n") == 0


def test_links_join_exactly_the_near_fingerprints(spark):
    draw = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(12):
            value = centre
            for bit in draw.sample(range(64), draw.randint(0, 5)):
                value ^= 1 << bit
            values.add(value)
    values = [signed(v) for v in values]
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    for distance in (1, 2, 3):
        close = lambda a, b, d=distance: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= d
        roots = {r.node: r.root for r in connected_components(near_links(prints, distance)).collect()}
        assert {v: roots.get(v, v) for v in values} == groups(values, close)
        found = {tuple(r) for r in within_distance(prints.limit(1000), prints, distance).collect()}
        assert found == {(a, b) for a in values for b in values if a != b and close(a, b)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "x long, y long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def sample():
    """Made-up documents: copies, near copies, none, repeated rows and a long one."""
    draw = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choice(words) for _ in range(300)) for _ in range(12)]
    texts += [texts[0], texts[0].replace("w1 ", "zz ", 1), texts[3].upper(), None, "", " ", "one", "long " * 30000]
    rows = [(i, t, len(t or ""), "l", "c") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, texts[5], 1, None, None)]


def test_near_duplicates_equal_brute_force(spark):
    rows = sample()
    prints = {r[0]: fingerprint(r[1]) for r in rows if r[0] is not None}
    want = groups(list(prints), lambda a, b: ((prints[a] ^ prints[b]) & ((1 << 64) - 1)).bit_count() <= 3)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert [r.component_id for r in got if r.doc_id is None] == [want[5]]
    kept = keep_representatives(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_edited_texts_and_likeness(spark):
    rows = sample()
    got = edit_sensitivity(spark.createDataFrame(rows, SCHEMA)).collect()
    order = sorted(((-1 if r[0] is None else r[0]), r[1] or "", r[0]) for r in rows)
    want = []
    for i, (_, text, doc_id) in enumerate(order):
        half = len(text) // 2
        edited = text[: len(text) - half] + order[(i + 1) % len(order)][1][:half]
        want.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((tuple(r)[:3] for r in got), key=str) == sorted(want, key=str)
    prints = {}
    for r in got:
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        prints.setdefault(r.doc_id, r.fingerprint)
    assert prints[0] == prints[12]
    assert sum(r.near_edited for r in got[:]) > sum(r.near_next for r in got)
    assert edit_sensitivity(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ranges_meet_at_their_ends(spark, monkeypatch):
    monkeypatch.setattr("marquee.llm.fingerprints.ROWS_PER_RANGE", 7)
    rows = [(i * i, f"text {i} of many", None, "l", "c") for i in range(100)]
    got = {r.doc_id: r.edited_sha256 for r in edit_sensitivity(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (doc_id, text, *_) in enumerate(rows):
        edited = text[: len(text) - len(text) // 2] + rows[(i + 1) % 100][1][: len(text) // 2]
        assert got[doc_id] == hashlib.sha256(edited.encode()).hexdigest()


def test_repeated_lines_equal_brute_force(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(60)]
    lines = [[draw.choice(words) for _ in range(draw.randint(1, 25))] for _ in range(60)]
    rows = []
    for i in range(40):
        own = []
        for _ in range(draw.randint(0, 6)):
            line = draw.choice(lines).copy()
            if draw.random() < 0.4:
                line[draw.randrange(len(line))] = draw.choice(words)
            own.append("  ".join(line))
        rows.append((i, "\n".join(own), 1, "l", "c"))
    rows += [(41, None, None, None, None), (42, "", 0, "l", "c"), (None, rows[0][1], 1, "l", "c")]
    seen, want = [], {}
    for doc_id, text, *_ in rows[:-1]:
        kept = []
        for line in (text or "").split("\n"):
            tokens = set(line.split())
            if not tokens or not any(len(tokens & s) >= 0.8 * len(tokens | s) for s in seen):
                kept.append(line)
            seen.append(tokens)
        want[doc_id] = None if text is None else "\n".join(kept)
    want[None] = rows[0][1]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = remove_repeated_lines(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_line_links_equal_brute_force(spark, monkeypatch):
    """Among the made-up lines are a family of near copies, in several blocks, and one that many documents have."""
    monkeypatch.setattr("marquee.llm.line_dedup.BLOCK", 7)
    draw = random.Random(6)
    words = [f"w{i}" for i in range(80)]
    bases = [[draw.choice(words) for _ in range(draw.randint(1, 30))] for _ in range(50)]
    rows = []
    for i in range(50):
        own = [draw.choice(bases).copy() for _ in range(draw.randint(0, 3))]
        for line in own:
            if draw.random() < 0.6:
                line[draw.randrange(len(line))] = draw.choice(words)
        rows.append((i, "\n".join(map(" ".join, own)), 1, "l", "c"))
    rows += [(50, None, None, None, None), (51, "\n only here", 0, "l", "c")]
    family = [f"f{i}" for i in range(40)]
    for i in range(60, 100):
        line = [w if draw.random() > 0.08 else f"own{draw.randrange(99)}" for w in family]
        rows.append((i, " ".join(line) + "\nshared by many" * (i % 2), 1, "l", "c"))
    lines = [(r[0], set(line.split())) for r in rows for line in (r[1] or "").split("\n") if line.strip()]
    links = [(a, b) for i, (a, s) in enumerate(lines) for j, (b, t) in enumerate(lines) if i != j and len(s & t) >= 0.8 * len(s | t)]
    classes = groups([r[0] for r in rows], lambda a, b: (a, b) in links)
    docs = spark.createDataFrame([*rows, (None, rows[0][1], 1, "l", "c")], SCHEMA)
    got = {r.doc_id: r for r in line_links(docs).collect()}
    assert {i: (r.class_id, r.n_links) for i, r in got.items()} == {
        None: (None, 0), **{r[0]: (classes[r[0]], sum(a == r[0] for a, _ in links)) for r in rows}
    }
    assert len(set(classes.values())) > 3
    gone = {r.doc_id: sorted(r.lines) for r in repeated_lines(docs.where("doc_id is not null")).collect()}
    assert {i: r.lines for i, r in got.items() if r.lines} == gone
    assert line_links(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_copies_find_their_family(spark):
    """Made-up lines: 600 copies of one, each with two words of its own. Those without a family meet all others one by one."""
    draw, rows = random.Random(3), []
    for i in range(600):
        own = draw.sample(range(50), 2)
        rows.append((i, " ".join(f"own{i}x{k}" if k in own else f"f{k}" for k in range(50)), 1, "l", "c"))
    sets = _line_sets(spark.createDataFrame(rows, SCHEMA))
    assert _families(sets.checkpoint(), 0.8).count() > 0.98 * sets.count()


def test_words_of_very_long_lines_are_known(spark):
    """A made-up line of more than a megabyte has the words of a short one, and one long word stands in two lines."""
    long = "y" * (1 << 20) + "z"
    texts = ["a b c d e", "a b c d e " * 120000, f"p {long}", f"{long}  p", f"{long[:-1]} p"]
    docs = spark.createDataFrame([(i, t, len(t), "l", "c") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in repeated_lines(docs).collect()} == {1, 3}


def test_short_lines_are_removed_too(spark):
    texts = ["All rights reserved.\n\nno no no no no no", "All rights reserved.\n\nown", "no no no no no no\n中文没有空格\na b c d e", "中文没有空格\nb c d e"]
    docs = spark.createDataFrame([(i, t, len(t), "l", "c") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "\nown", 2: "中文没有空格\na b c d e", 3: ""}
