"""Token counts, segmentation and packing against the tokenizer libraries and brute force."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marquee.llm.byte_pairs import BytePairEncoder, slices
from marquee.llm.packing import Capacity, best_fit, pack_documents
from marquee.llm.quality import passages
from marquee.llm.segmentation import SPACE, PieceLattice, segment
from marquee.llm.token_counts import token_counts

SCHEMA = "doc_id long, text string, n_tokens string, piece string"


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def lattice():
    return PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def odd_texts() -> list[str | None]:
    """Made-up texts: none, white space only, runs, special strings, many scripts, a very long one."""
    draw = random.Random(3)
    letters = "abcdeing 'streéßΣİ 12\n\t\x1c\x85　!?#-ﬁ½中😀thth"
    mixed = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 50))) for _ in range(400)]
    return [None, "", " \n ", "a<|endoftext|>b", "!" * 3000, "ha" * 900, "aaaa" * 50, "The end. " * 3000, *mixed, "twice", "twice"]


def test_encoder_equals_library(word_file):
    texts = [t or "" for t in odd_texts()]
    want = [e.ids for e in Tokenizer.from_file(word_file).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in BytePairEncoder(word_file).encode(texts)] == want


def test_memory_does_not_grow_with_the_batch():
    texts = pa.array(["made up " * 12_500] * 200)
    tracemalloc.start()
    assert sum(len(text) for run in slices(texts) for text in run) == 20_000_000
    runs = tracemalloc.get_traced_memory()[1]
    assert sum(len(x) for x, _ in passages(text.as_py() for text in texts)) == 200 * 98
    both = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert runs < 4_000_000 and both < 60_000_000


def test_token_counts(spark, word_file):
    rows = [(i, t, "x", "y") for i, t in enumerate(odd_texts())] + [(None, "no id", None, None)] * 2
    got = sorted(map(tuple, token_counts(spark.createDataFrame(rows, SCHEMA), word_file).collect()), key=str)
    library = Tokenizer.from_file(word_file)
    want = []
    for i, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((i, len((text or "").encode()), n, n > 2048))
    assert got == sorted(want, key=str)
    assert token_counts(spark.createDataFrame([], SCHEMA), word_file).count() == 0


def test_packing_places_every_token_once(spark, word_file):
    rows = [(i, t, "x", "y") for i, t in enumerate(odd_texts())] + [(None, None, None, None)]
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA), word_file).collect()
    library = Tokenizer.from_file(word_file)
    want = []
    for i, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 2048):
            part = np.array(ids[k : k + 2048], "<u4")
            want.append((i, k // 2048, k, len(part), zlib.crc32(part.tobytes())))
    assert sorted((tuple(r)[:5] for r in packed), key=str) == sorted(want, key=str)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-sum(r.length for r in packed) // 2048) + 1
    assert pack_documents(spark.createDataFrame([], SCHEMA), word_file).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    limit = Capacity(tokens=100, documents=3, attention=6000, weights=(1, 1, 1), rule=rule)
    lengths = lengths[lengths**2 <= limit.attention]
    bins, _ = best_fit(lengths, limit)
    for b in set(bins.tolist()):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 6000


def test_exact_fit_beats_near_fit():
    bins, _ = best_fit(np.array([1500, 753, 752, 543]), Capacity())
    assert bins.tolist() == [0, 1, 1, 1]


def all_segmentations(lattice: PieceLattice, word: str):
    for k in range(len(word)):
        for cuts in combinations(range(1, len(word)), k):
            edges = [0, *cuts, len(word)]
            parts = [word[a:b] for a, b in zip(edges, edges[1:], strict=False)]
            if all(p in lattice.pieces for p in parts):
                yield sum(lattice.pieces[p][0] for p in parts)


def test_best_paths_equal_enumeration(lattice):
    for word in ("▁the", "▁hello", "▁segment", "▁aaaa", "▁12ab"):
        want = sorted(all_segmentations(lattice, word), reverse=True)[:5]
        assert [s for s, _ in lattice.paths(word, 5)] == pytest.approx(want)


def test_remembered_words_equal_the_two_best_paths(lattice):
    for word in ("▁the", "▁unbelievable", "▁aaaaaaaa", "▁", "▁▁▁x", "▁中😀é", "▁" + "ab" * 3000):
        lattice._learn({word})
        score, ids, margin = lattice._best[word]
        first, *second = lattice.paths(word, 2)
        assert score == pytest.approx(first[0])
        assert lattice.decode([lattice.bytes[32], *np.frombuffer(ids, "<i4").tolist()]) == word.replace(SPACE, " ")
        assert margin == (pytest.approx(first[0] - second[0][0], abs=1e-6) if second else float("inf"))


def test_words_learned_together_equal_words_learned_alone(lattice, monkeypatch):
    """Made-up words, some with characters that no piece has; only the few longest are cut one by one."""
    draw, alone = random.Random(8), []
    words = {SPACE + "".join(draw.choice("abethinrsé½中😀​,.1") for _ in range(draw.randint(0, 30))) for _ in range(3000)}
    words |= {SPACE + "ab" * 3000, SPACE * 5}
    want = {}
    for word in words:
        lattice._learn_word(word)
        want[word] = lattice._best.pop(word)
    forward = lattice._forward
    monkeypatch.setattr(lattice, "_forward", lambda word: alone.append(word) or forward(word))
    lattice._learn(words)
    assert {w: lattice._best[w] for w in words} == want
    assert len(alone) < 32


def test_next_best_texts_equal_search_over_the_whole_text(lattice):
    for text in ("the cat is here", "in the end of it", "a  b"):
        whole = lattice.paths(SPACE + text.replace(" ", SPACE), 4)
        score, ids, others = lattice.encode(text, 4)
        assert [score, *(s for s, _ in others)] == pytest.approx([s for s, _ in whole])
        best = np.frombuffer(ids, "<i4").tolist()
        for _, changes in others:
            changed = best.copy()
            for at, length, new in reversed(changes):
                changed[at : at + length] = new
            assert lattice.decode(changed) == text


def test_segmentation_round_trip(spark, lattice):
    rows = [(i, t, "x", "y") for i, t in enumerate(odd_texts())]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = segment(spark.createDataFrame(rows, SCHEMA), path).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.restored and lattice.decode(r.ids) == (rows[r.doc_id][1] or "") and r.n_pieces == len(r.ids)
    assert segment(spark.createDataFrame([], SCHEMA), path).count() == 0
