"""Byte-pair encoding of whole texts, many words at a time.

A tokenizer file whose pre-tokenizer drops white space encodes every white-space-delimited
chunk on its own. So each distinct chunk is encoded once and looked up afterwards. The
distinct chunks are merged together as ragged arrays: in every round each sequence applies its
own lowest-ranked pair.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

#: Distinct chunks a Python worker remembers before it starts afresh (about 200 MB).
REMEMBERED_CHUNKS = 800_000

#: Characters ``str.split`` takes as white space though Unicode's White_Space does not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")
_NO_RANK = np.iinfo(np.int32).max

#: Slots of the table that finds a pair's rank, as a power of two, and its hash multiplier.
_SLOT_BITS, _MULTIPLIER = 20, np.uint64(0x9E3779B97F4A7C15)


def _byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 itself, others from U+0100 on."""
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in kept else next(spare)) for b in range(256)]


class BytePairEncoder:
    """Encodes texts as the tokenizer file at ``path`` does, without added special tokens.

    The file must hold a byte-level BPE whose words end in a suffix and whose pre-tokenizer
    keeps only what a pattern matches; anything else raises ``ValueError``.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        suffix = model.get("end_of_word_suffix")
        names = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        if (model["type"], [s["type"] for s in steps], names) != (
            "BPE", ["Split", "ByteLevel"], ["NFC", "Replace", "Lowercase"]
        ) or not suffix or not steps[0]["invert"] or steps[0]["behavior"] != "Removed":
            raise ValueError(f"{path} is not a word-wise byte-level BPE tokenizer")
        vocabulary = model["vocab"]
        letters = _byte_characters()
        self._inner = np.array([vocabulary[c] for c in letters], np.int64)
        self._last = np.array([vocabulary[c + suffix] for c in letters], np.int64)
        self._word = regex.compile(steps[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._base = 1 + max(chain(vocabulary.values(), self._special.values()))
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        table = np.array([(vocabulary[a] * self._base + vocabulary[b], vocabulary[a + b]) for a, b in pairs], np.int64)
        self._pairs, self._merged = table[:, 0], table[:, 1]
        slot = self._slot(self._pairs)
        self._table = np.zeros(1 << _SLOT_BITS, np.int32)
        self._table[slot] = np.arange(len(table))
        crowded = np.flatnonzero(self._table[slot] != np.arange(len(table)))
        self._crowded = crowded[np.argsort(self._pairs[crowded])]
        self._lone = self._word.findall("word") == ["word"]
        self._known: dict[str, bytes] = {}

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return ((key.view(np.uint64) * _MULTIPLIER) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Each pair's place in the list of merges. Pairs that share a slot are searched for."""
        key = left * self._base + right
        at = self._table[self._slot(key)]
        rank = np.where(self._pairs[at] == key, at, _NO_RANK)
        if len(self._crowded):
            rest = np.flatnonzero(rank == _NO_RANK)
            pairs = self._pairs[self._crowded]
            near = np.minimum(np.searchsorted(pairs, key[rest]), len(pairs) - 1)
            same = pairs[near] == key[rest]
            rank[rest[same]] = self._crowded[near[same]]
        return rank

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids (little-endian, 32 bits), given its bytes; no word may be empty.

        All symbols lie in one array, words one after another. A round finds each word's
        lowest-ranked pair and merges all its occurrences, or only the first where the new
        symbol would open a pair of a still lower rank. Finished words leave the array.
        """
        out = [b""] * len(words)
        size = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        ids = self._inner[raw]
        ends = np.cumsum(size) - 1
        ids[ends] = self._last[raw[ends]]
        names = np.arange(len(words))
        while len(names):
            starts = np.cumsum(size) - size
            rank = np.full(len(ids), _NO_RANK, np.int32)
            rank[:-1] = self._rank(ids[:-1], ids[1:])
            rank[starts + size - 1] = _NO_RANK
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == _NO_RANK
            if done.any():
                keep = np.repeat(~done, size)
                ready, end = ids[~keep].astype("<u4").tobytes(), np.cumsum(size[done]) * 4
                for name, a, b in zip(names[done].tolist(), [0, *end.tolist()], end.tolist(), strict=False):
                    out[name] = ready[a:b]
                ids, rank = ids[keep], rank[keep]
                names, size, lowest = names[~done], size[~done], lowest[~done]
                if not len(names):
                    break
                starts = np.cumsum(size) - size
            word = np.repeat(np.arange(len(names)), size)
            hit = np.flatnonzero(rank == lowest[word])
            hit = hit[self._alternate(hit)]
            made = self._merged[lowest[word[hit]]]
            many = np.bincount(word[hit], minlength=len(names)) > 1
            if many.any():
                hit, made = self._in_order(ids, word, hit, made, lowest, many)
            ids[hit] = made
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            ids = ids[keep]
            size = size - np.bincount(word[hit], minlength=len(names))
        return out

    @staticmethod
    def _alternate(hit: np.ndarray) -> np.ndarray:
        """Of pairs that overlap in a run (a a a), every second one counts, from the left."""
        first = np.ones(len(hit), bool)
        first[1:] = np.diff(hit) != 1
        opened = np.flatnonzero(first)
        return (np.arange(len(hit)) - np.repeat(opened, np.diff(np.append(opened, len(hit))))) % 2 == 0

    def _in_order(self, ids, word, hit, made, lowest, many):
        """Keep only the first of several merges where it could change what merges next."""
        before, after = np.maximum(hit - 1, 0), np.minimum(hit + 2, len(ids) - 1)
        current = lowest[word[hit]]
        sooner = np.zeros(len(hit), bool)
        inside = (hit > 0) & (word[before] == word[hit])
        sooner |= inside & (self._rank(ids[before], made) < current)
        inside = (hit + 2 < len(ids)) & (word[after] == word[hit])
        sooner |= inside & (self._rank(made, ids[after]) < current)
        sooner |= self._rank(made, made) < current
        risky = np.bincount(word[hit], weights=sooner, minlength=len(many)) > 0
        leftmost = np.ones(len(hit), bool)
        leftmost[1:] = word[hit[1:]] != word[hit[:-1]]
        keep = leftmost | ~(risky & many)[word[hit]]
        return hit[keep], made[keep]

    def _pieces(self, chunk: str) -> list[bytes | int]:
        """The words of a chunk as bytes, and the ids of special strings in it."""
        if self._lone and chunk.isascii() and chunk.isalpha():
            return [chunk.lower().encode()]
        parts = self._split.split(chunk) if self._split else [chunk]
        out: list[bytes | int] = []
        for part in parts:
            if part in self._special:
                out.append(self._special[part])
            elif part:
                # Characters are lowered one by one: a final capital sigma becomes a plain one.
                text = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out.extend(w.encode("utf-8", "replace") for w in self._word.findall(text))
        return out

    def _learn(self, chunks: list[str]) -> None:
        pieces = [self._pieces(c) for c in chunks]
        words = list({w for p in pieces for w in p if isinstance(w, bytes)})
        ids: dict[bytes | int, bytes] = dict(zip(words, self.merge(words), strict=True)) if words else {}
        ids |= {i: i.to_bytes(4, "little") for i in self._special.values()}
        for chunk, parts in zip(chunks, pieces, strict=True):
            self._known[chunk] = ids[parts[0]] if len(parts) == 1 else b"".join([ids[p] for p in parts])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; a null text has none."""
        chunks = [
            [] if not t else _WHITE_SPACE.split(t) if _SEPARATORS.search(t) else t.split() for t in texts
        ]
        if len(self._known) > REMEMBERED_CHUNKS:
            self._known.clear()
        new = set().union(*chunks).difference(self._known)
        if new:
            self._learn(list(new))
        known = self._known.__getitem__
        return [b"".join(map(known, c)) for c in chunks]


_encoders: dict[str, BytePairEncoder] = {}


def encoder(path: str) -> BytePairEncoder:
    """The encoder of a tokenizer file, built once for each Python worker."""
    if path not in _encoders:
        _encoders[path] = BytePairEncoder(path)
    return _encoders[path]


def slices(texts: pa.Array, characters: int = 1_000_000) -> Iterator[list[str | None]]:
    """Cut a batch into runs of whole texts of about ``characters`` each, to bound memory.

    Only the texts of one run are Python strings at a time.
    """
    run, held = [], 0
    for text in texts:
        run.append(text.as_py())
        held += len(run[-1] or "")
        if held >= characters:
            yield run
            run, held = [], 0
    if run:
        yield run
