"""Toxicity of texts, after restoring disguised words by a noisy-channel decoder.

A disguised word (``1d10t``, ``i.d.i.o.t``, ``idiooot``) is a lattice: every character may
stand for a letter, for itself, or for nothing. The likeliest reading under a character model
of the corpus restores it. Word shapes learned from labelled documents then mark words, and a
text is scored by how many of its words are marked and how surely.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.labelled_sample import held_out, labelled_sample

#: Letters a sign can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}

#: Signs that people put between letters.
SEPARATORS = ".-_*~' "

#: Log chances of the channel: a letter seen as a lookalike, a letter repeated, a separator added.
DISGUISED, REPEATED, SEPARATED = -1.5, -1.0, -0.5

#: Signs of the character model: a to z, any other letter, and the edge of a word.
_SIGNS = 28
_EDGE, _OTHER = 27, 26
_SIGN_OF_BYTE = np.full(256, _EDGE, np.int64)
_SIGN_OF_BYTE[97:123] = np.arange(26)
_SIGN_OF_BYTE[65:91] = np.arange(26)
_SIGN_OF_BYTE[128:] = _OTHER

#: Words that may be disguised have a letter, and a lookalike, a separator or a letter twice running.
_LETTER = regex.compile(r"\p{L}")
_DISGUISED = regex.compile(r"[0-9@$!|+(*.\-_~']|(\p{L})\1")

#: Words spelled out with spaces, lookalikes included, and a quicker test that most texts fail.
_SPELLED = regex.compile(r"(?<!\S)[\p{L}0-9@$!|+(*](?: [\p{L}0-9@$!|+(*]){3,}(?!\S)")
_MAY_SPELL = regex.compile(r" \S \S ")

#: Stretched runs of one sign; words need at most two of a letter, and four of a lookalike.
_STRETCHED = regex.compile(r"(.)\1{2,}")

#: Signs around a word that are not part of it.
_AROUND = ".,;:?!\"'()[]#%&$*"

#: Longer words are restored in parts of this length, each of which overlaps the next by half.
_PART = 40

#: Share of a text's words at which a shape counts in full; passing mentions count less.
DENSE = 0.005

#: Score of any text if no word shape tells toxic documents apart.
BASE_SCORE = 0.02

#: Distinct words a Python worker remembers the evidence of.
_REMEMBERED = 800_000


def character_model(documents: DataFrame) -> np.ndarray:
    """Log chances of each letter after the two before it, counted over every whole text.

    Tasks count letter triples of their own texts; Spark adds them up, so that at most one row
    for each of the 28 x 28 x 28 triples comes back, whatever the number of documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(_SIGNS**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                signs = _SIGN_OF_BYTE[np.frombuffer(b" " + (text or "").encode("utf-8", "replace") + b" ", np.uint8)]
                if len(signs) > 2:
                    totals += np.bincount((signs[:-2] * _SIGNS + signs[1:-1]) * _SIGNS + signs[2:], minlength=_SIGNS**3)
        seen = np.flatnonzero(totals)
        yield pd.DataFrame({"triple": seen, "n": totals[seen]})

    parts = documents.select("text").mapInPandas(count, "triple long, n long")
    rows = parts.groupBy("triple").agg(F.sum("n").alias("n")).collect()
    totals = np.full(_SIGNS**3, 0.5)
    for triple, n in rows:
        totals[triple] += n
    table = totals.reshape(_SIGNS, _SIGNS, _SIGNS)
    return np.log(table / table.sum(axis=2, keepdims=True))


@cache
def _channel(shown: str) -> tuple[list[tuple[int, str, float]], set[str], bool]:
    """The letters a sign may stand for, with their costs; the same as a set; and whether it may stand for nothing."""
    sign = ord(shown) - 97 if "a" <= shown <= "z" else _OTHER if shown.isalpha() else None
    options = [] if sign is None else [(sign, shown, 0.0)]
    options += [(ord(c) - 97, c, DISGUISED) for c in LOOKALIKES.get(shown, "")]
    return options, {c for _, c, _ in options}, shown in SEPARATORS or not options


def restore(word: str, model: list) -> str:
    """The likeliest reading of a disguised word (Viterbi over its character lattice).

    A state is the last two letters of the reading. ``model`` is the nested list form of
    ``character_model``.
    """
    states = {(_EDGE, _EDGE): (0.0, "")}
    for shown in word.lower():
        options, letters, silent = _channel(shown)
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for state, (score, text) in states.items():
            a, b = state
            chances = model[a][b]
            for sign, letter, cost in options:
                total = score + cost + chances[sign]
                if (b, sign) not in after or total > after[b, sign][0]:
                    after[b, sign] = (total, text + letter)
            if silent or text[-1:] in letters:
                total = score + (SEPARATED if silent else REPEATED)
                if state not in after or total > after[state][0]:
                    after[state] = (total, text)
        states = after
    ended = ((score + model[a][b][_EDGE], text) for (a, b), (score, text) in states.items())
    return max(ended, default=(0.0, word))[1]


class ShapeFinder:
    """Tells which disguised words may have a reading with one of some shapes, without restoring them.

    Every letter of every shape is a bit, set while a reading may have come that far. A sign
    moves bits on if it may stand for the next letter, and leaves those where it may add nothing.
    """

    def __init__(self, shapes: Iterable[str]) -> None:
        self.places: list[tuple[str, bool]] = []  # the letter that leads here, and whether any sign may follow
        self.begin = self.end = 0
        for shape in shapes:
            self.begin |= 1 << len(self.places)
            self.places += [("", shape[0] != "^"), *((c, False) for c in shape.strip("^$"))]
            self.places[-1] = (self.places[-1][0], self.places[-1][1] or shape[-1] != "$")
            self.end |= 1 << len(self.places) - 1
        self.masks: dict[str, tuple[int, int]] = {}

    def _masks(self, shown: str) -> tuple[int, int]:
        _, letters, silent = _channel(shown)
        move = sum(1 << i for i, (c, _) in enumerate(self.places) if c in letters)
        stay = sum(1 << i for i, (c, free) in enumerate(self.places) if free or silent or c in letters)
        return self.masks.setdefault(shown, (move, stay))

    def may_find(self, word: str) -> bool:
        at = self.begin
        for shown in word.lower():
            move, stay = self.masks.get(shown) or self._masks(shown)
            at = at << 1 & move | at & stay
        return at & self.end != 0


def parts(word: str) -> list[str]:
    """A word or, if it is long even without its stretched runs, overlapping parts that cover it."""
    if len(word) > _PART:
        word = _STRETCHED.sub(lambda m: m[0][: 2 if m[1].isalpha() else 4], word)
    return [word[at : at + _PART] for at in range(0, max(1, len(word) - _PART // 2), _PART // 2)]


def shapes(word: str) -> list[str]:
    """A word itself, its beginnings and its endings of three to seven letters."""
    n = min(7, len(word) - 1)
    return [f"^{word}$", *(f"^{word[:k]}" for k in range(3, n + 1)), *(f"{word[-k:]}$" for k in range(3, n + 1))]


@dataclass
class ToxicityModel:
    """Word shapes that mark toxic texts, what marks are worth, and the restorer's model.

    ``marks`` gives for each shape the log odds that a text which has it at all is toxic.
    ``worth`` is a logistic model over ``signs``.
    """

    marks: dict[str, float]
    letters: list
    worth: np.ndarray = field(default_factory=lambda: np.array([np.log(BASE_SCORE / (1 - BASE_SCORE)), 0.0, 0.0]))
    _known: dict[str, float | None] = field(default_factory=dict)
    _finder: ShapeFinder | None = None

    def words(self, text: str) -> Counter[str]:
        """The words of a text in lower case, counted; letters set apart by spaces are one word."""
        out = Counter(text.lower().split())
        if _MAY_SPELL.search(text):
            out.update(m[0].lower() for m in _SPELLED.finditer(text) if _LETTER.search(m[0]))
        return out

    def readings(self, word: str, finder: ShapeFinder | None = None) -> list[str]:
        """A word without the signs around it and, if it may be disguised, its restored forms.

        An exclamation mark at the end can be a letter or not, so both are tried. With a
        ``finder``, forms that cannot have its shapes are left out.
        """
        out = [word.strip(_AROUND)]
        whole = word.replace(" ", "").lstrip(".,;:?\"'").rstrip(".,;:?\"'")
        for shown in {whole, whole.strip("!")}:
            if " " in word or _DISGUISED.search(shown) and _LETTER.search(shown):
                out += [restore(part, self.letters) for part in parts(shown) if finder is None or finder.may_find(part)]
        return out

    def surest_mark(self, word: str) -> float | None:
        """The highest of the marks that a word has, if any."""
        self._finder = self._finder or ShapeFinder(self.marks)
        found = (self.marks[s] for reading in self.readings(word, self._finder) for s in shapes(reading) if s in self.marks)
        return max(found, default=None)

    def signs(self, text: str | None) -> tuple[float, float, float]:
        """One, how densely marked words stand in the text, and the log odds of its surest mark."""
        known = self._known
        if len(known) > _REMEMBERED:
            known.clear()
        words = self.words(text or "")
        for word in words:
            if word not in known:
                known[word] = self.surest_mark(word)
        marked = {word: known[word] for word in words if known[word] is not None}
        share = sum(words[word] for word in marked) / max(1, words.total())
        return 1.0, float(np.log1p(share / DENSE)), max(marked.values(), default=0.0)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.worth @ self.signs(text))))


def learn_shapes(sample: list[tuple[str, int]], letters: list, cover: int = 4) -> ToxicityModel:
    """Choose word shapes that mark toxic documents, one after another, and weigh them.

    A shape counts in a document by its share of the words, in full from ``DENSE`` on. Each next
    shape is the one that counts most in toxic documents not yet covered ``cover`` times, less
    what it counts in clean ones; of equals the longest. Its words are then explained and speak
    for no other shape. A shape counts by the distinct words it follows if they are fewer, so
    that what a group of copies shares by chance counts little. It must count so much more in
    toxic documents that hardly any of all shapes would do so by chance.
    """
    model = ToxicityModel({}, letters)
    readings = cache(model.readings)
    shapes_of = lambda word: {s for reading in readings(word) for s in shapes(reading)}
    clean: Counter[str] = Counter()
    clean_documents: Counter[str] = Counter()
    places: dict[str, dict[int, float]] = defaultdict(dict)
    contexts: dict[str, set[str]] = defaultdict(set)
    toxic = 0
    for text, target in sample:
        words = model.words(text)
        total = words.total()
        strength = {word: min(1.0, n / total / DENSE) for word, n in words.items()}
        if not target:
            clean.update(strength)
            clean_documents.update(words.keys())
            continue
        shown = text.lower().split()
        before = dict.fromkeys(words, "") | dict(zip(shown, ["", *shown], strict=False))
        for word, previous in before.items():
            places[word][toxic] = strength[word]
            contexts[word].add(previous)
        toxic += 1
    members: dict[str, set[str]] = defaultdict(set)
    for word in places:
        for shape in shapes_of(word) if len(word) > 2 else ():
            members[shape].add(word)
    spoiled, mentioned = Counter(), Counter()
    for word, n in clean.items():
        for shape in shapes_of(word) & members.keys():
            spoiled[shape] += n
            mentioned[shape] += clean_documents[word]

    covered = np.zeros(toxic, np.int64)
    share = min(0.9, (toxic + 1) / (len(sample) + 2))
    doubt = np.log((len(members) + 1) / 0.1)

    def count(shape: str) -> float:
        """How much a shape counts in toxic documents, or 0 if that may be chance."""
        most = sum(len(places[word]) for word in members[shape])
        if most < max(spoiled[shape], -doubt / np.log(share)):  # too few, however they count
            return 0.0
        found: Counter[int] = Counter()
        for word in members[shape]:
            found.update(places[word])
        n = sum(min(1.0, strength) for document, strength in found.items() if covered[document] < cover)
        n = min(n, len(set().union(*(contexts[word] for word in members[shape]))))
        part = n / (n + spoiled[shape]) if n else 0.0
        if n < 3 or part < max(0.5, share):
            return 0.0
        other = (1 - part) * np.log((1 - part) / (1 - share)) if part < 1 else 0.0
        return n if (n + spoiled[shape]) * (part * np.log(part / share) + other) >= doubt else 0.0

    open_shapes = {shape: n - spoiled[shape] for shape in members if (n := count(shape))}
    while open_shapes:
        # Counts only fall, so the best is found once none that was higher before beats it.
        best, most = "", 0.0
        for shape in sorted(open_shapes, key=lambda s: (-open_shapes[s], -len(s), s)):
            if open_shapes[shape] < most:
                break
            now = count(shape)
            if not now:
                del open_shapes[shape]
                continue
            open_shapes[shape] = now = now - spoiled[shape]
            if (now, len(shape)) > (most, len(best)):
                best, most = shape, now
        if not best:
            break
        words = members[best].copy()
        found = list(set().union(*(places[word] for word in words)))
        model.marks[best] = float(np.log((len(found) + 0.5) / (mentioned[best] + 0.5)))
        covered[found] += 1
        del open_shapes[best]
        for word in words:
            for shape in shapes_of(word):
                members[shape].discard(word)
    if model.marks:
        signs = np.array([model.signs(text) for text, _ in sample])
        model.worth = fit_logistic(signs, np.array([target for _, target in sample], float))
    return model


def fit_logistic(signs: np.ndarray, targets: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights of a logistic model with a small penalty on their squares (Newton's method)."""
    weights = np.zeros(signs.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-signs @ weights))
        slope = signs.T @ (chance - targets) + ridge * weights
        bend = (signs * (chance * (1 - chance))[:, None]).T @ signs + ridge * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Fit on up to ``per_class`` documents of each label in ``labels.toxic``, a bounded sample.

    The character model is counted over all of ``documents``.
    """
    letters = character_model(documents).tolist()
    rows = labelled_sample(documents, labels, "toxic", per_class).collect()
    return learn_shapes(sorted((r.text or "", r.target) for r in rows), letters)


def toxicity_scores(documents: DataFrame, labels: DataFrame, per_class: int = 2000, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``documents``.

    Whole texts are read, disguised words included. Null and empty texts get the base score of
    a text without evidence, as does every text if no labelled document is toxic.
    """
    model = fit_toxicity(documents, labels, per_class)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
