"""The best segmentations of texts into the pieces of a SentencePiece vocabulary, and back."""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heappop, heappush, nsmallest
from math import inf
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from marquee.llm.byte_pairs import slices

SPACE = "▁"

#: Distinct words a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000

#: Words are learned together, so many at a time, up to the length that at least ``FEWEST_TOGETHER`` of them have.
WORDS_TOGETHER, FEWEST_TOGETHER = 50_000, 32

_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")

CHANGE = "struct<at:int,length:int,ids:array<int>>"
RESULT = f"doc_id long, n_pieces int, score double, ids array<int>, others array<struct<score:double,changes:array<{CHANGE}>>>, restored boolean"
_OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


class PieceLattice:
    """All ways to cut a text into pieces, ranked by the sum of the pieces' scores.

    Characters without a piece are spelled in bytes, at a cost below that of any piece. Pieces
    hold white space only at their start, so each word has a lattice of its own.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.texts[i][3:-1], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {self.texts[i]: (model.get_score(i), (i,)) for i in plain}
        #: Every start of a piece; those that are no piece themselves have None.
        self.starts = dict.fromkeys(t[:k] for t in self.pieces for k in range(1, len(t))) | self.pieces
        self.unknown = min((s for s, _ in self.pieces.values() if s > -1e8), default=0.0) - 10
        self.raw = [bytes([int(t[3:-1], 16)]) if model.is_byte(i) else t.replace(SPACE, " ").encode() for i, t in enumerate(self.texts)]
        self._best: dict[str, tuple[float, bytes, float]] = {}
        self._index_starts()

    def _index_starts(self) -> None:
        """Number all starts of pieces, to extend many of them by one character at once.

        The empty start is 0. ``_steps`` holds the number of a start and the next character in
        order, ``_leads_to`` the number of the start that the two make.
        """
        number = {"": 0} | {t: i for i, t in enumerate(self.starts, 1)}
        steps = np.array([number[t[:-1]] << 21 | ord(t[-1]) for t in self.starts], np.int64)
        order = np.argsort(steps)
        self._steps, self._leads_to = steps[order], order + 1
        self._start_score = np.array([-inf, *(p[0] if p else -inf for p in self.starts.values())])
        self._start_id = np.array([-1, *(p[1][0] if p else -1 for p in self.starts.values())], np.int32)

    def _forward(self, word: str) -> tuple[list[float], list[list[tuple[float, int, tuple[int, ...]]]]]:
        """The best score up to every position (Viterbi), and the pieces that end there."""
        size, starts = len(word), self.starts
        best = [0.0] + [-inf] * size
        ending: list[list[tuple[float, int, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            so_far = best[start]
            if word[start] not in self.pieces:
                ending[start + 1].append((self.unknown, start, self._spelled(word[start])))
                best[start + 1] = max(best[start + 1], so_far + self.unknown)
            for end in range(start + 1, size + 1):
                piece = starts.get(word[start:end], ())
                if piece:
                    score = piece[0]
                    ending[end].append((score, start, piece[1]))
                    if so_far + score > best[end]:
                        best[end] = so_far + score
                elif piece is not None:
                    break
        return best, ending

    def paths(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word with their scores, best first.

        A forward pass finds the best score up to every position. The search then goes backward
        from the end and always extends what can still score highest; since the forward scores
        say exactly how well the rest can be done, paths complete in order.
        """
        size = len(word)
        best, ending = self._forward(word)
        found: list[tuple[float, tuple[int, ...]]] = []
        queue: list = [(-best[size], 0, size, 0.0, None)]
        made = 0
        while queue and len(found) < n:
            bound, _, at, score, chain = heappop(queue)
            if at == 0:
                ids: list[int] = []
                while chain:
                    ids += chain[0]
                    chain = chain[1]
                found.append((-bound, tuple(ids)))
                continue
            for more, start, piece in ending[at]:
                made += 1
                total = score + more
                heappush(queue, (-(total + best[start]), -made, start, total, (piece, chain)))
        return found

    def _learn(self, words: set[str]) -> None:
        """Remember each word's best segmentation and how much less the second best scores.

        The second best leaves the best path once, where that costs least, so the first two
        results of the search can be read off the best path without a queue. The few longest
        words are cut one by one, all others together.
        """
        ranked = sorted(words, key=len, reverse=True)
        longest = len(ranked[FEWEST_TOGETHER - 1]) if len(ranked) >= FEWEST_TOGETHER else 0
        alone = next((i for i, w in enumerate(ranked) if len(w) <= longest), len(ranked))
        for word in ranked[:alone]:
            self._learn_word(word)
        for at in range(alone, len(ranked), WORDS_TOGETHER):
            self._learn_together(ranked[at : at + WORDS_TOGETHER])

    def _learn_word(self, word: str) -> None:
        best, ending = self._forward(word)
        at, margin, pieces = len(word), inf, []
        while at:
            ways = [best[start] + score for score, start, _ in ending[at]]
            chosen = ways.index(best[at])
            if len(ways) > 1:
                ways[chosen] = -inf
                margin = min(margin, best[at] - max(ways))
            _, at, piece = ending[at][chosen]
            pieces.append(piece)
        ids = [i for piece in reversed(pieces) for i in piece]
        self._best[word] = (best[-1], pack(f"<{len(ids)}i", *ids), margin)

    def _learn_together(self, words: list[str]) -> None:
        """``_learn_word`` for many words, the longest first: one pass over places cuts them all.

        For every place of every word the two best ways to get there are kept, with the length
        and the id of the last piece of the best. A character to be spelled has the id -1 - code.
        """
        size = np.fromiter(map(len, words), np.int64, len(words))
        longest = int(size[0])
        chars = np.zeros((longest, len(words)), np.int64)
        filled = np.arange(longest)[:, None] < size
        chars.T[filled.T] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        best = np.full((longest + 1, len(words)), -inf)
        best[0] = 0
        second = np.full_like(best, -inf)
        last, length = np.zeros(best.shape, np.int32), np.zeros(best.shape, np.int32)

        def arrive(end: int, who: np.ndarray, score: np.ndarray, ids: np.ndarray, taken: int) -> None:
            before = best[end, who]
            better = score > before
            second[end, who] = np.maximum(second[end, who], np.where(better, before, score))
            won = who[better]
            best[end, won], last[end, won], length[end, won] = score[better], ids[better], taken

        for start in range(longest):
            who = np.arange(np.count_nonzero(filled[start]))
            reached = np.zeros(len(who), np.int64)
            for end in range(start + 1, longest + 1):
                step = reached << 21 | chars[end - 1, who]
                at = np.minimum(np.searchsorted(self._steps, step), len(self._steps) - 1)
                known = self._steps[at] == step
                after = self._leads_to[at]
                score = np.where(known, self._start_score[after], -inf)
                piece = score > -inf
                if end == start + 1 and not piece.all():
                    spelled = who[~piece]
                    arrive(end, spelled, best[start, spelled] + self.unknown, -1 - chars[start, spelled], 1)
                arrive(end, who[piece], best[start, who[piece]] + score[piece], self._start_id[after[piece]], end - start)
                who, reached = who[known], after[known]
                if not len(who):
                    break
        column = np.arange(len(words))
        total, margin, at = best[size, column], np.full(len(words), inf), size.copy()
        ids, used = np.zeros((longest, len(words)), np.int32), np.zeros(len(words), np.int64)
        while len(column):
            margin[column] = np.minimum(margin[column], best[at, column] - second[at, column])
            used[column] += 1
            ids[longest - used[column], column] = last[at, column]
            at = at - length[at, column]
            column, at = column[at > 0], at[at > 0]
        in_use = np.arange(longest)[:, None] >= longest - used
        flat, ends = ids.T[in_use.T], np.cumsum(used)
        packed, odd = flat.astype("<i4").tobytes(), np.logical_or.reduceat(flat < 0, ends - used)
        for word, score, a, b, spare in zip(words, total.tolist(), (4 * (ends - used)).tolist(), (4 * ends).tolist(), margin.tolist(), strict=True):
            self._best[word] = (score, packed[a:b], spare)
        for i in np.flatnonzero(odd).tolist():
            own = [k for j in flat[ends[i] - used[i] : ends[i]].tolist() for k in ((j,) if j >= 0 else self._spelled(chr(-1 - j)))]
            self._best[words[i]] = (float(total[i]), pack(f"<{len(own)}i", *own), float(margin[i]))

    def _spelled(self, character: str) -> tuple[int, ...]:
        return tuple(self.bytes[b] for b in character.encode("utf-8", "replace"))

    @staticmethod
    def words(text: str) -> list[str]:
        return _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str, n: int = 1) -> tuple[float, bytes, list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]:
        """The best segmentation's score and ids, and what the next ``n - 1`` best change in it.

        A change ``(at, length, ids)`` replaces so many ids of the best from a place on. The next
        best segmentations differ from the best only in words where that costs least.
        """
        return next(self.encode_all([text], n))

    def encode_all(self, texts: list[str], n: int = 1) -> Iterator[tuple[float, bytes, list]]:
        """``encode`` for each of several texts, whose new words are learned together."""
        words = list(map(self.words, texts))
        if len(self._best) > REMEMBERED_WORDS:
            self._best.clear()
        self._learn(set().union(*words).difference(self._best))
        return (self._join(own, n) for own in words)

    def _join(self, words: list[str], n: int) -> tuple[float, bytes, list]:
        known = list(map(self._best.__getitem__, words))
        total, ids = sum([k[0] for k in known]), b"".join([k[1] for k in known])
        if n < 2:
            return total, ids, []
        cheapest = nsmallest(n - 1, ((k[2], i) for i, k in enumerate(known) if k[2] < inf))
        options: list[tuple[float, tuple]] = [(0.0, ())]
        for _, i in cheapest:
            score, best, _ = known[i]
            ways = [(score, ()), *[w for w in self.paths(words[i], n) if pack(f"<{len(w[1])}i", *w[1]) != best][: n - 1]]
            merged = [(loss + ways[0][0] - score, (*changes, *([(i, way)] if k else []))) for loss, changes in options for k, (score, way) in enumerate(ways)]
            options = nsmallest(n, merged, key=lambda o: o[0])
        starts = {i: sum([len(k[1]) for k in known[:i]]) // 4 for _, i in cheapest}
        others = [(total - loss, sorted((starts[i], len(known[i][1]) // 4, way) for i, way in changes)) for loss, changes in options[1:]]
        return total, ids, others

    def decode(self, ids) -> str:
        """The text that pieces spell, without the space put before the first word."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


_lattices: dict[str, PieceLattice] = {}


def lattice(path: str) -> PieceLattice:
    """The lattice of a vocabulary file, built once for each Python worker."""
    if path not in _lattices:
        _lattices[path] = PieceLattice(path)
    return _lattices[path]


def segment(documents: DataFrame, vocabulary: str, n: int = 3) -> DataFrame:
    """The ``n`` best segmentations of every whole text, and whether the best decodes to it.

    Returns ``doc_id``, the number of pieces, score and ids of the best, and ``others``: for each
    next best its score and the changes it makes to the best. Null and empty texts have no
    pieces. ``restored`` is false only where a text holds the sign that stands for a space.
    Words are segmented once for each worker; nothing is shuffled.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(vocabulary)
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], 2_000_000):
                part = batch.slice(at, len(texts))
                at += len(texts)
                score, ids, others, restored = [], [], [], []
                for text, (total, best, rest) in zip(texts, pieces.encode_all([t or "" for t in texts], n), strict=True):
                    score.append(total)
                    ids.append(best)
                    others.append([{"score": s, "changes": [{"at": a, "length": k, "ids": list(i)} for a, k, i in c]} for s, c in rest])
                    restored.append(pieces.decode(np.frombuffer(best, "<i4").tolist()) == (text or ""))
                count = np.fromiter((len(i) // 4 for i in ids), np.int32, len(ids))
                edges = np.concatenate(([0], np.cumsum(count, dtype=np.int32))).astype(np.int32)
                flat = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(count), pa.array(score, pa.float64()), flat, pa.array(others, _OTHERS), pa.array(restored)],
                    names=["doc_id", "n_pieces", "score", "ids", "others", "restored"],
                )

    return documents.select("doc_id", "text").mapInArrow(cut, RESULT)
