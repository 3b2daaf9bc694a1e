"""Sets of words as sorted numbers: making them from lines of text, and finding those that are alike.

These are the functions that ``mapInArrow`` runs over batches of rows. Each works on a whole
batch at once, in arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Slots in which words are counted by hash, to tell rare from frequent ones.
RARITY_SLOTS = 1 << 16
#: Numbers spread over the 32-bit tokens; similar sets mostly have the same token nearest to each.
LANDMARKS = (0, -1, 0x2AAAAAAA, -0x2AAAAAAA)
#: Bytes of text, pairs of sets and tokens of such pairs that are worked on at once.
TEXT_RUN, PAIR_RUN, TOKEN_RUN = 1 << 20, 1 << 19, 1 << 21

COUNTS = "slot int, n long"
SETS = "key long, doc_id {id}, line int, tokens array<int>, near array<int>, odd0 long, odd1 long"
ENDS = "key long, group long, n long, later boolean, others array<long>"

Batches = Iterator[pa.RecordBatch]

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FACTOR = 0x9E3779B97F4A7C15
_POWERS, _INVERSES = (
    np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(TEXT_RUN, f, np.uint64)])) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64))
)


def _runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs ``(start, end)`` of ``most`` in total size; a larger row is a run of its own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, end
        start = end


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs ``(start, end, row, token)`` of texts: the text each word is in, from 0, and its 32-bit hash.

    Words are what stands between white space. The hash is a polynomial of the bytes, taken from
    running sums and then mixed.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    for start, end in _runs(np.diff(offsets), TEXT_RUN):
        at = offsets[start : end + 1] - offsets[start]
        if not at[-1]:
            yield start, end, np.empty(0, np.int64), np.empty(0, np.uint32)
            continue
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[start] : offsets[end]]
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = True
        space = np.concatenate([[True], _SPACE[data], [True]])
        first = np.flatnonzero(~space[1:-1] & (space[:-2] | edge[:-1]))
        last = np.flatnonzero(~space[1:-1] & (space[2:] | edge[1:])) + 1
        hashes = np.zeros(len(first), np.uint64)
        if len(data) <= TEXT_RUN:
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _POWERS[: len(data)])])
            hashes = (sums[last] - sums[first]) * _INVERSES[first]
        else:  # one very long text: its words one by one, in the same way
            for i, (a, b) in enumerate(zip(first.tolist(), last.tolist())):
                for k in range(a, b, TEXT_RUN):
                    part = data[k : min(b, k + TEXT_RUN)] + np.uint64(1)
                    shift = np.uint64(pow(_FACTOR, k - a, 1 << 64))
                    hashes[i] += (part * _POWERS[: len(part)]).sum(dtype=np.uint64) * shift
        for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (32, 1)):
            hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
        yield start, end, np.searchsorted(at, first, "right") - 1, hashes.astype(np.uint32)


def count_words(batches: Batches) -> Batches:
    """``COUNTS`` of the words of all texts (one column), by the slot of their hash."""
    counts = np.zeros(RARITY_SLOTS, np.int64)
    for batch in batches:
        for *_, tokens in _words(batch.column(0)):
            counts += np.bincount(tokens & np.uint32(RARITY_SLOTS - 1), minlength=RARITY_SLOTS)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])


def word_sets(rarity: np.ndarray) -> Callable[[Batches], Batches]:
    """``SETS`` of lines ``(key, doc_id, line, text)``; those without words are left out.

    ``tokens`` are the distinct words as 32-bit hashes, in order of ``rarity`` of their slot,
    then of the hash. ``near`` has the distance of the nearest token to each of ``LANDMARKS``. ``odd0`` and
    ``odd1`` are 128 parities: how many tokens fall on each bit, odd or even. The low six bits
    of a token name its bit, its sign the number.
    """

    def convert(batches: Batches) -> Batches:
        for batch in batches:
            for start, end, rows, tokens in _words(batch.column(3)):
                ranks = rarity[tokens & np.uint32(RARITY_SLOTS - 1)].astype(np.uint64)
                codes = np.sort((rows.astype(np.uint64) << np.uint64(39)) | (ranks << np.uint64(32)) | tokens)
                codes = codes[np.diff(codes, prepend=~codes[:1]) != 0]
                tokens, sizes = codes.astype(np.uint32).view(np.int32), np.bincount((codes >> np.uint64(39)).astype(np.int64), minlength=end - start)
                held = np.flatnonzero(sizes)
                ends = np.cumsum(sizes[held])
                starts = ends - sizes[held]
                if not len(held):
                    continue
                near = np.stack([np.minimum.reduceat(tokens ^ np.int32(x), starts) for x in LANDMARKS], axis=1)
                bits = np.int64(1) << (tokens & np.int32(63)).astype(np.int64)
                odd = [np.bitwise_xor.reduceat(np.where((tokens < 0) == (h == 0), bits, 0), starts) for h in (0, 1)]
                kept = batch.slice(start, end - start).take(pa.array(held))
                lists = lambda at, values: pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [kept.column(0), kept.column(1), kept.column(2), lists(np.concatenate([[0], ends]), tokens),
                     lists(np.arange(len(held) + 1) * len(LANDMARKS), near.ravel()), *map(pa.array, odd)],
                    ["key", "doc_id", "line", "tokens", "near", "odd0", "odd1"],
                )

    return convert


class _Members:
    """The sets in a column of lists of them, one after the other, with an array for each field."""

    def __init__(self, column: pa.ListArray):
        self.sizes = np.diff(column.offsets.to_numpy())
        self.starts = np.cumsum(self.sizes) - self.sizes
        sets = column.flatten()
        names = [f.name for f in sets.type]
        fields = dict(zip(names, sets.flatten()))
        lists = fields.pop("tokens")
        self.tokens, ends = lists.flatten().to_numpy(), np.cumsum(np.diff(lists.offsets.to_numpy()))
        self.n = np.diff(ends, prepend=0)
        self.first = ends - self.n
        self.fields = {name: values.to_numpy(zero_copy_only=False) for name, values in fields.items()}

    def __getitem__(self, name: str) -> np.ndarray:
        return self.fields[name]


def _shared(a: _Members, i: np.ndarray, b: _Members, j: np.ndarray) -> np.ndarray:
    """How many tokens the sets ``i`` of ``a`` and ``j`` of ``b`` share, pair by pair."""
    shared = np.zeros(len(i), np.int64)
    for start, end in _runs(a.n[i] + b.n[j], TOKEN_RUN):
        sides = []
        for side, at in ((a, i[start:end]), (b, j[start:end])):
            pair = np.repeat(np.arange(end - start, dtype=np.uint64), side.n[at])
            sides.append((pair << np.uint64(32)) | side.tokens[_spread(side.first[at], side.n[at])].view(np.uint32))
        codes = np.sort(np.concatenate(sides))
        twice = codes[1:][codes[1:] == codes[:-1]] >> np.uint64(32)
        shared[start:end] = np.bincount(twice.astype(np.int64), minlength=end - start)
    return shared


def _ends(a: _Members, i: np.ndarray, b: _Members, j: np.ndarray) -> pa.RecordBatch:
    """``ENDS``: for each set in ``i`` what it matches, given pairs ``i`` of ``a`` and ``j`` of ``b``."""
    order = np.argsort(i, kind="stable")
    i, j = i[order], j[order]
    starts = np.flatnonzero(np.diff(i, prepend=-1))
    own = i[starts]
    later = np.zeros(len(i), bool)
    for name in ("key", "line", "doc_id"):
        x, y = a[name][i], b[name][j]
        later = (y < x) | ((y == x) & later)
    away = np.flatnonzero(a["group"][i] != b["group"][j])
    which, others = np.searchsorted(own, i[away]), b["group"][j[away]]
    order = np.lexsort((others, which))
    which, others = which[order], others[order]
    new = (np.diff(which, prepend=-1) != 0) | (np.diff(others, prepend=0) != 0)
    ends = np.cumsum(np.bincount(which[new], minlength=len(own)))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(others[new]))
    n = np.add.reduceat(b["copies"][j], starts)
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, (a["key"][own], a["group"][own], n, np.logical_or.reduceat(later, starts))), lists], ["key", "group", "n", "later", "others"]
    )


def matches(similarity: float) -> Callable[[Batches], Batches]:
    """``ENDS`` of all matches between the sets of two blocks: ``(a, b, sets_a, sets_b)``.

    Every set of one block is compared with every set of the other, first by parities. Two
    that are both close to the centre of their family match without a look at their tokens.
    """
    alike = lambda away, total: away * (1 + similarity) <= (1 - similarity) * total + 1e-9

    def compare(batches: Batches) -> Batches:
        for batch in batches:
            same = batch.column(0).to_numpy() == batch.column(1).to_numpy()
            a, b = _Members(batch.column(2)), _Members(batch.column(3))
            row = np.repeat(np.arange(len(same)), a.sizes)  # of each set of the first blocks
            for start, end in _runs(b.sizes[row], PAIR_RUN):
                sizes = b.sizes[row[start:end]]
                i, j = np.repeat(np.arange(start, end), sizes), _spread(b.starts[row[start:end]], sizes)
                apart = sum(np.bitwise_count((a[f"odd{h}"][i] ^ b[f"odd{h}"][j]).view(np.uint64)).astype(np.int64) for h in (0, 1))
                seem = np.flatnonzero(alike(apart, a.n[i] + b.n[j]) & (a["key"][i] != b["key"][j]))
                i, j = i[seem], j[seem]
                total = a.n[i] + b.n[j]
                match = (a["centre"][i] == b["centre"][j]) & alike(a["away"][i] + b["away"][j], total)
                open_ = np.flatnonzero(~match)
                match[open_] = alike(total[open_] - 2 * _shared(a, i[open_], b, j[open_]), total[open_])
                i, j = i[match], j[match]
                if len(i):
                    yield _ends(a, i, b, j)
                other = ~same[row[i]]
                if other.any():
                    yield _ends(b, j[other], a, i[other])

    return compare
