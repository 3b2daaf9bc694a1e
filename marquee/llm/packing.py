"""Packing tokenized documents into training sequences of bounded length."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.byte_pairs import encoder, slices

#: Pieces packed together in one task; more of them fill sequences no better than this many.
PIECES_PER_GROUP = 8192

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold: tokens, documents, and attention cost (sum of squared lengths).

    ``weights`` say how much each free capacity counts when a piece chooses its sequence. The
    default side weights are too small to outweigh one token, so they only break ties. With the
    default limits only tokens ever run out: 2048 of them hold no more documents or attention. With ``rule="norm"`` a piece
    goes where the least weighted capacity is left over, with ``"dot"`` where its demand and
    the free capacity agree most.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 1e-8, 1e-8)
    rule: str = "norm"


def cut_documents(documents: DataFrame, tokenizer: str, tokens: int, end_id: int = 0) -> DataFrame:
    """Tokenize every text, end it with ``end_id``, and cut those longer than ``tokens``.

    Gives ``doc_id, piece, start, length, ids_crc32`` for each piece. A null text is empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            of, piece, start, length, crc = [], [], [], [], []
            row = 0
            for run in slices(batch["text"]):
                for ids in encode(run):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * tokens)):
                        part = ids[at : at + 4 * tokens]
                        of.append(row)
                        piece.append(k)
                        start.append(at // 4)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
                    row += 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()).take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of every piece, longest pieces first.

    A piece goes to the open bin that has room in all three capacities and suits it best by
    the rule; if none has room, it opens a new one. A single piece always fits a new bin.
    """
    total = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)[:, None]
    free = np.empty((3, len(lengths)))  # of each open bin, as shares of the total
    names = np.empty(len(lengths), np.int64)
    filled = np.zeros(len(lengths), np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened, used, slack = 0, 0, 1e-9
    least = lengths.min(initial=capacity.tokens) / capacity.tokens
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        need = (np.array([size, 1, size * size], float) / total)[:, None]
        fits = np.flatnonzero((free[:, :opened] + slack >= need).all(axis=0))
        if len(fits):
            room = free[:, fits]
            if capacity.rule == "dot":
                at = fits[np.argmax((weights * room * need).sum(axis=0))]
            else:
                at = fits[np.argmin((weights * (room - need) ** 2).sum(axis=0))]
        else:
            at = opened
            free[:, at], names[at] = 1.0, used
            opened, used = opened + 1, used + 1
        bins[item], offsets[item] = names[at], filled[names[at]]
        filled[names[at]] += size
        free[:, at] -= need[:, 0]
        if free[0, at] + slack < least or free[1, at] <= slack:  # full: the last open bin takes its place
            opened -= 1
            free[:, at], names[at] = free[:, opened], names[opened]
    return bins, offsets


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), end_id: int = 0
) -> DataFrame:
    """Place every piece of every document in a sequence, using few sequences.

    Returns the columns of ``cut_documents`` with ``sequence_id`` and ``offset``; the pieces of
    a sequence follow one another without gaps. Tokenizing runs once and its short result is
    checkpointed; pieces are then dealt at random into groups of about ``PIECES_PER_GROUP``,
    each packed in one task, so no group grows with the data. Every group leaves at most a few
    sequences part-filled. Null and repeated ids are packed like any others.
    """
    pieces = cut_documents(documents, tokenizer, capacity.tokens, end_id).checkpoint()
    groups = max(1, math.ceil(pieces.count() / PIECES_PER_GROUP))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="_group").assign(sequence_id=(int(group[0]) << 32) + bins, offset=offsets)

    return dealt.groupBy("_group").applyInPandas(pack, PIECES + ", sequence_id long, offset long")
