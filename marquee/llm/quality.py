"""Document quality by attention over passages (multiple-instance learning)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.labelled_sample import held_out, labelled_sample

#: Bytes in a passage, and buckets of hashed letter pairs that describe one.
PASSAGE_BYTES, PAIR_BUCKETS = 1024, 256

#: Texts of about so many bytes are encoded together, to bound memory.
_RUN_BYTES = 500_000

_PAIR_BUCKET = ((np.arange(65536, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)).astype(np.uint8)


def _byte_classes() -> np.ndarray:
    """0 lower case, 1 upper case, 2 digit, 3 white space, 4 punctuation, 5 beyond ASCII."""
    out = np.full(256, 4, np.uint8)
    out[128:] = 5
    for name, span in ((0, range(97, 123)), (1, range(65, 91)), (2, range(48, 58)), (3, (9, 10, 11, 12, 13, 32))):
        out[list(span)] = name
    return out


_CLASS = _byte_classes()
FEATURES = PAIR_BUCKETS + 6 + 2


def passages(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The passage vectors of texts, run by run, with the number of passages of each text.

    A passage is described by how often each bucket of byte pairs and each class of characters
    occurs in it, by how much few pairs dominate it, and by its length. An empty text is one
    empty passage.
    """
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= _RUN_BYTES:
            yield _encode(held)
            held, size = [], 0
    if held:
        yield _encode(held)


def _encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = np.maximum(1, -(-length // PASSAGE_BYTES))
    total = int(counts.sum())
    data = np.frombuffer(b"".join(texts), np.uint8)
    first = np.cumsum(counts) - counts
    within = np.arange(len(data)) - np.repeat(np.cumsum(length) - length, length)
    passage = np.repeat(first, length) + within // PASSAGE_BYTES
    classes = np.bincount(passage * 6 + _CLASS[data], minlength=total * 6).reshape(total, 6).astype(np.float32)
    filled = classes.sum(axis=1, keepdims=True)
    pair = _PAIR_BUCKET[data[:-1].astype(np.uint16) * 256 + data[1:]] if len(data) > 1 else np.zeros(0, np.uint8)
    inside = passage[:-1] == passage[1:]
    pairs = np.bincount(passage[:-1][inside] * PAIR_BUCKETS + pair[inside], minlength=total * PAIR_BUCKETS)
    pairs = pairs.reshape(total, PAIR_BUCKETS).astype(np.float32) / np.maximum(filled, 1)
    focus = np.sqrt((pairs**2).sum(axis=1, keepdims=True))
    return np.hstack([np.sqrt(pairs), classes / np.maximum(filled, 1), focus, filled / PASSAGE_BYTES]), counts


@dataclass
class AttentionModel:
    """Passages are encoded, weighted by gated attention, and the weighted sum is scored."""

    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        starts, bag = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
        x = (x - w["mean"]) / w["spread"]
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(code @ w["view"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        logit = (view * gate) @ w["attend"]
        raised = np.exp(logit - np.maximum.reduceat(logit, starts)[bag])
        attention = raised / np.add.reduceat(raised, starts)[bag]
        pooled = np.add.reduceat(code * attention[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["score_bias"], -30, 30)))
        return locals()

    def score(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._forward(x, counts)["score"]

    def gradients(self, x: np.ndarray, counts: np.ndarray, target: np.ndarray, importance: np.ndarray) -> dict:
        """Of the weighted log loss, by the chain rule through scores, attention and codes."""
        w, f = self.weights, self._forward(x, counts)
        bag, code, attention, view, gate = (f[k] for k in ("bag", "code", "attention", "view", "gate"))
        off = (f["score"] - target) * importance / len(target)
        to_pooled = off[:, None] * w["score"]
        towards = (code * to_pooled[bag]).sum(axis=1)
        mean = np.add.reduceat(attention * towards, f["starts"])
        to_logit = attention * (towards - mean[bag])
        to_both = to_logit[:, None] * w["attend"]
        to_view, to_gate = to_both * gate * (1 - view**2), to_both * view * gate * (1 - gate)
        to_code = attention[:, None] * to_pooled[bag] + to_view @ w["view"].T + to_gate @ w["gate"].T
        to_code = to_code * (1 - code**2)
        return {
            "encode": f["x"].T @ to_code, "encode_bias": to_code.sum(axis=0), "view": code.T @ to_view,
            "gate": code.T @ to_gate, "attend": (view * gate).T @ to_logit, "score": f["pooled"].T @ off,
            "score_bias": off.sum(keepdims=True),
        }


def fit_attention(
    x: np.ndarray, counts: np.ndarray, target: np.ndarray, width: int = 32, epochs: int = 40, seed: int = 7
) -> AttentionModel:
    """Fit by Adam on small batches of documents; both labels weigh the same in the loss."""
    draw = np.random.default_rng(seed)
    size = {"encode": (x.shape[1], width), "encode_bias": (width,), "view": (width, 16), "gate": (width, 16),
            "attend": (16,), "score": (width,), "score_bias": (1,)}
    weights = {k: draw.normal(0, 1 / np.sqrt(s[0]), s) * (not k.endswith("bias")) for k, s in size.items()}
    model = AttentionModel(weights | {"mean": x.mean(axis=0), "spread": x.std(axis=0) + 0.01})
    share = np.bincount(target, minlength=2) / len(target)
    importance = np.where(share[target] > 0, 0.5 / np.maximum(share[target], 1e-9), 0)
    starts = np.cumsum(counts) - counts
    first = {k: np.zeros(s) for k, s in size.items()}
    second = {k: np.zeros(s) for k, s in size.items()}
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(len(counts)), max(1, len(counts) // 64)):
            step += 1
            rows = np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in batch])
            for k, g in model.gradients(x[rows], counts[batch], target[batch], importance[batch]).items():
                g = g + 1e-4 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                model.weights[k] = model.weights[k] - 0.003 * move
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> AttentionModel | None:
    """Fit on up to ``per_class`` documents of each label in ``labels.quality``.

    Tasks encode the passages; only the vectors of this bounded sample reach the driver. With
    no labelled document there is nothing to learn, and the result is None.
    """
    fields = "doc_id long, target int, counts int, vectors binary"

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for x, counts in passages(batch["text"].tolist()):
                ends = np.cumsum(counts)
                out += [(int(n), x[e - n : e].astype("<f4").tobytes()) for n, e in zip(counts, ends, strict=True)]
            yield batch[["doc_id", "target"]].assign(counts=[o[0] for o in out], vectors=[o[1] for o in out])

    sample = labelled_sample(documents, labels, "quality", per_class)
    rows = sorted(sample.mapInPandas(encode, fields).collect(), key=lambda r: (r.doc_id, r.vectors))
    if not rows:
        return None
    x = np.frombuffer(b"".join(r.vectors for r in rows), "<f4").reshape(-1, FEATURES)
    return fit_attention(x, np.array([r.counts for r in rows]), np.array([r.target for r in rows]))


def quality_of(text: Column, model: AttentionModel | None) -> Column:
    """The chance that a reader marks a text good.

    Every passage of every text counts. Null and empty texts are scored as one empty passage;
    without a model every score is 0.5.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(texts), 0.5))
        runs = [model.score(x, counts) for x, counts in passages(text.as_py() for text in texts)]
        return pa.array(np.concatenate(runs) if runs else np.zeros(0), pa.float64())

    return score(text)


def quality_scores(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``documents``."""
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_of(F.col("text"), fit_quality(documents, labels, per_class)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame, per_class: int = 2000, threshold: float = 0.5) -> DataFrame:
    """``documents`` without those that score below ``threshold``. Columns stay as they are."""
    return documents.where(quality_of(F.col("text"), fit_quality(documents, labels, per_class)) >= threshold)
