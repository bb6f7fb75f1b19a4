"""Document quality by a byte-level convolutional network in numpy.

Learned filters slide over a text's bytes. Their strongest responses in each
chunk, neighbouring chunks overlapping by half, feed a small hidden layer that
gives the chunk a score; the mean score of all chunks makes the document's
probability. Scoring covers whole texts. Training takes a bounded sample of
labelled documents and runs in the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, STRIDE = 8, 2
HALF = 128  # bytes; a chunk is two halves
EMBEDDING, FILTERS, HIDDEN = 6, 32, 16
_BATCH_BYTES = 64 * 1024


@dataclass(frozen=True)
class Training:
    """``documents`` of each label at most are learned from, each by its whole text."""

    documents: int = 2000
    rounds: int = 8
    batch: int = 32
    rate: float = 3e-3


def _halves(text: bytes) -> int:
    return max(2, -(-len(text) // HALF))


def _batch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each padded to whole half-chunks, and the number of these."""
    counts = np.array([_halves(t) for t in texts])
    data = b"".join(t.ljust(int(n) * HALF, b"\0") for t, n in zip(texts, counts, strict=True))
    return np.frombuffer(data + b"\0" * (WIDTH - STRIDE), np.uint8), counts


def _stretches(data: bytes) -> list[tuple[bytes, float]]:
    """A long text in stretches, each with its share of the text's chunks.

    Neighbours have a half-chunk in common, so each chunk counts once.
    """
    parts = [data[lo : lo + _BATCH_BYTES + HALF] for lo in range(0, max(1, len(data) - HALF), _BATCH_BYTES)]
    chunks = [_halves(part) - 1 for part in parts]
    return [(part, n / sum(chunks)) for part, n in zip(parts, chunks, strict=True)]


def _sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Parameters and the forward and backward passes."""

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        shape = {"embedding": (256, EMBEDDING), "filters": (WIDTH * EMBEDDING, FILTERS), "bias": (FILTERS,), "hidden": (FILTERS, HIDDEN), "hidden_bias": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
        self.p = {k: (r.normal(0, (1 if k == "embedding" else (2 / s[0]) ** 0.5), s) if "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in shape.items()}

    def logits(self, texts: list[bytes]) -> tuple[np.ndarray, dict]:
        p = self.p
        data, counts = _batch(texts)
        embedded = p["embedding"][data].reshape(-1)
        windows = np.lib.stride_tricks.as_strided(embedded, ((len(data) - WIDTH) // STRIDE + 1, WIDTH * EMBEDDING), (4 * STRIDE * EMBEDDING, 4))
        response = (np.ascontiguousarray(windows) @ p["filters"]).reshape(-1, HALF // STRIDE, FILTERS)
        peak = response.max(1) + p["bias"]
        first = np.cumsum(counts) - counts
        chunk = np.delete(np.arange(len(peak)), first + counts - 1)  # a chunk starts at each half but a text's last
        pooled = np.maximum(np.maximum(peak[chunk], peak[chunk + 1]), 0)
        hidden = np.maximum(pooled @ p["hidden"] + p["hidden_bias"], 0)
        score = hidden @ p["out"] + p["out_bias"]
        begin = first - np.arange(len(counts))
        return np.add.reduceat(score, begin) / (counts - 1), {"data": data, "counts": counts, "windows": windows, "response": response, "peak": peak, "chunk": chunk, "pooled": pooled, "hidden": hidden}

    def gradients(self, error: np.ndarray, kept: dict) -> dict:
        """``error``: derivative of the loss by each text's logit."""
        p, chunk, peak = self.p, kept["chunk"], kept["peak"]
        chunks = kept["counts"] - 1
        d_score = np.repeat(error / chunks, chunks).astype(np.float32)
        d_hidden = d_score[:, None] * p["out"] * (kept["hidden"] > 0)
        d_pooled = (d_hidden @ p["hidden"].T) * (kept["pooled"] > 0)
        left = peak[chunk] >= peak[chunk + 1]
        d_peak = np.zeros_like(peak)
        d_peak[chunk] += d_pooled * left
        d_peak[chunk + 1] += d_pooled * ~left
        at = kept["response"].argmax(1) + np.arange(len(peak))[:, None] * (HALF // STRIDE)
        d_filters = np.empty_like(p["filters"])
        d_bytes = np.zeros((len(kept["data"]), EMBEDDING), np.float32)
        for f in range(FILTERS):
            d_filters[:, f] = d_peak[:, f] @ kept["windows"][at[:, f]]
            back = (d_peak[:, f, None] * p["filters"][:, f]).reshape(-1, WIDTH, EMBEDDING)
            for k in range(WIDTH):
                d_bytes[at[:, f] * STRIDE + k] += back[:, k]
        d_embedding = np.stack([np.bincount(kept["data"], d_bytes[:, e], 256) for e in range(EMBEDDING)], 1)
        return {"embedding": d_embedding, "filters": d_filters, "bias": d_peak.sum(0), "hidden": kept["pooled"].T @ d_hidden, "hidden_bias": d_hidden.sum(0), "out": kept["hidden"].T @ d_score, "out_bias": d_score.sum(keepdims=True)}

    def logit(self, data: bytes) -> float:
        """Of one text of any length."""
        return sum(float(self.logits([part])[0][0]) * share for part, share in _stretches(data))

    def probability(self, text: str) -> float:
        """Of label 1, from the whole text."""
        return float(_sigmoid(self.logit(text.encode())))

    def probabilities(self, texts: list[str]) -> list[float]:
        out, held, size = [0.0] * len(texts), [], 0
        for i, text in enumerate(texts):
            if len(text) * 4 > _BATCH_BYTES and len(data := text.encode()) > _BATCH_BYTES:
                out[i] = self.probability(text)
                continue
            held.append((i, data if len(text) * 4 > _BATCH_BYTES else text.encode()))
            size += len(held[-1][1])
            if size >= _BATCH_BYTES:
                self._put(held, out)
                held, size = [], 0
        if held:
            self._put(held, out)
        return out

    def _put(self, held: list[tuple[int, bytes]], out: list[float]) -> None:
        for (i, _), x in zip(held, _sigmoid(self.logits([t for _, t in held])[0]), strict=True):
            out[i] = float(x)


def _slopes(network: Network, texts: list[bytes], labels: np.ndarray, weight: np.ndarray) -> dict:
    """Gradients of the texts' weighted loss, a stretch or a few short texts at a time."""
    total = {k: np.zeros_like(x) for k, x in network.p.items()}

    def add(parts: list[bytes], error: np.ndarray, kept: dict | None = None) -> None:
        for k, g in network.gradients(error, kept or network.logits(parts)[1]).items():
            total[k] += g

    short: list[int] = []
    order = np.argsort([len(t) for t in texts], kind="stable")
    for place, i in enumerate(order):
        if len(texts[i]) > _BATCH_BYTES:
            error = (_sigmoid(network.logit(texts[i])) - labels[i]) * weight[i]
            for part, share in _stretches(texts[i]):
                add([part], np.array([error * share]))
            continue
        short.append(i)
        following = order[place + 1] if place + 1 < len(order) else None
        if following is None or sum(len(texts[j]) for j in (*short, following)) > _BATCH_BYTES:
            logits, kept = network.logits([texts[j] for j in short])
            add([], (_sigmoid(logits) - labels[short]) * weight[short], kept)
            short = []
    return total


def fit(texts: list[bytes], labels: np.ndarray, how: Training = Training()) -> Network:
    """Trains with Adam on cross-entropy; both labels weigh the same, then the bias takes the labels' real shares."""
    network, r = Network(), np.random.default_rng(1)
    if not len(texts):
        return network
    share = np.clip(labels.mean(), 0.01, 0.99)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    m, v, step = ({k: np.zeros_like(x) for k, x in network.p.items()} for _ in range(2)), None, 0
    m, v = m
    for epoch in range(how.rounds):
        order = r.permutation(len(texts))
        rate = how.rate * (1 - epoch / how.rounds) + 1e-4
        for lo in range(0, len(order), how.batch):
            own = order[lo : lo + how.batch]
            step += 1
            for k, g in _slopes(network, [texts[i] for i in own], labels[own], weight[own] / len(own)).items():
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.99 * v[k] + 0.01 * g * g
                network.p[k] -= (rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def learn(documents: DataFrame, labels: DataFrame, usable: Column | None = None, how: Training = Training()) -> Network:
    """A network trained on documents that ``labels`` gives a quality of 0 or 1.

    ``usable`` is a condition on doc_id that narrows them down. Of each label,
    ``how.documents`` at most take part, chosen by a hash of their id, so the
    ids that are broadcast and the texts that reach the driver are bounded.
    """
    rows = labels.where("doc_id is not null and quality in (0, 1)")
    rows = (rows if usable is None else rows.where(usable)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = [rows.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(how.documents) for q in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    # Rows that repeat are learned once, so the bound on ids bounds what comes to the driver.
    sample = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text")).orderBy("doc_id").collect()
    return fit([r.text.encode() for r in sample], np.array([r.quality for r in sample], np.float64), how)


def score(documents: DataFrame, network: Network) -> DataFrame:
    """All rows and columns of ``documents``, with a column ``score`` from 0 to 1 after them.

    The score uses the text alone. A null text counts as empty.
    """

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(network.probabilities(texts.tolist()), dtype="float64")

    own = [F.col(f"`{c}`") for c in documents.columns if c != "score"]
    return documents.select(*own, scores(F.coalesce(F.col("text"), F.lit(""))).alias("score"))
