"""A byte-level convolutional network that scores the quality of whole documents.

Sixteen filters over five bytes slide along every byte of a text. Their responses are
max-pooled over overlapping chunks of 256 bytes, each chunk gets a logit, and the mean and
the least logit of all chunks are combined into one probability. Training and scoring are
plain numpy; the weights are a few tens of kilobytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithweave.llm.tokens import slices, text_bytes

WIDTH, FILTERS = 5, 16
STEP = 128  # a chunk is two steps long, so neighbours overlap by half
#: Labelled documents the network is fitted on, half of each label where there are enough.
TRAINING_ROWS = 3000
BATCHES, BATCH = 1500, 128


@dataclass
class Network:
    """Weights: per byte of a filter window, per filter, and of the final combination."""

    filters: np.ndarray  # (WIDTH, 256, FILTERS)
    bias: np.ndarray
    out: np.ndarray
    out_bias: float = 0.0
    combine: tuple[float, float, float] = (1.0, 0.0, 0.0)  # mean logit, least logit, constant


def _respond(net: Network, data: np.ndarray) -> np.ndarray:
    """Filter responses at every byte of the last axis that begins a full window."""
    n = data.shape[-1] - WIDTH + 1
    total = net.filters[0][data[..., :n]]
    for i in range(1, WIDTH):
        total += net.filters[i][data[..., i:i + n]]
    return total


def chunk_logits(net: Network, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logits of all chunks, and where each document's begin.

    Texts are laid out in rows of ``STEP`` bytes, filled up with zero bytes; each row also
    sees the first bytes of the next one, so every window of the text counts once.
    """
    sizes = np.diff(offsets)
    n_rows = np.maximum(1, -(-sizes // STEP))
    first = np.concatenate(([0], np.cumsum(n_rows)))
    flat = np.zeros((first[-1] + 1) * STEP, np.uint8)
    flat[np.arange(len(data)) + np.repeat(first[:-1] * STEP - offsets[:-1], sizes)] = data
    rows = flat.reshape(-1, STEP)
    ahead = rows[1:, :WIDTH - 1].copy()
    ahead[first[1:] - 1] = 0  # the next row belongs to another document
    pooled = _respond(net, np.concatenate((rows[:-1], ahead), axis=1)).max(axis=1)
    after = np.append(pooled[1:], pooled[-1:], axis=0)
    after[first[1:] - 1] = pooled[first[1:] - 1]
    pooled = np.maximum(np.maximum(pooled, after) + net.bias, 0)
    return pooled @ net.out + net.out_bias, first


def _summaries(net: Network, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    logits, first = chunk_logits(net, data, offsets)
    return np.add.reduceat(logits, first[:-1]) / np.diff(first), np.minimum.reduceat(logits, first[:-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Adam:
    def __init__(self, rate: float, *weights: np.ndarray):
        self.rate, self.weights, self.t = rate, weights, 0
        self.mean, self.square = ([np.zeros_like(w) for w in weights] for _ in range(2))

    def step(self, *gradients: np.ndarray) -> None:
        self.t += 1
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9 ** self.t)) / (np.sqrt(s / (1 - 0.999 ** self.t)) + 1e-8)


def fit_network(texts: list[bytes], labels: np.ndarray, seed: int = 1) -> Network:
    """Fit the filters on random chunks of the texts, then the combination on whole texts."""
    random = np.random.default_rng(seed)
    net = Network(random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                  np.zeros(FILTERS, np.float32), random.normal(0, 0.3, FILTERS).astype(np.float32))
    texts = [t.ljust(2 * STEP, b"\0") for t in texts]
    out_bias = np.zeros(1, np.float32)
    adam = _Adam(0.01, net.filters, net.bias, net.out, out_bias)
    by_label = [np.flatnonzero(labels == k) for k in (0, 1)]
    if not all(map(len, by_label)):
        net.out[:] = 0
        net.combine = (0.0, 0.0, float(np.sign(labels.mean() - 0.5)) if len(labels) else 0.0)
        return net
    for _ in range(BATCHES):
        chosen = np.concatenate([random.choice(k, BATCH // 2) for k in by_label])
        data = np.empty((BATCH, 2 * STEP), np.uint8)
        for row, i in enumerate(chosen):
            start = random.integers(len(texts[i]) - 2 * STEP + 1)
            data[row] = np.frombuffer(texts[i], np.uint8, 2 * STEP, start)
        responses = _respond(net, data)
        at = responses.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(responses, at[:, None], 1)[:, 0] + net.bias, 0)
        error = ((_sigmoid(pooled @ net.out + out_bias) - labels[chosen]) / BATCH).astype(np.float32)
        back = error[:, None] * net.out * (pooled > 0)
        filters = np.zeros_like(net.filters)
        for i in range(WIDTH):
            np.add.at(filters[i], (np.take_along_axis(data, at + i, 1), np.arange(FILTERS)), back)
        adam.step(filters, back.sum(axis=0), pooled.T @ error, error.sum(keepdims=True))
    net.out_bias = float(out_bias[0])

    parts = [_summaries(net, np.frombuffer(t, np.uint8), np.array([0, len(t)])) for t in texts]
    x = np.array([[mean[0], least[0], 1.0] for mean, least in parts])
    weight = np.array([0.5 / len(k) for k in by_label])[labels.astype(int)]
    combine = np.array([1.0, 0.0, 0.0])
    adam = _Adam(0.02, combine)
    for _ in range(1000):
        adam.step(x.T @ (weight * (_sigmoid(x @ combine) - labels)) + 1e-4 * combine)
    net.combine = tuple(combine.tolist())
    return net


def train_classifier(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Fit on at most ``rows`` documents of ``labels(doc_id, quality)``, chosen by a hash of doc_id."""
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2)
        chosen = part if chosen is None else chosen.union(part)
    # At most ``rows`` ids, so their table can be sent to every task.
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows).collect())
    return fit_network([r["text"].encode() for r in sample], np.array([r["quality"] for r in sample], np.float64))


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5).

    Reads ``doc_id`` and ``text`` only. A null or empty text is scored as one empty chunk.
    Every row gets its score, also repeated ones and those without doc_id; equal texts get
    equal scores. An empty table gives an empty result.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            mean, least = _summaries(network, *text_bytes(batch.column("text")))
            a, b, c = network.combine
            p = _sigmoid(a * mean.astype(np.float64) + b * least + c)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int")
