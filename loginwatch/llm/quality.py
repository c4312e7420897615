"""Text quality from a byte-level convolutional network in numpy.

Each of ``FILTERS`` learned filters reads ``WIDTH`` consecutive bytes at every
position of the text.  Positions are grouped into chunks whose bytes overlap
by the filter width, so nothing is cut between them.  A filter's strongest
answer in a chunk counts for the chunk, the mean over all chunks of the text
describes the document, and a logistic layer turns it into one probability.

Training uses at most ``sample`` labelled documents.  Training and scoring read
every byte of a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILTERS, WIDTH, CHUNK = 16, 5, 64
_SLAB = 1 << 18


class Network(NamedTuple):
    """``taps[k, byte, filter]`` is what a byte at offset k adds to a filter."""

    taps: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    start: np.ndarray

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Filter sums at every position but the last WIDTH - 1."""
        count = len(data) - WIDTH + 1
        total = self.taps[0][data[:count]]
        for k in range(1, WIDTH):
            total += self.taps[k][data[k:k + count]]
        return total

    def probability(self, described: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(described @ self.weights + self.start).astype(np.float64)))


def _lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after the other, each filled up to whole chunks; the number of chunks of each.

    Every text starts with zero bytes, which are all that the last windows of the text before it can see.
    """
    texts = [b"\0" * (WIDTH - 1) + t for t in texts]
    chunks = np.array([(len(t) + CHUNK - 1) // CHUNK for t in texts])
    filled = b"".join(t.ljust(int(n) * CHUNK, b"\0") for t, n in zip(texts, chunks))
    return np.frombuffer(filled + b"\0" * (WIDTH - 1), dtype=np.uint8), chunks


def _chunk_answers(network: Network, data: np.ndarray) -> Iterator[np.ndarray]:
    """Filter sums by chunk, position and filter, for a bounded stretch of chunks at a time."""
    for first in range(0, len(data) - WIDTH + 1, _SLAB):
        yield network.answers(data[first:first + _SLAB + WIDTH - 1]).reshape(-1, CHUNK, FILTERS)


def score_texts(network: Network, texts: list[str | None]) -> np.ndarray:
    """Probability of good quality for each text, from all of its bytes."""
    data, chunks = _lay_out([(t or "").encode("utf-8", "replace") for t in texts])
    active = np.maximum(np.concatenate([a.max(axis=1) for a in _chunk_answers(network, data)]) + network.bias, 0)
    described = np.add.reduceat(active, np.cumsum(chunks) - chunks, axis=0) / chunks[:, None]
    return network.probability(described)


# Training -------------------------------------------------------------------

def _gradients(network: Network, texts: list[bytes], labels: np.ndarray) -> Network:
    data, chunks = _lay_out(texts)
    found = [(at, np.take_along_axis(a, at[:, None], axis=1)[:, 0]) for a in _chunk_answers(network, data) for at in [a.argmax(axis=1)]]
    at, strongest = map(np.concatenate, zip(*found))
    strongest = strongest + network.bias
    starts = np.cumsum(chunks) - chunks
    described = np.add.reduceat(np.maximum(strongest, 0), starts, axis=0) / chunks[:, None]
    error = (network.probability(described) - labels) / len(labels)
    back = np.repeat(error[:, None] * network.weights / chunks[:, None], chunks, axis=0) * (strongest > 0)
    position = at + np.arange(len(at))[:, None] * CHUNK
    column = np.arange(FILTERS)
    taps = [np.bincount((data[position + k].astype(np.int64) * FILTERS + column).ravel(), back.ravel(), 256 * FILTERS) for k in range(WIDTH)]
    return Network(np.reshape(taps, network.taps.shape), back.sum(axis=0), error @ described, np.array(error.sum()))


def train_network(texts: list[str], labels: list[int], *, steps: int = 400, batch: int = 64, rate: float = 0.01) -> Network:
    """Fit the network by Adam steps on the logistic loss; the same rows give the same network."""
    draw = np.random.default_rng(0)
    network = Network(draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                      draw.normal(0, 0.3, FILTERS).astype(np.float32), np.float32(0))
    mean = [np.zeros(np.shape(p)) for p in network]
    square = [np.zeros(np.shape(p)) for p in network]
    encoded, wanted = [t.encode("utf-8", "replace") for t in texts], np.array(labels, dtype=np.float64)
    order = np.concatenate([draw.permutation(len(encoded)) for _ in range(steps * batch // max(1, len(encoded)) + 1)])
    for step in range(1, steps + 1 if encoded else 1):
        rows = order[(step - 1) * batch:step * batch]
        new = []
        for i, (value, slope) in enumerate(zip(network, _gradients(network, [encoded[r] for r in rows], wanted[rows]))):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            change = rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
            new.append((value - change).astype(np.float32))
        network = Network(*new)
    return network


def training_rows(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """Whole text and label of at most ``sample`` documents chosen by hash."""
    chosen = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "label").limit(sample)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").select("text", "label")


def fit(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> Network:
    """Train on at most ``sample`` of the labelled documents; labels are (doc_id, quality 0 or 1)."""
    rows = sorted((r.text, int(r.label)) for r in training_rows(docs, labels, sample).collect())
    return train_network([text for text, _ in rows], [label for _, label in rows])


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """All columns of ``docs`` and ``score``, from 0 to 1, higher for better texts.

    Null and empty texts are scored alike, as a text without content.
    Repeated rows and rows with a null id are scored like any other, and an
    input column named ``score`` is replaced.  A network fitted without any
    labelled row gives every text about 0.5.
    """
    docs = docs.select(*[c for c in docs.columns if c != "score"])
    sent = docs.sparkSession.sparkContext.broadcast(tuple(network))  # plain arrays need no module on the executors

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = Network(*sent.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                scores = score_texts(learned, part["text"].to_pylist())
                yield part.append_column("score", pa.array(scores, pa.float64()))
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
