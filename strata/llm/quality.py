"""Text quality from a byte-level convolutional network, written in numpy.

Learned filters slide over every byte of the document.  Their positive responses are
averaged over chunks that overlap by half and cover the whole text, the strongest
chunk of each filter is kept (max-pooling), and a logistic layer combines these into
one probability.  A filter over ``WIDTH`` bytes is stored as one table per position,
byte value by filter, so scoring is table look-ups and additions.

Training uses a bounded, class-balanced sample of labelled documents (``per_class``
and ``max_bytes``); the bias is then corrected for the true share of good documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import excerpt, sample_per_class, utf8

WIDTH = 5
FILTERS = 12
HALF_CHUNK = 64
# Bytes convolved at once: bounds the memory a very long text takes.
SPAN = 1 << 18


@dataclass
class Network:
    tables: np.ndarray  # WIDTH x 256 x FILTERS
    bias: np.ndarray  # FILTERS
    out: np.ndarray  # FILTERS
    out_bias: float

    def halves(self, data: np.ndarray) -> np.ndarray:
        """Summed positive responses per half chunk, for a padded byte array."""
        positions = len(data) - WIDTH + 1
        sums = []
        for start in range(0, positions, SPAN):
            end = min(start + SPAN, positions)
            z = self.tables[0].take(data[start:end], axis=0)
            for k in range(1, WIDTH):
                z += self.tables[k].take(data[start + k : end + k], axis=0)
            z += self.bias
            np.maximum(z, 0, out=z)
            sums.append(z.reshape(-1, HALF_CHUNK, z.shape[1]).sum(axis=1))
        return np.concatenate(sums)

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest chunk of each filter, and which chunk it was."""
        halves = self.halves(data)
        chunks = (halves[:-1] + halves[1:]) / (2 * HALF_CHUNK)
        best = chunks.argmax(axis=0)
        return chunks[best, np.arange(chunks.shape[1])], best

    def logit(self, data: np.ndarray) -> float:
        return float(self.pooled(data)[0] @ self.out + self.out_bias)


def padded(text: str | None) -> np.ndarray:
    """Bytes of a text, zero-padded to whole half chunks, at least two of them."""
    raw = utf8(text)
    halves = max(2, -(-len(raw) // HALF_CHUNK))
    data = np.zeros(halves * HALF_CHUNK + WIDTH - 1, dtype=np.uint8)
    data[: len(raw)] = np.frombuffer(raw, dtype=np.uint8)
    return data


def train(texts: list[str | None], labels: list[int], good_share: float, epochs: int = 14, seed: int = 7) -> Network:
    """Fit the network by Adam on the log loss; each class weighs the same.

    With one class only (or no rows) the result is the constant ``good_share``.
    """
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.5, FILTERS).astype(np.float32),
        0.0,
    )
    prior = float(np.clip(good_share, 1e-3, 1 - 1e-3))
    correction = float(np.log(prior / (1 - prior)))
    y = np.asarray(labels, dtype=np.float32)
    if len(y) == 0 or y.min() == y.max():
        net.out[:] = 0
        net.out_bias = correction
        return net
    docs = [padded(t) for t in texts]
    weight = np.where(y == 1, 0.5 / (y == 1).mean(), 0.5 / (y == 0).mean()).astype(np.float32)
    params = [net.tables, net.bias, net.out, np.zeros(1, np.float32)]
    first = [np.zeros_like(p) for p in params]
    second = [np.zeros_like(p) for p in params]
    step, batch = 0, 32
    lanes = np.arange(FILTERS)
    inside = np.arange(2 * HALF_CHUNK)
    for epoch in range(epochs):
        rate = 0.02 * (1 - epoch / epochs) + 0.001
        order = rng.permutation(len(docs))
        for start in range(0, len(order), batch):
            grads = [np.zeros_like(p) for p in params]
            chosen = order[start : start + batch]
            for i in chosen:
                data = docs[i]
                top, best = net.pooled(data)
                error = weight[i] * (1 / (1 + np.exp(-(top @ net.out + params[3][0]))) - y[i])
                grads[2] += error * top
                grads[3] += error
                # Only the strongest chunk of a filter, where it responds, has a gradient.
                at = best[:, None] * HALF_CHUNK + inside
                near = [data[at + k] for k in range(WIDTH)]
                z = sum(net.tables[k][near[k], lanes[:, None]] for k in range(WIDTH)) + net.bias[:, None]
                flow = (z > 0) * (error * net.out / (2 * HALF_CHUNK))[:, None]
                grads[1] += flow.sum(axis=1)
                for k in range(WIDTH):
                    cells = near[k].astype(np.int64) * FILTERS + lanes[:, None]
                    grads[0][k] += np.bincount(cells.ravel(), flow.ravel(), 256 * FILTERS).reshape(256, FILTERS)
            step += 1
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                g /= len(chosen)
                g += 1e-5 * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.out_bias = float(params[3][0]) + correction
    return net


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    per_class: int = 1000,
    max_chars: int = 20_000,
) -> Network:
    """Train on at most ``per_class`` documents of each label.

    Of a document with more than ``max_chars`` characters, so many are taken from all over it.
    Rows with a null id or label are not used; other columns are ignored.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_y")).where(
        "_id IS NOT NULL AND _y IN (0, 1)"
    )
    share = known.agg(F.avg("_y")).first()[0]
    # The sample holds a bounded number of ids, so it is safe to broadcast.
    chosen = F.broadcast(sample_per_class(known, "_y", "_id", per_class))
    rows = (
        docs.select(F.col("doc_id").alias("_doc"), F.col("text").cast("string").alias("_text"))
        .join(chosen, F.col("_doc") == F.col("_id"))
        .select("_id", excerpt("_text", max_chars).alias("_text"), "_y")
        .toArrow()
        .to_pylist()
    )
    rows.sort(key=lambda r: (r["_id"], r["_text"] or ""))
    return train([r["_text"] for r in rows], [r["_y"] for r in rows], 0.5 if share is None else share)


def score(docs: DataFrame, network: Network, output: str = "quality_score", text: str = "text") -> DataFrame:
    """``docs`` plus ``output``, the probability (0 to 1) that a text is of good quality.

    Whole texts are read.  Null and empty texts get the score of an empty text; a column
    named ``output`` is replaced, all others are kept.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        net = model.value
        logits = np.array([net.logit(padded(t)) for t in texts.to_pylist()], dtype=np.float64)
        return pa.array(1 / (1 + np.exp(-np.clip(logits, -50, 50))), pa.float64())

    return docs.withColumn(output, probability(F.col(text).cast("string")))
