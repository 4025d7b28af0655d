"""Quality classifier: a small convolutional network over the bytes of whole documents.

A text's UTF-8 bytes are embedded and read in overlapping chunks that start every few bytes and
cover it from end to end. Each learned filter answers every chunk; its largest answer in the
document is kept, and the kept answers combine into one probability of good quality. The model is
numpy alone: a few thousand weights, trained on a bounded sample, that every task gets a copy of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.llm.common import bounded_sample

#: Chunks that are scored at once, which bounds memory for texts of any length.
_SLICE = 1 << 14


@dataclass
class ByteConvNet:
    """Weights: byte embedding, filters over a chunk's embedded bytes, and the output layer."""

    embedding: np.ndarray  # 256 x dims
    filters: np.ndarray  # width * dims x filters
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    stride: int

    @property
    def width(self) -> int:
        return len(self.filters) // self.embedding.shape[1]

    def chunks(self, data: np.ndarray) -> np.ndarray:
        """Overlapping chunks of the bytes, padded with zero bytes so that the last are covered."""
        room = max(self.width, -(-len(data) // self.stride) * self.stride + self.width - self.stride)
        padded = np.zeros(room, np.uint8)
        padded[: len(data)] = data
        return sliding_window_view(padded, self.width)[:: self.stride]

    def pool(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per filter its largest answer, at least 0, and the bytes of the chunk that gave it."""
        chunks = self.chunks(data)
        best = np.full(len(self.bias), -np.inf, np.float32)
        at = np.zeros(len(self.bias), np.int64)
        for start in range(0, len(chunks), _SLICE):
            part = chunks[start : start + _SLICE]
            answers = self.embedding[part].reshape(len(part), -1) @ self.filters
            top = answers.argmax(axis=0)
            value = answers[top, np.arange(len(top))]
            better = value > best
            best[better], at[better] = value[better], top[better] + start
        return np.maximum(best + self.bias, 0), chunks[at]

    def score(self, text: str | None) -> float:
        pooled, _ = self.pool(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))
        return float(1 / (1 + np.exp(-(pooled @ self.out + self.out_bias))))


def train(
    texts: list[str],
    labels: np.ndarray,
    *,
    width: int = 16,
    stride: int = 4,
    dims: int = 6,
    filters: int = 32,
    epochs: int = 12,
    rate: float = 0.01,
    batch: int = 16,
    seed: int = 7,
) -> ByteConvNet:
    """Fit the network to 0/1 labels by Adam steps on the log loss.

    Only the chunks that win the pooling get a gradient. Both classes weigh the same. With no
    texts, or one class alone, the model scores every text alike, by the share of label 1.
    """
    rng = np.random.default_rng(seed)
    net = ByteConvNet(
        rng.normal(0, 0.5, (256, dims)).astype(np.float32),
        rng.normal(0, (2 / (width * dims)) ** 0.5, (width * dims, filters)).astype(np.float32),
        np.zeros(filters, np.float32),
        rng.normal(0, 0.3, filters).astype(np.float32),
        0.0,
        stride,
    )
    labels = np.asarray(labels, np.float32)
    if len(np.unique(labels)) < 2:
        net.out[:] = 0
        net.out_bias = 8.0 * (2 * float(labels.mean()) - 1) if len(labels) else 0.0
        return net
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    data = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t in texts]
    out_bias = np.zeros(1, np.float32)
    params = [net.embedding, net.filters, net.bias, net.out, out_bias]
    mean, square, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for start in range(0, len(order), batch):
            grads = [np.zeros_like(p) for p in params]
            for i in order[start : start + batch]:
                pooled, won = net.pool(data[i])
                p = 1 / (1 + np.exp(-(pooled @ net.out + net.out_bias)))
                error = np.float32((p - labels[i]) * weight[i] / batch)
                flow = error * net.out * (pooled > 0)
                seen = net.embedding[won].reshape(filters, -1)
                grads[1] += seen.T * flow
                grads[2] += flow
                grads[3] += error * pooled
                grads[4] += error
                np.add.at(grads[0], won.ravel(), (net.filters.T * flow[:, None]).reshape(-1, dims))
            step += 1
            for p, g, m, v in zip(params, grads, mean, square):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            net.out_bias = float(out_bias[0])
    return net


def fit_quality(labelled: DataFrame, sample_docs: int = 3000, sample_chars: int = 20000) -> ByteConvNet:
    """Train on at most about ``sample_docs`` rows of ``doc_id, text, quality``.

    Texts of more than ``sample_chars`` characters, null texts and labels other than 0 and 1 are
    no training material; documents of any length are scored whole.
    """
    usable = labelled.where(f"text is not null and quality in (0, 1) and length(text) <= {sample_chars}")
    rows = bounded_sample(usable, "doc_id", sample_docs).select("doc_id", "text", "quality").limit(2 * sample_docs).collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.text))
    return train([r.text for r in rows], np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, model: ByteConvNet, name: str = "quality_score") -> DataFrame:
    """``docs`` with column ``name``, the probability of label 1, from each whole text alone.

    Null and empty texts get the score of an empty text. A column ``name`` that is
    already there is replaced; all others are kept, and so are repeated rows.
    """
    docs = docs.drop(name)
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField(name, DoubleType())]))
