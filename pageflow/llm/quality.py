"""Text quality scores by attention over passages.

A document is a bag of passages under one label. Each passage is encoded from the
characters and repetitions in it; a gate weighs the passages; and the weighted mean
is scored. Encoder, gate and score are learned together from document labels alone,
so a long text with one bad part can still be told from a clean one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.arrow_text import RollingHash, map_texts, text_bytes, word_bounds

#: At most so many labelled documents are used to learn from, with all their passages.
TRAINING_DOCS = 4096
PASSAGE_BYTES = 512
HIDDEN = 24
ATTENTION = 12
EPOCHS = 40
_BATCH = 128
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
FEATURES = 128 + 3


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A feature row for each passage, and the first passage of each text.

    Features: the share of each ASCII character, of other bytes, of words that repeat
    the word before, and the mean word length. An empty text has one passage of zeros.
    """
    data, bounds = text_bytes(texts)
    size = np.diff(bounds)
    count = np.maximum(1, -(-(size - 1) // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(count)])
    doc = np.repeat(np.arange(len(size)), size)
    passage = np.minimum(first[doc] + (np.arange(len(data)) - bounds[doc]) // PASSAGE_BYTES, first[doc + 1] - 1)
    out = np.zeros((first[-1], FEATURES), np.float32)
    counts = np.bincount(passage * 129 + np.minimum(data, 128), minlength=first[-1] * 129).reshape(-1, 129)
    counts[first[1:] - 1, 10] -= 1  # the line feed after each text
    total = np.maximum(counts.sum(axis=1), 1)
    out[:, :129] = np.sqrt(counts / total[:, None])
    starts, ends = word_bounds(data, ~_WHITE)
    if len(starts):
        words = RollingHash(data).of(starts, ends)
        again = np.zeros(len(words))
        again[1:] = words[1:] == words[:-1]
        at = passage[starts]
        number = np.maximum(np.bincount(at, minlength=first[-1]), 1)
        out[:, 129] = np.bincount(at, weights=again, minlength=first[-1]) / number
        out[:, 130] = np.log1p(np.bincount(at, weights=ends - starts, minlength=first[-1]) / number) / 4
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over a bag of passages, trained by gradient descent."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)

        def matrix(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {
            "encode": matrix(FEATURES, HIDDEN),
            "encode0": np.zeros(HIDDEN, np.float32),
            "what": matrix(HIDDEN, ATTENTION),
            "gate": matrix(HIDDEN, ATTENTION),
            "attend": matrix(ATTENTION, 1),
            "out": matrix(HIDDEN, 1),
            "out0": np.zeros(1, np.float32),
        }

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, tuple]:
        w = self.weights
        hidden = np.tanh(x @ w["encode"] + w["encode0"])
        what, gate = np.tanh(hidden @ w["what"]), _sigmoid(hidden @ w["gate"])
        energy = ((what * gate) @ w["attend"])[:, 0]
        doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
        energy = np.exp(energy - np.maximum.reduceat(energy, first[:-1])[doc])
        attention = energy / np.add.reduceat(energy, first[:-1])[doc]
        mean = np.add.reduceat(hidden * attention[:, None], first[:-1], axis=0)
        return _sigmoid((mean @ w["out"])[:, 0] + w["out0"]), (hidden, what, gate, attention, mean, doc)

    def gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        p, (hidden, what, gate, attention, mean, doc) = self.forward(x, first)
        d_out = ((p - y) / len(y))[:, None].astype(np.float32)
        d_mean = (d_out @ w["out"].T)[doc]
        pull = (hidden * d_mean).sum(axis=1)
        centre = np.add.reduceat(attention * pull, first[:-1])[doc]
        d_energy = (attention * (pull - centre))[:, None]
        d_both = d_energy @ w["attend"].T
        d_what = d_both * gate * (1 - what**2)
        d_gate = d_both * what * gate * (1 - gate)
        d_hidden = attention[:, None] * d_mean + d_what @ w["what"].T + d_gate @ w["gate"].T
        d_encode = d_hidden * (1 - hidden**2)
        return {
            "encode": x.T @ d_encode,
            "encode0": d_encode.sum(axis=0),
            "what": hidden.T @ d_what,
            "gate": hidden.T @ d_gate,
            "attend": (what * gate).T @ d_energy,
            "out": mean.T @ d_out,
            "out0": d_out.sum(axis=0),
        }

    def train(self, bags: list[np.ndarray], y: np.ndarray, seed: int = 11) -> None:
        """Adam with small batches and a falling step."""
        rng = np.random.default_rng(seed)
        m = {k: np.zeros_like(v) for k, v in self.weights.items()}
        v = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step, steps = 0, EPOCHS * -(-len(bags) // _BATCH)
        for _ in range(EPOCHS):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), _BATCH):
                part = order[at : at + _BATCH]
                first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in part])])
                step += 1
                rate = 0.01 * (1 - (step - 1) / steps)
                for k, g in self.gradients(np.concatenate([bags[i] for i in part]), first, y[part]).items():
                    g = g + 1e-4 * self.weights[k]
                    m[k] = 0.9 * m[k] + 0.1 * g
                    v[k] = 0.99 * v[k] + 0.01 * g * g
                    self.weights[k] -= (rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality", text_column: str = "text") -> AttentionModel:
    """Learns from a sample of the labelled documents, bounded by ``TRAINING_DOCS``.

    Rows without id or label are ignored, as are labels whose document is missing.
    Without any labelled document the scores mean nothing, but lie between 0 and 1.
    """
    known = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    # Hashes order the ids, so the draw is even and the same each time.
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    examples = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).join(F.broadcast(drawn), "doc_id")

    def features(texts: pa.Array) -> list[pa.Array]:
        x, first = passages(texts)
        return [pa.array([x[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())]

    rows = map_texts(examples, "text", ["doc_id", "label"], "bag binary", lambda: features).collect()
    rows = sorted({row["doc_id"]: row for row in rows}.values(), key=lambda row: row["doc_id"])
    model = AttentionModel()
    if rows:
        bags = [np.frombuffer(row["bag"], np.float32).reshape(-1, FEATURES) for row in rows]
        model.train(bags, np.array([row["label"] for row in rows], np.float32))
    return model


def score(docs: DataFrame, model: AttentionModel, carried: list[str], text_column: str = "text") -> DataFrame:
    """The ``carried`` columns with ``score``, the chance that the text is a good one.

    All passages of the whole text count. Null and empty texts are scored as a
    single passage without characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        forward = shared.value.forward
        return lambda texts: [pa.array(forward(*passages(texts))[0].astype(float), pa.float64())]

    return map_texts(docs, text_column, carried, "score double", start)
