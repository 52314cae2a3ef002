"""Quality scores for documents by a factorisation machine.

Features are hashed words, statistics of the text's structure and metadata
columns. Besides a weight, every feature has a short vector; the dot product of
two vectors is the weight of that pair of features. The sum over all pairs needs
no pairs: per vector component it is half of (sum of x v) squared minus the sum
of (x v) squared, which is linear in the number of features.

The model is learned from a bounded sample of labelled documents and sent to the
tasks, where it scores whole texts.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 14
FACTORS = 8
# Labelled documents that a model is learned from, at most.
TRAINING_ROWS = 10_000
_EPOCHS = 8
_BATCH = 128
_CHAR_CLASSES = (
    range(ord("A"), ord("Z") + 1),
    range(ord("a"), ord("z") + 1),
    range(ord("0"), ord("9") + 1),
    range(128, 256),
    b".,;:",
    b"!?",
    b"#*$%&|<>=@~^_+/\\{}[]",
    b"\"'()-",
    b"\n",
)
_CLASS_OF_BYTE = np.zeros((256, len(_CHAR_CLASSES)))
for _i, _chars in enumerate(_CHAR_CLASSES):
    _CLASS_OF_BYTE[list(_chars), _i] = 1


def structure(text: bytes, words: int, distinct: int) -> list[float]:
    """Shares of character classes, word length and repetition of a text."""
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = histogram @ _CLASS_OF_BYTE / max(len(text), 1)
    return [*np.sqrt(shares), np.log1p(len(text) / max(words, 1)), np.log1p(words), distinct / max(words, 1)]


@dataclass
class Features:
    """Sparse rows: ``index`` and ``value`` of all rows in a line, ``size`` per row."""

    index: np.ndarray
    value: np.ndarray
    size: np.ndarray

    def take(self, rows: np.ndarray) -> Features:
        starts = (np.cumsum(self.size) - self.size)[rows]
        size = self.size[rows]
        at = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())
        return Features(self.index[at], self.value[at], size)


def featurize(texts: list[str | None], metadata: np.ndarray) -> Features:
    """Features of whole texts: distinct words by hash, then structure and metadata.

    Words that share a bucket add up, so a row has at most one entry per bucket, however long its text.
    """
    index, value, size = [], [], []
    for text, extra in zip(texts, metadata):
        raw = (text or "").encode("utf-8", "replace")
        words = raw.lower().split()
        distinct = set(words)
        hashes = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) % WORD_BUCKETS
        buckets, uses = np.unique(hashes, return_counts=True)
        dense = [*structure(raw, len(words), len(distinct)), *extra, 1.0]
        index += [buckets, np.arange(WORD_BUCKETS, WORD_BUCKETS + len(dense))]
        value += [uses / np.sqrt(max(len(distinct), 1)), np.array(dense)]
        size.append(len(buckets) + len(dense))
    return Features(np.concatenate(index), np.concatenate(value), np.array(size))


@dataclass
class FactorisationMachine:
    """Weights and vectors of a learned model; ``centre`` and ``scale`` belong to the dense features."""

    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def _scaled(self, x: Features) -> np.ndarray:
        dense = x.index >= WORD_BUCKETS
        at = x.index[dense] - WORD_BUCKETS
        value = x.value.copy()
        value[dense] = np.clip((value[dense] - self.centre[at]) / self.scale[at], -4, 4) / 4
        return value

    def _margins(self, x: Features, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.cumsum(x.size) - x.size
        terms = self.vectors[x.index] * value[:, None]
        sums = np.add.reduceat(terms, starts, axis=0)
        pairs = (sums**2 - np.add.reduceat(terms**2, starts, axis=0)).sum(axis=1) / 2
        return np.add.reduceat(self.weights[x.index] * value, starts) + pairs, sums, terms

    def score(self, x: Features) -> np.ndarray:
        """Probability of label 1 per row."""
        return 1 / (1 + np.exp(-np.clip(self._margins(x, self._scaled(x))[0], -30, 30)))

    def gradient(self, x: Features, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value = self._scaled(x)
        margin, sums, terms = self._margins(x, value)
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label) / len(label)
        by_entry = np.repeat(error, x.size) * value
        vectors = by_entry[:, None] * (np.repeat(sums, x.size, axis=0) - terms)
        n = len(self.weights)
        return np.bincount(x.index, by_entry, n), np.stack([np.bincount(x.index, v, n) for v in vectors.T], axis=1)


def learn(x: Features, label: np.ndarray, seed: int = 0) -> FactorisationMachine:
    """Fit a model by Adam on the logistic loss, both labels weighing the same in total."""
    rng = np.random.default_rng(seed)
    dense = x.value[x.index >= WORD_BUCKETS].reshape(len(label), -1)
    centre, scale = dense.mean(axis=0), dense.std(axis=0) + 1e-3
    centre[-1], scale[-1] = 0, 0.25  # the constant feature stays 1
    features = WORD_BUCKETS + dense.shape[1]
    model = FactorisationMachine(np.zeros(features), rng.normal(0, 0.05, (features, FACTORS)), centre, scale)
    ones = label.mean()
    weight = np.where(label == 1, 0.5 / max(ones, 1e-9), 0.5 / max(1 - ones, 1e-9)) if 0 < ones < 1 else np.ones(len(label))
    parameters = (model.weights, model.vectors)
    first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(_EPOCHS):
        order = rng.permutation(len(label))
        for i in range(0, len(order), _BATCH):
            rows, step = order[i : i + _BATCH], step + 1
            for p, g, m, v in zip(parameters, model.gradient(x.take(rows), label[rows], weight[rows]), first, second):
                g += 1e-5 * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: tuple[str, ...] = ("n_chars",),
    training_rows: int = TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> FactorisationMachine | None:
    """Learn from documents with a label: ``labels`` has ``id`` and ``label`` (0 or 1).

    At most ``training_rows`` labelled ids are used, chosen by hash; their
    features, not their texts, reach Spark's driver. Returns None without labels.
    """
    chosen = labels.where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(training_rows)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), _metadata(metadata).alias("metadata"))

    @F.pandas_udf("index array<int>, value array<float>")
    def features(texts: pd.Series, extra: pd.Series) -> pd.DataFrame:
        parts = [featurize([t], np.array([m])) for t, m in zip(texts, extra)]
        return pd.DataFrame({"index": [p.index.astype(np.int32) for p in parts], "value": [p.value.astype(np.float32) for p in parts]})

    found = rows.join(F.broadcast(chosen), "id").select("id", "label", features("text", "metadata").alias("f"))
    table = found.select("id", "label", "f.index", "f.value").toArrow().combine_chunks().sort_by([("id", "ascending"), ("label", "ascending")])
    if not len(table):
        return None
    index, value = table["index"].combine_chunks(), table["value"].combine_chunks()
    x = Features(
        index.flatten().to_numpy().astype(np.int64),
        value.flatten().to_numpy().astype(np.float64),
        index.value_lengths().to_numpy().astype(np.int64),
    )
    return learn(x, table["label"].to_numpy().astype(np.float64))


def _metadata(columns: tuple[str, ...]) -> F.Column:
    """Numeric metadata on a log scale; missing, negative and non-numeric values count as 0."""
    logs = [F.coalesce(F.log1p(F.greatest(F.col(c).try_cast("double"), F.lit(0.0))), F.lit(0.0)) for c in columns]
    return F.array(*logs).cast("array<double>")


def score_quality(
    docs: DataFrame,
    model: FactorisationMachine | None,
    metadata: tuple[str, ...] = ("n_chars",),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``id`` and ``score`` (0 to 1, higher is better) for every row.

    Null texts count as empty and are scored like any other. Without a model
    every score is 0.5. Repeated rows stay, other columns are ignored, and an
    empty table gives an empty result.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series, extra: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(0.5, index=texts.index)
        scores = [model.score(featurize(texts[i : i + 64].tolist(), extra[i : i + 64])) for i in range(0, len(texts), 64)]
        return pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    return docs.select(F.col(id_column).alias("id"), score(F.col(text_column), _metadata(metadata)).alias("score"))
