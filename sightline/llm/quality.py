"""Text quality from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector; a word's own vector is the sum of
the index vectors of its neighbours over the whole corpus. A text is pooled into
the mean and spread of its words' vectors and the likeness of neighbouring
words, which a two-layer network scores.
Its probabilities are calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.learning import Adam, is_held_out
from sightline.llm.words import hash_words, text_slices

VOCABULARY, SIZE, NONZERO, REACH = 1 << 13, 32, 4, 2
POOLED = 2 * SIZE + 2
SAMPLE_ROWS = 20_000
HIDDEN, EPOCHS, BATCH = 32, 40, 256
THRESHOLD = 0.3


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the neighbours' index vectors for every hashed word of a task's texts."""
    sums = np.zeros(VOCABULARY * SIZE)
    for batch in batches:
        for _, data, bounds in text_slices(batch.column(0)):
            words, rows = hash_words(data, bounds, marks=True)
            bucket = (words % VOCABULARY).astype(np.int64) * SIZE
            cells, signs = [], []
            for reach in range(1, REACH + 1):
                near = np.flatnonzero(rows[reach:] == rows[:-reach])
                for of, neighbour in ((near, near + reach), (near + reach, near)):
                    for k in range(NONZERO):
                        bits = words[neighbour] >> np.uint64(13 + 10 * k)
                        cells.append(bucket[of] + (bits % np.uint64(SIZE)).astype(np.int64))
                        signs.append(((bits >> np.uint64(8)) & np.uint64(1)).astype(np.float64) * 2 - 1)
            if cells:
                sums += np.bincount(np.concatenate(cells), np.concatenate(signs), len(sums))
    table = sums.reshape(VOCABULARY, SIZE)
    seen = np.flatnonzero(table.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(seen)] + [pa.array(table[seen, k]) for k in range(SIZE)],
                                     ["bucket"] + [f"v{k}" for k in range(SIZE)])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all hashed words, from every text of ``docs``; the table has a fixed size."""
    columns = [f"v{k}" for k in range(SIZE)]
    rows = (docs.select(text).mapInArrow(_neighbour_sums, "bucket long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns])).toPandas()
    vectors = np.zeros((VOCABULARY, SIZE), np.float32)
    values = rows[columns].to_numpy(np.float64)
    length = np.linalg.norm(values, axis=1, keepdims=True)
    vectors[rows["bucket"].to_numpy(np.int64)] = values / np.maximum(length, 1e-9)
    return vectors


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, its neighbours' likeness and its length; zeros without words."""
    pooled = np.zeros((len(texts), POOLED), np.float32)
    for first, data, bounds in text_slices(texts):
        words, rows = hash_words(data, bounds, marks=True)
        if not len(words):
            continue
        found = vectors[(words % VOCABULARY).astype(np.int64)]
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        counts = np.diff(starts, append=len(rows))[:, None]
        mean = np.add.reduceat(found, starts, axis=0) / counts
        square = np.add.reduceat(found * found, starts, axis=0) / counts
        spread = np.sqrt(np.maximum(square - mean * mean, 0))
        alike = np.zeros(len(rows), np.float32)
        alike[1:] = np.einsum("ij,ij->i", found[1:], found[:-1]) * (rows[1:] == rows[:-1])
        alike = np.add.reduceat(alike, starts)[:, None] / counts
        pooled[first + rows[starts]] = np.hstack([mean, spread, alike, np.log1p(counts) / 10])
    return pooled


class QualityModel:
    """Two-layer network on pooled vectors, with a temperature for its probabilities."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.centre, self.scale = np.zeros(POOLED, np.float32), np.ones(POOLED, np.float32)
        self.weights = {"in": np.zeros((POOLED, HIDDEN), np.float32), "bias": np.zeros(HIDDEN, np.float32),
                        "out": np.zeros(HIDDEN, np.float32), "base": np.zeros(1, np.float32)}
        self.temperature = 1.0

    def fit(self, pooled: np.ndarray, labels: np.ndarray, seed: int = 5) -> None:
        """Train on four fifths of the rows; set the temperature on the rest. Without rows every score is 0.5."""
        if not len(labels):
            return
        rng = np.random.default_rng(seed)
        self.centre, self.scale = pooled.mean(axis=0), pooled.std(axis=0) + 1e-4
        x, w = (pooled - self.centre) / self.scale, self.weights
        w["in"][:] = rng.normal(0, 1 / np.sqrt(x.shape[1]), w["in"].shape)
        w["out"][:] = rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN)
        order = rng.permutation(len(x))
        rest, train = (order[:len(x) // 5], order[len(x) // 5:]) if len(x) >= 50 else (order, order)
        adam = Adam(w, 0.003)
        for _ in range(max(EPOCHS, 20_000 // len(train))):
            rng.shuffle(train)
            for first in range(0, len(train), BATCH):
                some = train[first:first + BATCH]
                hidden = np.tanh(x[some] @ w["in"] + w["bias"])
                error = (_sigmoid(hidden @ w["out"] + w["base"]) - labels[some]) / len(some)
                back = np.outer(error, w["out"]) * (1 - hidden * hidden)
                adam.step({"in": x[some].T @ back + 1e-4 * w["in"], "bias": back.sum(axis=0),
                           "out": hidden.T @ error + 1e-4 * w["out"], "base": error.sum(keepdims=True)})
        logits, target = self._logits(pooled[rest]), labels[rest]
        losses = {t: np.mean(np.logaddexp(0, np.where(target == 1, -1, 1) * logits / t))
                  for t in np.geomspace(0.25, 8, 41)}
        self.temperature = float(min(losses, key=losses.get))

    def _logits(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.tanh((pooled - self.centre) / self.scale @ self.weights["in"] + self.weights["bias"])
        return hidden @ self.weights["out"] + self.weights["base"]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        return _sigmoid(self._logits(pool(texts, self.vectors)) / self.temperature).astype(np.float64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``sample_rows`` labelled documents at most that are not held out.

    The word vectors come from all documents. Rows without a label are skipped.
    """
    model = QualityModel(word_vectors(docs, text))
    vectors = model.vectors
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~is_held_out(F.col(key)))
              .select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(sample_rows))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pool(batch.column(2), vectors).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(rows))],
                                             ["key", "label", "pooled"])

    # The sample has a fixed number of rows of two numbers.
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
            .select("key", "label", "text").mapInArrow(pooled, "key long, label double, pooled array<double>")
            .toPandas().sort_values(["key", "label"]))
    if len(rows):
        model.fit(np.array(rows["pooled"].tolist(), np.float32), rows["label"].to_numpy(np.float32))
    return model


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: key, held_out, score (0 to 1) and predicted (1 from a score of 0.3).

    Null and empty texts get the score of a text without words. Returns one row
    per input row; other columns of ``docs`` are not read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1)))],
                                             ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    scored = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        score, f"key {kind}, score double")
    return scored.select(F.col("key").alias(key), is_held_out(F.col("key")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is predicted to be of low quality."""
    model = train_quality(docs, labels, key, text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column(text)) >= THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)
