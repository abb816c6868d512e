"""Importance resampling: draw the documents that look most like a target corpus.

Word n-grams fall into a fixed number of buckets. A bucket's gain says how much
likelier it is in the target than in the documents; a document's weight is the
mean gain of its n-grams. Gumbel noise from the document's key turns the highest
scores into a random draw without replacement, in proportion to the weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.interning import find_words, intern, text_pieces
from sightline.session import store

BUCKETS = 10_000

# Letters A-Z become small; every byte that is no digit, small letter or part of a non-ASCII character ends a word.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[128:] = _IS_WORD[ord("0"):ord("9") + 1] = _IS_WORD[ord("a"):ord("z") + 1] = True


class NgramTable:
    """The n-grams of one piece of text: a slot for each distinct one, and the slot and row of each occurrence."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, longest: int, repeated: int, n_buckets: int):
        data = _LOWER[data]
        starts, ends, rows = find_words(_IS_WORD[data], bounds)
        self.words = np.bincount(rows[repeated:], minlength=len(bounds) - 1)
        if longest > 1:
            data, starts, ends = _joined(data, starts, ends)
        spans = [(starts[:len(starts) - k], ends[k:], rows[k:]) for k in range(min(longest, len(starts)))]
        # An n-gram lies in one row, and its last word is new to this piece.
        spans = [tuple(x[(r == rows[:len(r)]) & (np.arange(k, len(rows)) >= repeated)] for x in (s, e, r))
                 for k, (s, e, r) in enumerate(spans)]
        starts, ends, self.rows = (np.concatenate(x) for x in zip(*spans)) if spans else (starts, ends, rows)
        self.slots, first = intern(data, starts, ends)
        view = memoryview(data)
        self.buckets = np.fromiter((zlib.crc32(view[a:b]) for a, b in zip(starts[first].tolist(), ends[first].tolist())),
                                   np.int64, len(first)) % n_buckets
        self.counts = np.bincount(self.slots, minlength=len(first))


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words alone, with one space after each, and their new places."""
    size = ends - starts
    after = np.cumsum(size + 1)
    shift = np.repeat(starts - (after - size - 1), size + 1)
    joined = data[np.minimum(np.arange(len(shift)) + shift, len(data) - 1)]
    joined[after - 1] = ord(" ")
    return joined, after - size - 1, after - 1


def _tables(column: pa.Array, longest: int, n_buckets: int) -> Iterator[tuple[int, NgramTable]]:
    for first, data, bounds, repeated in text_pieces(column, _IS_WORD[_LOWER], longest - 1):
        yield first, NgramTable(data, bounds, longest, repeated, n_buckets)


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, n_buckets: int = BUCKETS) -> np.ndarray:
    """How often the n-grams of all ``texts`` fall into each bucket; one fixed-size table per task is summed up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for _, table in _tables(batch.column(0), longest, n_buckets):
                np.add.at(total, table.buckets, table.counts)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = (texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(n_buckets, np.int64)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = (target + 1.0) * (all_corpus + n) / ((corpus + 1.0) * (all_target + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             seed: int = 2024, n_buckets: int = BUCKETS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, by their likeness to ``target``.

    Returns one row per input row: key, n_features (n-grams of up to ``longest``
    words), weight, score, and rank, which is null where a document is not
    drawn. Texts without words have weight 0. Equal scores are ranked by key;
    rows that repeat a key get the same noise and separate ranks, and null keys
    come first. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, n_buckets), bucket_counts(target, text, longest, n_buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for first, table in _tables(batch.column(1), longest, n_buckets):
                here, size = slice(first, first + len(table.words)), len(table.words)
                words[here] += table.words
                n[here] += np.bincount(table.rows, minlength=size)
                # Sums of integers below 2**53 are exact in doubles.
                gain = np.bincount(table.rows, gains[table.buckets][table.slots], size)
                total[here] += gain.astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                             ["key", "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
               .mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long")
               .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))
    return _ranked(store(weighed, "resampling-scores"), percent, least_words).withColumnRenamed("key", key)


def _ranked(scores: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Number the eligible rows from the highest score on, over range partitions, as far as they are drawn."""
    drawn = scores.where(F.col("n_words") >= least_words).count() * percent // 100
    order = [F.col("out"), F.col("score").desc(), F.col("key"), F.col("n_features")]
    lined_up = store(scores.withColumn("out", F.col("n_words") < least_words).repartitionByRange(*order)
                     .withColumn("part", F.spark_partition_id()), "resampling-order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row of two numbers per written part: small enough to send to every task at any corpus size.
    parts = lined_up.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (lined_up.join(F.broadcast(parts), "part").withColumn("place", place)
            .select("key", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")))
