"""Whitening of embeddings with exact integer statistics.

Entries become integers. All sums of products come from bit planes: bit b of one
dimension over many rows is packed into machine words, and the set bits that two
planes share count their products. The sums are exact, whatever the order of
tasks, and are centred as integers before the eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100_000
LARGEST = float(1 << 20)


def to_integers(vectors: np.ndarray) -> np.ndarray:
    """Entries in steps of 1/1024, rounded down and shifted."""
    return np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64) + SHIFT


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of the products of every two columns, as Python integers."""
    least = x.min(axis=0)
    y = x - least
    bits, (n, size) = max(1, int(y.max()).bit_length()), x.shape
    planes = np.zeros((size, bits, -(-n // 64) * 8), np.uint8)
    for b in range(bits):
        planes[:, b, :-(-n // 8)] = np.packbits(((y >> b) & 1).astype(np.uint8), axis=0).T
    planes = planes.view(np.uint64)
    total = np.zeros((size, size), object)
    for i in range(size):
        by_weight = np.zeros((size - i, 2 * bits), np.int64)
        for b in range(bits):
            shared = np.bitwise_count(planes[i, b] & planes[i:]).sum(axis=2, dtype=np.int64)
            by_weight[:, b:b + bits] += shared
        total[i, i:] = total[i:, i] = by_weight.astype(object) @ [1 << w for w in range(2 * bits)]
    # Undo the shift to the least value: (y + a)(z + b) = yz + ay + bz + ab.
    least, sums = least.astype(object), y.sum(axis=0).astype(object)
    return total + np.outer(least, sums) + np.outer(sums, least) + n * np.outer(least, least)


class Whitener:
    """Means, eigenvectors and eigenvalues from the exact sums of a set of integer vectors."""

    def __init__(self, n: int, sums: np.ndarray, products: np.ndarray, most: int):
        self.n, self.size = n, len(sums)
        covariance = ((n * products - np.outer(sums, sums)) / n ** 2).astype(np.float64)
        values, axes = np.linalg.eigh(covariance)
        trace = float(np.trace(covariance))
        kept = [k for k in np.argsort(-values, kind="stable")[:most] if values[k] > 1e-12 * trace]
        self.axes = axes[:, kept] / np.sqrt(values[kept])
        self.explained = values[kept] / trace if trace else values[kept]
        error = self.axes.T @ covariance @ self.axes - np.eye(len(kept))
        self.identity_error = float(np.abs(error).max(initial=0))
        self.middle = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([n * int(m) - s for m, s in zip(self.middle, sums)], np.int64)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Centred rows of ``x`` along the components, each with variance 1."""
        return (x - self.middle + self.rest / self.n) @ self.axes

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """Exact squared length of ``n`` times each centred row."""
        away, n, rest = x - self.middle, self.n, self.rest
        farthest = int(np.abs(away).max(initial=0))
        if farthest * max(farthest, n) * self.size >= 1 << 62:  # beyond machine integers
            away, rest = away.astype(object), rest.astype(object)
        squares, mixed = (away * away).sum(axis=1).tolist(), (away @ rest).tolist()
        rest = sum(int(r) ** 2 for r in self.rest)
        return [Decimal(n * n * s + 2 * n * m + rest) for s, m in zip(squares, mixed)]


def _usable(vector: Column) -> Column:
    return F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_whitener(vectors: DataFrame, vector: str = "embedding", most: int = 8) -> Whitener | None:
    """Fit on every row of ``vectors``, whose arrays have one length and finite entries; None without rows."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = to_integers(_matrix(batch.column(0)))
                total = total + cross_products(np.hstack([np.ones((len(x), 1), np.int64), x]))
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            values = pa.array([Decimal(v) for v in total[i, j].tolist()], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "total"])

    # One row for every two dimensions, whatever the number of vectors.
    rows = (vectors.select(vector).mapInArrow(add_up, "i int, j int, total decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect())
    if not rows:
        return None
    size = 1 + max(r["j"] for r in rows)
    table = np.zeros((size, size), object)
    for i, j, total in rows:
        table[i, j] = table[j, i] = int(total)
    return Whitener(table[0, 0], table[0, 1:], table[1:, 1:], most)


def whiten(embeddings: DataFrame, most: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector along the ``most`` strongest components.

    Returns one row per vector and component: key, component (from 1), n,
    deviation (decimal), whitened, explained and identity_error. Left out are
    null vectors, vectors with null, non-finite or huge (2**20 or more) entries,
    and those that are not of the commonest length. Components without variance
    are left out too, so equal vectors alone give no rows. Repeated rows and
    keys count each time; other columns are not read.
    """
    kind = embeddings.schema[key].dataType.simpleString()
    schema = (f"key {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    usable = embeddings.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(_usable(F.col("vector")))
    length = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    usable = usable.where(F.size("vector") == (length["size"] if length else 0))
    model = fit_whitener(usable, "vector", most) if length and length["size"] else None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or model is None:
                continue
            x, k = to_integers(_matrix(batch.column(1))), len(model.explained)
            of = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(of), model.n)), pa.array(model.deviations(x), pa.decimal128(38, 0)).take(pa.array(of)),
                 pa.array(model.whiten(x).ravel()), pa.array(np.tile(model.explained, len(x))),
                 pa.array(np.full(len(of), model.identity_error))],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, schema).withColumnRenamed("key", key)
