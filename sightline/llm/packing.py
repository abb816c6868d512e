"""Packing of documents into training sequences along a space-filling curve.

Documents that use the same words get near places on a Hilbert curve through a
space of few dimensions. The corpus is sorted along the curve and cut into
sequences, so neighbours in a sequence are alike and nothing needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.tokens import as_binary, token_ids
from sightline.llm.words import hash_words, text_slices
from sightline.session import store

DIMENSIONS, GRID_BITS = 4, 12


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whose values are below ``2**bits``."""
    axes = [a.astype(np.int64) for a in cells.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k, axis in enumerate(axes):
            set_here = (axis >> level) & 1 == 1
            swap = np.where(set_here, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(set_here, low, swap)
            axes[k] = axes[k] ^ swap
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flip) >> level) & 1)
    return key


def curve_places(texts: pa.Array) -> np.ndarray:
    """Curve place of each text, from the direction of its summed word hashes."""
    sums = np.zeros((len(texts), DIMENSIONS))
    for first, data, bounds in text_slices(texts):
        words, rows = hash_words(data, bounds)
        for k in range(DIMENSIONS):
            share = ((words >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.float64) - 32767.5
            sums[first:first + len(bounds) - 1, k] = np.bincount(rows, share, len(bounds) - 1)
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    unit = np.divide(sums, length, out=np.zeros_like(sums), where=length > 0)
    top = (1 << GRID_BITS) - 1
    return hilbert_key(np.clip((unit + 1) / 2 * top, 0, top).astype(np.int64), GRID_BITS)


def pack_sequences(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 4096, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Cut the token ids of all texts into sequences of ``size``.

    Returns one row per piece of a document: key, start (its ids before the
    piece), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset in the sequence. A document's ids end with ``end_id``; null texts
    are empty. All sequences are full but the last ones, which take what is left
    in lengths that are powers of two and so need no padding either. Repeated
    keys are separate documents; other columns of ``docs`` are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer_path)
        for batch in batches:
            for first, ids, bounds in encoder.encode(batch.column(1), end_id):
                some = batch.slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(curve_places(some.column(1))), as_binary(ids, bounds)], ["key", "place", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    tokens = store(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                   .mapInArrow(encode, f"key {kind}, place long, ids binary")
                   .withColumn("row", F.monotonically_increasing_id()), "packing-tokens", compression="zstd")
    order = ["place", "key", "row"]
    lined_up = store(tokens.select(*order, (F.octet_length("ids") / 4).cast("long").alias("n"))
                     .repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "packing-order")
    parts = lined_up.groupBy("part").agg(F.sum("n").alias("size"))
    total = parts.agg(F.sum("size")).first()[0] or 0
    earlier = (Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(*earlier)),
                                            F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(*earlier)
    # One row of two numbers per written part: small enough to send to every task at any corpus size.
    places = (lined_up.withColumn("inside", F.coalesce(F.sum("n").over(within), F.lit(0)))
              .join(F.broadcast(parts), "part")
              .select("row", "n", (F.col("before") + F.col("inside")).alias("first")))
    sequence_of, start_of, end_of = _cuts(total, size)
    first, last = F.col("first"), F.col("first") + F.col("n")
    pieces = (tokens.join(places, "row")
              .withColumn("sequence_id", F.explode(F.sequence(sequence_of(first), sequence_of(last - 1))))
              .withColumn("from", F.greatest(first, start_of(F.col("sequence_id"))))
              .withColumn("to", F.least(last, end_of(F.col("sequence_id")))))
    start, length = F.col("from") - first, F.col("to") - F.col("from")
    return pieces.select(
        F.col("key").alias(key), start.alias("start"), length.alias("length"),
        F.substring("ids", (4 * start + 1).cast("int"), (4 * length).cast("int")).alias("ids"),
        F.col("n").alias("doc_tokens"), "sequence_id",
        (F.col("from") - start_of(F.col("sequence_id"))).alias("offset"))


def _cuts(total: int, size: int):
    """Functions from a place in the corpus to its sequence, and from a sequence to its first place and its end."""
    full, rest = divmod(total, size)
    tail = [full * size]
    for bit in range(rest.bit_length() - 1, -1, -1):
        if rest >> bit & 1:
            tail.append(tail[-1] + (1 << bit))
    ends = F.array(*[F.lit(x).cast("long") for x in tail])

    def sequence_of(place: Column) -> Column:
        passed = F.size(F.filter(ends, lambda e: e <= place)).cast("long")
        return F.when(place < full * size, F.floor(place / size)).otherwise(full + passed - 1)

    def end_of(sequence: Column) -> Column:
        return F.when(sequence < full, (sequence + 1) * size).otherwise(F.get(ends, (sequence - full + 1).cast("int")))

    return sequence_of, lambda sequence: end_of(sequence - 1), end_of
