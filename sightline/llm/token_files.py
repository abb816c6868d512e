"""Token-id files: a corpus as range-coded ids in key order.

Every row of a folder of token files is a segment: the keys and lengths of its
documents, one static frequency table counted over all its ids, and the blocks
that share this table. Segments, blocks and the checkpoints in them can each be
decoded alone. Parts follow each other in key order, as do a part's segments.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.rans import Coder, quantise
from sightline.llm.tokens import as_binary, token_ids

SEGMENT_IDS, BLOCK_IDS = 1 << 22, 1 << 19


def encode_segment(ids: np.ndarray) -> tuple[bytes, list[bytes]]:
    """The frequency table of ``ids`` and the blocks that it codes."""
    shares = quantise(np.bincount(ids))
    coder = Coder(shares)
    return (zlib.compress(shares.astype("<u4").tobytes(), 1),
            [coder.encode(ids[k:k + BLOCK_IDS]) for k in range(0, len(ids), BLOCK_IDS)])


def decode_segment(table: bytes, blocks: list[bytes]) -> np.ndarray:
    """The ids of a segment; a damaged block raises ValueError."""
    coder = Coder(np.frombuffer(zlib.decompress(table), "<u4").astype(np.int64))
    return np.concatenate([coder.decode(block) for block in blocks])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every whole text of ``docs`` into token files at ``path``, in ascending order of ``key``.

    Each document ends with ``end_id``; null texts are empty. Rows with a null
    key come first, and rows that repeat a key follow in order of their text.
    Other columns of ``docs`` are not read. An empty table gives no segments.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encode_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = token_ids(tokenizer_path), TaskContext.get().partitionId(), 0
        keys, ids, lengths, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            table, blocks = encode_segment(np.concatenate(ids))
            columns = {"part": part, "first": first, "n_ids": size, "keys": keys, "lengths": np.concatenate(lengths),
                       "table": table, "blocks": blocks}
            return pa.RecordBatch.from_pylist([columns], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema({
                "part": pa.int32(), "first": pa.int64(), "n_ids": pa.int64(), "keys": pa.list_(batch.column(0).type),
                "lengths": pa.list_(pa.int64()), "table": pa.binary(), "blocks": pa.list_(pa.binary())})
            for row, some, bounds in encoder.encode(batch.column(1), end_id):
                keys += batch.column(0).slice(row, len(bounds) - 1).to_pylist()
                ids.append(some)
                lengths.append(np.diff(bounds))
                size += len(some)
                if size >= SEGMENT_IDS:
                    yield segment()
                    first, keys, ids, lengths, size = first + size, [], [], [], 0
        if keys:
            yield segment()

    (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(encode_part, f"part int, first long, n_ids long, keys array<{kind}>, lengths array<long>, "
                              "table binary, blocks array<binary>")
     .write.parquet(path, compression="none"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: key, start (ids of all documents before it) and ids.

    ``ids`` holds unsigned 32-bit little-endian ids, the end id included.
    Segments are decoded in parallel and their checksums verified.
    """
    segments = spark.read.parquet(path)
    kind = segments.schema["keys"].dataType.elementType.simpleString()
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, keys, lengths, table, blocks = (batch.column(k)[row] for k in range(5))
                ids = decode_segment(table.as_py(), blocks.as_py()).astype("<u4", copy=False)
                bounds = np.concatenate([[0], np.cumsum(lengths.values.to_numpy())])
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(start.as_py() + bounds[:-1]), as_binary(ids, bounds)],
                                                 ["key", "start", "ids"])

    # One row of two numbers per written part: small enough to send to every task at any corpus size.
    return (segments.join(F.broadcast(parts), "part")
            .select((F.col("before") + F.col("first")).alias("start"), "keys", "lengths", "table", "blocks")
            .mapInArrow(decode, f"key {kind}, start long, ids binary"))
