"""Token counts of whole texts, without merging what is known to be one token.

Most words of a corpus are tokens of the vocabulary. Which vocabulary strings
encode alone as exactly one token is proved once, offline; texts then count
those directly and only the remaining pieces go through the tokenizer's merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.tokens import ByChunk, load_tokenizer


def whole_tokens(tokenizer_path: str) -> frozenset[str]:
    """Vocabulary strings that the tokenizer encodes, taken alone, as that one token."""
    tokenizer = load_tokenizer(tokenizer_path)
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(text for i, text, e in zip(ids, texts, encoded) if e.ids == [i])


@lru_cache(maxsize=4)
def token_counter(tokenizer_path: str) -> ByChunk:
    """Counts the tokens of texts; one per Python process, which proves the whole tokens once."""
    whole = whole_tokens(tokenizer_path)
    return ByChunk(tokenizer_path, lambda tokenizer, piece: 1 if piece in whole
                   else len(tokenizer.encode(piece, add_special_tokens=False).ids), 0)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Bytes and tokens of each row's whole text, and whether it exceeds ``limit`` tokens.

    Returns one row per input row: ``key``, n_bytes, n_tokens, over_limit.
    Null texts count as empty, with 0 bytes and tokens. No special tokens are
    added; special strings spelled out in a text count as the tokenizer has them.
    Other columns of ``docs`` are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_path)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            counts = np.fromiter(map(counter, texts.to_pylist()), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(counts)],
                ["key", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    counted = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        count, f"key {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
