"""Ready-made runs of the corpus operators over a folder of tables.

Each function takes a session and the folder with ``documents.parquet`` and its
companions, and returns one operator's full result. Tokenizer files are looked
for in the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import (decontaminate, exact_dedup, html_text, language, near_dedup, packing, quality, repetition,
                           resampling, sharding, token_count, token_files, whitening)
from sightline.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also re-parameterised ones."""
    return decontaminate.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = _table(spark, folder, "documents")
    return language.predict_language(docs, language.train_language(docs))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096, with a checksum of every piece."""
    pieces = packing.pack_sequences(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files and read them back: place, size and checksum of each."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted quality of every document."""
    docs = _table(spark, folder, "documents")
    return quality.score_quality(docs, quality.train_quality(docs, _table(spark, folder, "labels")))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of near duplicates."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents with near-equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, folder, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_count.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it may stay."""
    return repetition.repetition_rules(_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts; the rest without a rank."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight strongest components, each with variance 1.

    ``deviation`` is null where it is beyond a long; ``exact_deviation`` never is.
    """
    return (whitening.whiten(_table(spark, folder, "embeddings")).withColumnRenamed("deviation", "exact_deviation")
            .select("vec_id", "component", "n", F.expr("try_cast(exact_deviation AS long)").alias("deviation"), "whitened",
                    "explained", "identity_error", "exact_deviation"))
