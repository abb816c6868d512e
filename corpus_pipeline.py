"""Turns raw documents into packed training sequences, one stored stage after another.

Every stage takes (spark, docs, folder), works on all documents that the stage
before it kept, and returns a DataFrame. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.llm import decontaminate, exact_dedup, near_dedup, packing, quality
from sightline.llm.queries import tokenizer_file
from sightline.session import store


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is predicted to be of low quality."""
    return quality.keep_good_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents' tokens into sequences of 4096."""
    return packing.pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality", filter_quality),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("benchmark_passages", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"corpus-{name}")
    return docs
