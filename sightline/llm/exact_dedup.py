"""Exact duplicates by an extendible-hash index of the corpus's distinct texts.

A directory maps the leading bits of a text's hash to a bucket, and it doubles
until no bucket is overfull. Every row goes to its bucket, and only there are
texts of one hash compared byte by byte. The distinct ones are stored on shared
files: each task owns a range of buckets, and texts that share a hash are
chained within theirs. Rows then find their group in their bucket's chain.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import send_if_small, store

BUCKET_TEXTS = 1 << 16


def _slot(depth: int) -> Column:
    """The leading ``depth`` bits of the column ``hash``."""
    return F.shiftrightunsigned(F.shiftrightunsigned("hash", 1), 63 - depth) if depth else F.lit(0).cast("long")


def in_buckets(rows: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """``rows`` with the ``bucket`` of their column ``hash``."""
    return rows.join(directory, _slot(depth) == F.col("slot")).drop("slot")


def build_directory(hashes: DataFrame, capacity: int = BUCKET_TEXTS) -> tuple[DataFrame, int]:
    """The bucket of every directory slot, and the directory's depth in bits.

    ``hashes`` has each ``hash`` of a text once. A bucket covers the fewest
    leading bits that keep it within ``capacity`` hashes.
    """
    depth = max(0, math.ceil(math.log2(max(1, hashes.count()) / capacity)))
    while True:
        counts = hashes.groupBy(_slot(depth).alias("slot")).count()
        if depth >= 40 or (counts.agg(F.max("count")).first()[0] or 0) <= capacity:
            break
        depth += 1
    levels = counts.select("slot", "count", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits"))
    prefix = F.expr(f"shiftright(slot, {depth} - bits)")
    fits = (levels.groupBy("bits", prefix.alias("prefix")).agg(F.sum("count").alias("n"))
            .where((F.col("n") <= capacity) | (F.col("bits") == depth)))
    slots = (levels.withColumn("prefix", prefix).join(fits, ["bits", "prefix"])
             .groupBy("slot").agg(F.min(F.struct("bits", "prefix")).alias("b")))
    return slots.select("slot", F.expr(f"shiftleft(b.prefix, {depth} - b.bits)").alias("bucket")), depth


def open_index(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = BUCKET_TEXTS
               ) -> tuple[DataFrame, DataFrame, int]:
    """Build the index of ``docs``; returns its stored entries, its directory and the directory's depth."""
    value = F.coalesce(F.col(text), F.lit(""))
    directory, depth = build_directory(store(docs.select(F.xxhash64(value).alias("hash")).distinct(), "text-hashes"), capacity)
    directory = send_if_small(store(directory, "text-directory"))
    rows = docs.select(F.col(key).alias("key"), value.alias("value"), F.xxhash64(value).alias("hash"))
    # Copies are counted before they move, so that a hot text is one row of each task.
    entries = store(in_buckets(rows, directory, depth).groupBy("bucket", "hash", "value")
                    .agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size"))
                    .select("bucket", "hash", F.sha2("value", 256).alias("digest"), "keep_id", "group_size"), "distinct-texts")
    chain = Window.partitionBy("bucket", "hash").orderBy("digest")
    index = store(entries.repartitionByRange("bucket", "hash").withColumn("link", F.row_number().over(chain))
                  .select("bucket", "hash", "link", "digest", "keep_id", "group_size"), "text-index")
    return index, directory, depth


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = BUCKET_TEXTS) -> DataFrame:
    """The stored index: bucket, hash, link (place in the hash's chain), digest, keep_id, group_size."""
    return open_index(docs, key, text, capacity)[0]


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     capacity: int = BUCKET_TEXTS) -> DataFrame:
    """Group rows with identical texts; of each group the row with the largest key stays.

    Returns one row per input row: key, keep_id, group_size, kept, text_sha256.
    Null texts count as empty. Rows that repeat key and text count towards
    group_size and are all marked kept. A null key stays only where its group
    has no other. Other columns of ``docs`` are not read.
    """
    index, directory, depth = open_index(docs, key, text, capacity)
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(value).alias("hash"), F.sha2(value, 256).alias("digest"))
    return in_buckets(rows, directory, depth).join(index, ["bucket", "hash", "digest"]).select(
        F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, that with the largest key, and all its columns."""
    value = F.coalesce(F.col(text), F.lit(""))
    # Null keys equal each other within a struct.
    same = ["_hash", "_digest", "_key"]
    kept = build_index(docs, key, text).select(
        F.col("hash").alias("_hash"), F.col("digest").alias("_digest"), F.struct(F.col("keep_id").alias("key")).alias("_key"))
    rows = docs.withColumns({"_hash": F.xxhash64(value), "_digest": F.sha2(value, 256),
                             "_key": F.struct(F.col(key).alias("key"))})
    return rows.join(kept, same, "left_semi").dropDuplicates(same).select(docs.columns)
