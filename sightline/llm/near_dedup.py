"""Near duplicates by DartMinHash signatures.

A text is a weighted set of its runs of five words. Every element throws darts,
placed by hashes, into its region of weight; a signature keeps for each of its
coordinates the dart that comes earliest. Two texts share a coordinate's dart
with the probability of their weighted Jaccard similarity. Texts that share a
whole band of coordinates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.components import connected_components
from sightline.llm.words import hash_words, mix, shingles, text_slices
from sightline.session import store

WORDS, SIMILARITY = 5, 0.8
BANDS, BAND_WIDTH = 32, 8
CHUNK = 64
# Chance of at most 0, 1, 2 ... darts in a region of unit area.
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
_UNIT = 2.0 ** -32


def dart_signatures(elements: np.ndarray, weights: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Signatures of ``n_rows`` weighted sets, ``size`` darts each; zeros where a set is empty.

    ``elements`` are hashes, with their positive ``weights`` and ascending
    ``rows``. A region of unit weight and unit time gets a Poisson number of
    darts. Time runs until a set can expect a dart in every coordinate, and
    twice as long for sets in which one is still missing.
    """
    earliest = np.full(n_rows * size, np.inf)
    signature = np.zeros(n_rows * size, np.uint64)
    total = np.bincount(rows, weights, n_rows)
    until = np.divide(size * (np.log(size) + 3), total, out=np.zeros(n_rows), where=total > 0)
    open_rows = total > 0
    while open_rows.any():
        mine = np.flatnonzero(open_rows[rows])
        layers = np.ceil(weights[mine]).astype(np.int64)
        cells = layers * np.ceil(until[rows[mine]]).astype(np.int64)
        element = np.repeat(mine, cells)
        cell = np.arange(len(element)) - np.repeat(np.cumsum(cells) - cells, cells)
        layer, time = cell % np.repeat(layers, cells), cell // np.repeat(layers, cells)
        seed = mix(elements[element] + mix((time.astype(np.uint64) << np.uint64(20)) + layer.astype(np.uint64)))
        darts = np.searchsorted(_POISSON, (seed >> np.uint64(11)) * 2.0 ** -53)
        which = np.repeat(np.arange(len(seed)), darts)
        number = np.arange(len(which)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(seed[which] + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
        at = time[which] + (dart >> np.uint64(32)) * _UNIT
        row = rows[element[which]]
        inside = at < until[row]
        if (weights != 1).any():
            height = layer[which] + (mix(dart) >> np.uint64(32)) * _UNIT
            inside &= height < weights[element[which]]
        dart, at = dart[inside], at[inside]
        slot = row[inside] * size + (dart & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
        np.minimum.at(earliest, slot, at)
        first = earliest[slot] == at
        signature[slot[first]] = dart[first]
        open_rows &= np.isinf(earliest.reshape(n_rows, size)).any(axis=1)
        until = until * 2
    return signature.reshape(n_rows, size)


def sketch(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """For runs of rows: a fingerprint of each text's words, its set of shingles, and its band hashes."""
    for _, data, bounds in text_slices(texts, 1 << 18):
        n = len(bounds) - 1
        words, word_rows = hash_words(data, bounds)
        runs, rows = shingles(words, word_rows, WORDS)
        place = np.arange(len(words)) - np.searchsorted(word_rows, word_rows)
        print_ = np.zeros(n, np.uint64)
        np.add.at(print_, word_rows, mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        runs &= np.uint64(0xFFFFFFFF)
        pairs = np.unique((rows.astype(np.uint64) << np.uint64(32)) | runs)
        rows, runs = (pairs >> np.uint64(32)).astype(np.int64), pairs & np.uint64(0xFFFFFFFF)
        signature = dart_signatures(mix(runs), np.ones(len(runs)), rows, n, BANDS * BAND_WIDTH)
        bands = signature.reshape(n, BANDS, BAND_WIDTH)
        keys = np.zeros((n, BANDS), np.uint64)
        for k in range(BAND_WIDTH):
            keys = mix(keys + bands[:, :, k])
        ends = np.searchsorted(rows, np.arange(n + 1))
        small = runs.astype("<u4")
        yield print_, [small[a:b].tobytes() for a, b in zip(ends, ends[1:])], keys


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for prints, sets, keys in sketch(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), pa.array(prints.view(np.int64)), pa.array(sets, pa.binary()),
                 pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(
                     pa.list_(pa.int64()))],
                ["key", "print", "runs", "bands"])
            first += len(sets)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets of shingles are similar enough."""
    for batch in batches:
        keep = [_similar(np.frombuffer(one, "<u4"), np.frombuffer(other, "<u4"))
                for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    one = sets.select(F.col("id").alias("a"), F.col("runs").alias("runs_a"))
    other = sets.select(F.col("id").alias("b"), F.col("runs").alias("runs_b"))
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(one, "a").join(other, "b").select("a", "b", "runs_a", "runs_b")
            .mapInArrow(_alike, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Classes of texts that are linked by a Jaccard similarity of 0.8 or more of their five-word runs.

    Returns one row per input row: key, class_id (the smallest key of the class),
    class_size and kept (whether the row is the one that stays, that of
    class_id). Words are compared in lower case and without punctuation. Texts
    under five words are one run; null texts and texts without words are alone
    in their class. Rows with a null key have a null class_id and are kept. Of
    rows that repeat a key, all are in the class. Other columns of ``docs`` are
    not read.

    Copies of the same words are joined first. Within a band's bucket all texts
    are compared with one that is picked anew for each band, so a large group of
    copies costs as many comparisons as it has texts. Buckets that still hold
    several classes are then compared across these, so no candidate link is lost.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.lower(text).alias("text"))
    sketches = store(rows.mapInArrow(_sketches, f"key {kind}, print long, runs binary, bands array<long>"), "sketches",
                     compression="zstd")
    worded = sketches.where(F.octet_length("runs") > 0)
    copies = store(worded.groupBy("print").agg(F.min("key").alias("id")), "word-copies")
    texts = sketches.select(F.col("key").alias("id"), "runs")
    entries = (worded.select("key", "print", "bands").join(copies, "print").where(F.col("key") == F.col("id"))
               .select("id", F.posexplode("bands").alias("band", "hash")))
    turn = F.xxhash64("id", "band")
    leaders = (entries.groupBy("band", "hash").agg(F.min(F.struct(turn, "id")).alias("first"), F.count("*").alias("n"))
               .where("n > 1").select("band", "hash", F.col("first.id").alias("leader")))
    buckets = store(entries.join(leaders, ["band", "hash"]), "buckets")
    links = store(_verified(buckets.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")),
                            texts), "alike")
    classes = connected_components(links)
    rest = store(_across(buckets, classes, texts), "alike-rest")
    if not rest.isEmpty():
        classes = connected_components(links.unionByName(rest))
    members = (sketches.select("key", F.when(F.octet_length("runs") > 0, F.col("print")).alias("print"))
               .join(copies, "print", "left").join(classes.withColumnRenamed("node", "id"), "id", "left")
               .select("key", F.coalesce("root", "id", "key").alias("class_id")))
    sizes = members.groupBy("class_id").agg(F.count("*").alias("class_size"))
    members = members.join(sizes, "class_id").select("key", "class_id", "class_size")
    nameless = docs.where(F.col(key).isNull()).select(
        F.col(key).alias("key"), F.col(key).alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return members.unionByName(nameless).select(
        F.col("key").alias(key), "class_id", "class_size", F.col("key").eqNullSafe(F.col("class_id")).alias("kept"))


def _across(buckets: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Similar texts of a bucket that are in different classes, one of them outside the bucket's largest class.

    A bucket is dealt into chunks of about ``CHUNK`` texts. Chunks are paired, not
    texts, and only links between similar texts leave the tasks.
    """
    members = buckets.join(classes.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "hash", "id", F.coalesce("root", "id").alias("root"))
    shares = (members.groupBy("band", "hash", "root").count().groupBy("band", "hash")
              .agg(F.max(F.struct("count", "root")).alias("largest"), F.count("*").alias("n"), F.sum("count").alias("size"))
              .where("n > 1").select("band", "hash", F.col("largest.root").alias("main"), "size"))
    chunk = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / CHUNK))
    chunks = store(members.join(shares, ["band", "hash"]).join(sets, "id")
                   .groupBy("band", "hash", "main", chunk.alias("chunk"))
                   .agg(F.collect_list(F.struct("id", "root", "runs")).alias("texts")), "mixed-buckets", compression="zstd")
    outside = chunks.select("band", "hash", F.filter("texts", lambda t: t["root"] != F.col("main")).alias("outside"))
    return (outside.where(F.size("outside") > 0).join(chunks, ["band", "hash"]).select("main", "outside", "texts")
            .mapInArrow(_alike_across, "a long, b long").distinct())


def _alike_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the texts outside the largest class and all texts of another class."""
    for batch in batches:
        links = []
        for row in range(batch.num_rows):
            main, outside, texts = (batch.column(k)[row].as_py() for k in range(3))
            texts = [(t["id"], t["root"], np.frombuffer(t["runs"], "<u4")) for t in texts]
            for one in outside:
                runs = np.frombuffer(one["runs"], "<u4")
                links += [(one["id"], other) for other, root, more in texts
                          if root != one["root"] and (root == main or one["id"] < other) and _similar(runs, more)]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity; sets of too different size are not compared."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared >= SIMILARITY * (len(both) - shared)


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near duplicates, the one with the smallest key."""
    dropped = near_duplicates(docs, key, text).where("not kept").select(key)
    return docs.join(dropped, key, "left_anti").select(docs.columns)
