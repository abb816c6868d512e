"""Exact and near duplicates, benchmark passages and shards on small made-up tables."""

import hashlib
import random
import zlib

import numpy as np

from sightline.llm import decontaminate, exact_dedup, near_dedup, sharding
from sightline.llm.components import connected_components
from sightline.llm.near_dedup import dart_signatures
from sightline.llm.words import mix

SCHEMA = "doc_id long, text string, hash string, shard int"


def table(spark, rows):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in rows], SCHEMA)


def test_exact_duplicates(spark):
    rows = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (6, "a"), (6, "a"), (7, "b" * 100_000)]
    got = exact_dedup.exact_duplicates(table(spark, rows), capacity=2).collect()
    assert len(got) == len(rows)
    for r in got:
        text = next(t or "" for k, t in rows if k == r["doc_id"])
        group = [k for k, t in rows if (t or "") == text]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(table(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 5, 6, 7] and kept.columns[2] == "hash"
    assert exact_dedup.exact_duplicates(table(spark, [])).count() == 0


def test_one_row_of_each_text_stays_whatever_its_key(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (1, "c"), (2, "c"), (None, "d"), (None, "e"), (None, "e"), (None, "a"), (3, None)]
    kept = exact_dedup.drop_exact_duplicates(table(spark, rows)).collect()
    assert sorted((r["text"] or "", r["doc_id"]) for r in kept) == [
        ("", 3), ("a", 1), ("b", 1), ("c", 2), ("d", None), ("e", None)]


def test_copies_are_found_in_their_bucket(spark, monkeypatch):
    rows = table(spark, [(k, str(k % 3)) for k in range(30)])
    assert {r["group_size"] for r in exact_dedup.exact_duplicates(rows, capacity=1).collect()} == {10}
    one_bucket = exact_dedup.in_buckets

    def without_a_bucket(*args):
        placed = one_bucket(*args)
        return placed.where(placed.bucket != placed.agg({"bucket": "max"}).first()[0])

    monkeypatch.setattr(exact_dedup, "in_buckets", without_a_bucket)
    assert exact_dedup.exact_duplicates(rows, capacity=1).count() < 30


def test_directory_doubles_until_buckets_fit(spark):
    index = exact_dedup.build_index(table(spark, [(k, str(k)) for k in range(500)]), capacity=40)
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert sum(sizes) == 500 and max(sizes) <= 40 and len(sizes) >= 13


def brute_classes(texts):
    """Classes of texts linked by a Jaccard similarity of 0.8 over sets of five words."""
    sets = {}
    for k, text in texts:
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: find(k) for k in sets}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows, key = [(900, None), (901, ""), (902, "two words"), (903, "two words"), (904, "...")], 0
    for copies in (1, 1, 2, 3, 60):
        base = [word() for _ in range(200)]
        for _ in range(copies):
            some = list(base)
            for place in rng.sample(range(200), rng.choice((0, 1, 2))):
                some[place] = word()
            rows.append((key := key + 1, " ".join(some)))
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(table(spark, rows)).collect()}
    want = brute_classes([(k, "" if t == "..." else t) for k, t in rows])
    assert {k: r["class_id"] for k, r in got.items()} == want
    assert all(r["kept"] == (k == want[k]) for k, r in got.items())
    assert near_dedup.drop_near_duplicates(table(spark, rows)).count() == len(set(want.values()))
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


def test_dart_signatures_estimate_weighted_similarity():
    elements = mix(np.arange(1, 301, dtype=np.uint64))
    one = np.where(np.arange(300) < 200, 1.5, 0.5)
    other = np.where(np.arange(300) < 100, 1.0, 2.0)
    a, b = (dart_signatures(elements, w, np.zeros(300, np.int64), 1, 2048)[0] for w in (one, other))
    want = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert a.all() and abs((a == b).mean() - want) < 0.05


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 120)] + [(5, 5)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 120)}


# Made-up questions and texts for the passage search.
ITEM = "If Tom buys 3 pears and Ann buys 5 kg of apples then how much does Tom pay in the shop near the old town"
OTHER = "If Max buys 8 pears and Eva buys 2 kg of apples then how much does Max pay in the shop near the old town"
MIXED = "If Max buys 8 pears and Eva buys 2 kg of apples then how much does Eva pay in the shop near the old town"
PAD = "some words that have nothing to do with it and go on for a while "


def test_benchmark_passages(spark):
    rows = [(1, PAD + ITEM + ". " + PAD), (2, PAD + OTHER), (3, PAD + MIXED), (4, PAD * 3), (5, None), (6, ""),
            (7, (PAD + ITEM).upper()), (8, PAD * 2000 + ITEM)]
    items = [(1, ITEM), (2, ITEM), (3, None), (4, "too short"), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_benchmark_passages(table(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} >= {(1, 1), (2, 1), (7, 1), (8, 1)}
    assert not {r["doc_id"] for r in got} & {3, 4, 5, 6}
    assert decontaminate.find_benchmark_passages(table(spark, []), benchmark).count() == 0
    assert decontaminate.drop_benchmark_passages(table(spark, rows), benchmark.limit(0)).count() == len(rows)


def test_benchmark_passages_with_words_added_or_missing(spark):
    texts = [ITEM.replace("then how", "then just how"), ITEM.replace("apples then", "apples"),
             ITEM.replace("Tom", "Mary Jane"), OTHER.replace("then how", "then just how"),
             MIXED.replace("then how", "then just how"), ITEM.lower(), ITEM.title()]
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    got = decontaminate.find_benchmark_passages(
        table(spark, [(k, PAD + t + ". " + PAD) for k, t in enumerate(texts)]), benchmark).collect()
    assert sorted(r["doc_id"] for r in got) == [0, 1, 2, 3, 5, 6] and all(0.5 < r["share"] <= 1 for r in got)


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up questions; the documents hold them as sentences, as parts of sentences or not at all.
    items = [(1, "What is photosynthesis?"), (2, "什么是光合作用？"), (3, "Who? Me!"), (4, "?!")]
    rows = [(1, f"{PAD}. What is photosynthesis? {PAD}"), (2, f"{PAD}\nwhat is photosynthesis"), (3, f"{PAD} tell me what is photosynthesis good for"),
            (4, "请问，什么是光合作用？谢谢"), (5, "什么是重力？"), (6, "Who. Me. You."), (7, "Who are you? Me."), (8, None), (1, PAD)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_benchmark_passages(table(spark, rows), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(1, 1), (2, 1), (4, 2), (6, 3)]


def test_items_with_a_phrase_in_common_are_told_apart(spark):
    rng = random.Random(8)
    phrase = "which of the following is true of "
    ends = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(8)) for _ in range(40)]
    benchmark = spark.createDataFrame([(k, phrase + end) for k, end in enumerate(ends)], "item_id long, text string")
    rows = [(k, f"{PAD} {phrase}{end}. {PAD}") for k, end in enumerate(ends[:20])] + [(k, PAD + phrase + "it") for k in range(20, 60)]
    got = decontaminate.find_benchmark_passages(table(spark, rows * 2), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["share"]) for r in got) == [(k, k, 1.0) for k in range(20)]


def test_shards(spark):
    rng = random.Random(4)
    rows = [(k, "é" * rng.randint(0, 50) + str(rng.random()) * rng.randint(1, 9)) for k in range(3000)]
    rows += [(5000 + k, "same") for k in range(40)] + [(6000, None), (6001, ""), (None, "no key")]
    got = sharding.shard_by_bytes(table(spark, rows), 8).collect()
    text = dict(rows)
    total, slots, places = [0] * 8, [[] for _ in range(8)], {}
    for r in got:
        value = (text[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(value) + 1, zlib.crc32(value))
        total[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        places.setdefault(value, set()).add(r["shard"])
    assert len(got) == len(rows) and all(len(p) == 1 for p in places.values())
    assert max(total) < 1.02 * sum(total) / 8 and min(total) > 0.98 * sum(total) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert sharding.shard_by_bytes(table(spark, []), 8).count() == 0
