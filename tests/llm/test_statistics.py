"""Repetition rules, importance resampling and whitening against plain Python on made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from sightline.llm import interning, repetition, resampling, whitening

RNG = random.Random(3)
WORDS = ["a", "the", "The", "cat", "café", "x2", "漢字", "#tag", "a-b", "w" * 40, "end."]
# Made-up texts: repeats, odd white space, long words, ties and texts without words.
TEXTS = [None, "", " \n\t ", "w " * 300, "One line.\nOne line.\n\n One line.\nother " + "unique%d " * 3 % (1, 2, 3),
         " ".join(f"w{k}" for k in range(120)), " ".join(f"w{k % 110}" for k in range(230)),
         " ".join(f"w{k}" for k in range(90)) + "\n" + " ".join(f"w{k}" for k in range(12))]
TEXTS += ["".join(RNG.choice(WORDS) + RNG.choice([" ", " ", "\n", "  ", "\x0b", " "]) for _ in range(RNG.randint(1, 90)))
          for _ in range(60)]
TEXTS += TEXTS[-5:]


def rows_of(spark, texts):
    return spark.createDataFrame([(k, t, 0, "x") for k, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int, rank string")


def plain_repetition(text):
    """All counts by comparing every two places of a text."""
    text = text or ""
    found = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    words = [text[a:b] for a, b in found]
    n, covered, windows, longest = len(words), set(), set(), 0
    for i in range(n):
        for j in range(i + 1, n):
            k = 0
            while j + k < n and words[i + k] == words[j + k]:
                k += 1
            longest = max(longest, k)
            covered |= {*range(i, i + k), *range(j, j + k)} if k >= 8 else set()
            windows |= {i, i + 1, i + 2, j, j + 1, j + 2} if k >= 3 else set()
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(windows),
            sum(len(words[i]) for i in covered), longest, {c for i in covered for c in range(*found[i])})


def test_repetition_counts_equal_a_plain_search(spark):
    got = {r["doc_id"]: r for r in repetition.repetition_rules(rows_of(spark, TEXTS)).collect()}
    assert len(got) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        row, (*counts, inside) = got[k], plain_repetition(text)
        assert list(row[1:8]) == counts, text
        spans = {c for s in row["repeats"] for c in range(s["start"], s["end"])}
        assert {c for c in spans if not text[c].isspace() or text[c] == " "} == inside
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert row["base_failed"] == failed
        assert row["kept"] == (not failed and counts[5] <= 0.3 * counts[1] and counts[6] <= 100)
    assert got[5]["kept"] and got[7]["kept"] and not got[6]["kept"]
    assert repetition.repetition_rules(rows_of(spark, TEXTS).limit(0)).count() == 0


def test_interning_tells_colliding_strings_apart(monkeypatch):
    words = [bytes(RNG.choices(b"ab\xc3", k=RNG.choice([0, 1, 3, 7, 8, 9, 31, 32, 33, 70]))) for _ in range(2000)]
    data, bounds = np.frombuffer(b"".join(words), np.uint8), np.cumsum([0] + [len(w) for w in words])
    assert interning.xxhash64(data, bounds[:-1], bounds[1:]).tolist() == [xxhash.xxh64_intdigest(w) for w in words]
    for hashed in (interning.xxhash64, lambda data, starts, ends: np.zeros(len(starts), np.uint64)):
        monkeypatch.setattr(interning, "xxhash64", hashed)
        numbers, owners = interning.intern(data, bounds[:-1], bounds[1:])
        assert [words[owners[k]] for k in numbers] == words and len(owners) == len(set(words))


def plain_features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_python(spark, longest):
    target, size = ["The cat cat sat.", None, "漢字 x2 cat"], 50
    buckets = lambda texts: Counter(zlib.crc32(f.encode()) % size for t in texts for f in plain_features(t, longest)[1])
    s, t = buckets(TEXTS), buckets(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size))))
            for b in range(size)]
    want = {}
    for k, text in enumerate(TEXTS):
        n, features = plain_features(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % size] for f in features) // max(1, len(features))
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        want[k] = [n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))]
    drawn = sorted((k for k in want if want[k][0] >= 20), key=lambda k: (-want[k][3], k))
    drawn = drawn[:30 * len(drawn) // 100]
    got = resampling.resample(rows_of(spark, TEXTS), rows_of(spark, target), percent=30, longest=longest,
                              n_buckets=size).collect()
    assert {r["doc_id"]: list(r[1:4]) for r in got} == {k: v[1:] for k, v in want.items()}
    assert [r["doc_id"] for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(drawn) + 1)) and len(got) == len(TEXTS)


@pytest.mark.parametrize("longest", [1, 3])
def test_long_texts_are_counted_in_pieces(longest):
    column = pa.array([TEXTS[3], *TEXTS[-20:]])
    lower, is_word = resampling._LOWER, resampling._IS_WORD
    for text in column:
        total, words, most = Counter(), 0, 0
        for _, data, bounds, repeated in interning.text_pieces(pa.array([text]), is_word[lower], longest - 1, 40):
            table = resampling.NgramTable(data, bounds, longest, repeated, 50)
            words, most = words + int(table.words.sum()), max(most, len(data))
            total += Counter(dict(enumerate(np.bincount(table.buckets, table.counts, 50).astype(int).tolist())))
        n, features = plain_features(text.as_py(), longest)
        assert words == n and +total == Counter(zlib.crc32(f.encode()) % 50 for f in features) and most < 400


def test_resampling_of_empty_tables_and_repeated_keys(spark):
    docs = rows_of(spark, TEXTS)
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).count() == len(TEXTS)
    ranks = [r["rank"] for r in resampling.resample(docs.unionByName(docs), docs, percent=100).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, len([r for r in ranks if r]) + 1))


def test_whitening_equals_a_direct_calculation(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(0, 0.2, (300, 12)) @ rng.normal(0, 0.4, (12, 12))).astype(np.float32)
    vectors[50:60] = vectors[0]
    odd = [None, [], [0.5] * 3, [None] + [0.1] * 11, [math.nan] + [0.1] * 11, [math.inf] + [0.1] * 11]
    rows = [(k, v, "x") for k, v in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(5)
    got = whitening.whiten(table).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64) + 100_000
    assert got.vec_id.tolist() == np.repeat(np.arange(300), 8).tolist() and set(got.n) == {300}
    away = 300 * x - x.sum(axis=0)
    assert got.deviation[got.component == 1].astype(int).tolist() == (away ** 2).sum(axis=1).tolist()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    direct = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    white = got.whitened.to_numpy().reshape(300, 8)
    assert np.allclose(np.abs(white), np.abs(direct), atol=1e-8)
    assert np.allclose(np.cov(white.T, bias=True), np.eye(8), atol=1e-8) and got.identity_error.max() < 1e-8
    assert np.allclose(got.explained.to_numpy()[:8], values[::-1][:8] / values.sum())


def test_whitening_without_variance_and_with_wide_entries(spark):
    table = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(9)], "vec_id long, embedding array<double>")
    assert whitening.whiten(table).count() == whitening.whiten(table.limit(0)).count() == 0
    x = np.random.default_rng(1).integers(-10 ** 9, 10 ** 9, (133, 5))
    assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()
    wide = whitening.whiten(spark.createDataFrame([(0, [-1e6, 3.0]), (1, [1e6, 3.0]), (1, [0.0, 3.5])],
                                                  "vec_id long, embedding array<double>")).collect()
    values = [[math.floor(1024 * c) for c in v] for v in ([-1e6, 3.0], [1e6, 3.0], [0.0, 3.5])]
    sums = [sum(v) for v in zip(*values)]
    assert {int(r["deviation"]) for r in wide} == {sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for v in values}


def test_whole_tables_run(spark, data_dir):
    from sightline.llm import queries

    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert queries.repetition_verdicts(spark, folder).count() == queries.resampled_documents(spark, folder).count() == docs
    assert queries.whitened_embeddings(spark, folder).where("deviation IS NULL").count() == 0
