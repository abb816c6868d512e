"""Token ids, counts, files and packing against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sightline.llm import packing, token_count, token_files
from sightline.llm.rans import CHECKPOINT, LANES, Coder, quantise
from sightline.llm.tokens import token_ids

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
# Made-up pieces that are hard to cut: white space of all kinds, marks, special strings.
PIECES = [" ", "  ", "\n", "\t", " ", "\x1c", "a", "the", "The", "'s", "'", ".", "12", "é", "é", "́", "Σ",
          "<|endoftext|>", "漢字", "😀", "\r\n", " ", "​", "!?", "_", "²"]
TEXTS = [(5, "The cat sat. The cat ran!"), (1, None), (2, ""), (3, "one two  three\n four   five "), (9, "long words " * 4000),
         (4, "The cat sat. The cat ran!"), (7, "a\tb <|endoftext|> c"), (6, "x")]


def library(path, text):
    return np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, "<u4")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, 0) for k, t in TEXTS], "doc_id long, text string, n_tokens int")


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_equal_the_library_on_odd_texts(path):
    rng, tokenizer = random.Random(1), Tokenizer.from_file(path)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 9))) for _ in range(6000)] + [None, "", "a" * 300]
    for column in (pa.array(texts), pa.array(["x", *texts]).slice(1), pa.array([None, ""])):
        rows = []
        for first, ids, bounds in token_ids(path).encode(column, 7):
            assert first == len(rows)
            rows += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        for text, found in zip(column.to_pylist(), rows, strict=True):
            assert found == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], text


def test_counts(docs):
    got = {r["doc_id"]: r for r in token_count.count_tokens(docs, BYTES).collect()}
    assert len(got) == len(TEXTS)
    for key, text in TEXTS:
        n = len(library(BYTES, text))
        assert (got[key]["n_bytes"], got[key]["n_tokens"], got[key]["over_limit"]) == (
            len((text or "").encode()), n, n > 512)


def test_counts_of_an_empty_table(docs):
    assert token_count.count_tokens(docs.limit(0), BYTES).count() == 0


@pytest.mark.parametrize("n", [1, LANES, LANES + 1, CHECKPOINT * LANES + 7])
def test_coder_round_trip_and_parallel_part(n):
    ids = np.random.default_rng(n).geometric(0.01, n).astype(np.uint32)
    coder = Coder(quantise(np.bincount(ids)))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    last = (n - 1) // (CHECKPOINT * LANES)
    assert (coder.decode(block, last) == ids[last * CHECKPOINT * LANES:]).all()


def test_coder_finds_damage():
    ids = np.arange(5000, dtype=np.uint32) % 50
    coder = Coder(quantise(np.bincount(ids)))
    block = bytearray(coder.encode(ids))
    block[-9] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(bytes(block))


def test_rare_ids_keep_a_share():
    shares = quantise(np.array([1] * 100_000 + [0, 10 ** 12]))
    assert shares.sum() == 1 << 20 and shares[:100_000].min() == 1 and shares[100_000] == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/files", BYTES)
    rows = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("key").collect()
    start = 0
    for row, (key, text) in zip(rows, sorted(TEXTS, key=lambda t: t[0]), strict=True):
        ids = np.append(library(BYTES, text), 0).astype("<u4")
        assert (row["key"], row["start"], bytes(row["ids"])) == (key, start, ids.tobytes())
        start += len(ids)


def test_packing_places_every_id_once(docs):
    rows = packing.pack_sequences(docs, WORDS, 2, size=64).collect()
    ids = {key: np.append(library(WORDS, text), 2).astype("<u4").tobytes() for key, text in TEXTS}
    for key in ids:
        pieces = sorted((r for r in rows if r["doc_id"] == key), key=lambda r: r["start"])
        assert b"".join(bytes(p["ids"]) for p in pieces) == ids[key]
        assert all(p["doc_tokens"] == len(ids[key]) // 4 for p in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0) and r["length"] * 4 == len(r["ids"])
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(n == 64 or n & (n - 1) == 0 for n in sequences.values())


def test_packing_of_an_empty_table(docs):
    assert packing.pack_sequences(docs.limit(0), WORDS, 2).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
