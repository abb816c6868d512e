"""Exact token ids and counts of whole texts at corpus speed.

Corpora repeat their words, so each distinct chunk of text is encoded by the
tokenizers library once and its result is reused. Chunks begin where a space or
line break follows another character, and where punctuation follows a letter or
digit. Both byte-level and word-end BPE vocabularies always split there, so the
joined ids are those of the text.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sightline.llm.interning import intern
from sightline.llm.words import text_slices

_RUN = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")
_WORD_THEN_MARK = re.compile(r"([^\W_]+)([!-/:-@\[-`{-~].*)", re.DOTALL)
_MOST_CHUNKS = 1_500_000


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, one per Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkValues(dict):
    """A value for each chunk of text, worked out when a chunk is first asked for.

    A word and the punctuation after it never share a token, so they are looked
    up apart and their values added: far fewer chunks are new.
    """

    def __init__(self, measure: Callable, lead: str = "", tails: dict | None = None):
        super().__init__()
        self.measure, self.lead = measure, lead
        self.tails = self if tails is None else tails

    def __missing__(self, chunk: str):
        parts = _WORD_THEN_MARK.fullmatch(chunk)
        value = self[parts[1]] + self.tails[parts[2]] if parts else self.measure(self.lead + chunk)
        if len(chunk) < 100:
            if len(self) >= _MOST_CHUNKS:
                self.clear()
            self[chunk] = value
        return value


def split_kind(text: str, special: tuple[str, ...]) -> str:
    """How ``text`` may be cut: at its single spaces, into runs, or not at all.

    It is left whole if it has white space other than spaces and line breaks,
    or spells out a special token.
    """
    if any(s in text for s in special) or _OTHER_SPACE.search(text):
        return "whole"
    return "runs" if "  " in text or " \n" in text or "\n " in text else "spaces"


class ByChunk:
    """Measures whole texts as the sum of a measure of their chunks."""

    def __init__(self, path: str, measure: Callable[[Tokenizer, str], bytes | int], empty: bytes | int):
        self.tokenizer = load_tokenizer(path)
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.measure = partial(measure, self.tokenizer)
        self.empty = empty
        self.total = b"".join if empty == b"" else sum
        self.chunks = ChunkValues(self.measure)
        self.after_space = ChunkValues(self.measure, " ", self.chunks)

    def __call__(self, text: str | None) -> bytes | int:
        """The measure of ``text``; null counts as empty."""
        if not text:
            return self.empty
        kind = split_kind(text, self.special)
        if kind == "whole":
            return self.measure(text)
        if kind == "runs":
            return self.total(map(self.chunks.__getitem__, _RUN.findall(text)))
        first, *rest = text.split(" ")
        return (self.chunks[first] if first else self.empty) + self.total(map(self.after_space.__getitem__, rest))


_SPACE, _ASCII_WORD, _MARK = (np.zeros(256, bool) for _ in range(3))
_SPACE[[10, 32]] = True
_ASCII_WORD[[ord(c) for c in string.ascii_letters + string.digits]] = True
_MARK[[ord(c) for c in string.punctuation]] = True
_PIECE_BYTES = 1 << 22
# White space other than spaces and line breaks: its UTF-8 bytes as one number, and the bytes it begins with.
_RARE_SPACE = np.array([int.from_bytes(chr(c).encode().ljust(3, b"\0"), "big") for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
_CONTROL, _LEAD = np.zeros(256, bool), np.zeros(256, bool)
_CONTROL[[9, 11, 12, 13, *range(28, 32)]] = True
_LEAD[_RARE_SPACE >> 16] = True
_TOGETHER = 100


def _rare_spaces(data: np.ndarray) -> np.ndarray:
    """Places of white space other than spaces and line breaks."""
    at = np.flatnonzero(_LEAD[data[:-2]])
    code = data[at].astype(np.int64) << 16 | data[at + 1].astype(np.int64) << 8
    wide = code | data[at + 2]
    rare = np.isin(np.where(data[at] == 0xC2, code, wide), _RARE_SPACE)
    return np.concatenate([np.flatnonzero(_CONTROL[data]), at[rare]])


class TokenIds:
    """Encodes columns of whole texts into unsigned 32-bit ids, without added special tokens.

    The distinct chunks of a piece of the column are looked up once, those never
    seen are encoded together, and NumPy copies every chunk's ids to its places.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content.encode() for t in added.values()]
        # A special token's name always stands alone, so it can part chunks that are encoded as one text.
        self.parting = next(((k, t.content) for k, t in added.items()
                             if t.special and not (t.lstrip or t.rstrip or t.single_word or t.normalized)), None)
        self.known: dict[bytes, bytes] = {}

    def _chunks(self, data: np.ndarray, text: bytes, bounds: np.ndarray) -> np.ndarray:
        """Where chunks begin. A text with rare white space or a special token's name is one chunk."""
        space = _SPACE[data]
        begins = np.empty(len(data), bool)
        begins[1:] = space[1:] & ~space[:-1] | _MARK[data[1:]] & _ASCII_WORD[data[:-1]]
        uncut = _rare_spaces(np.append(data, np.zeros(2, np.uint8))).tolist()
        for name in self.special:
            at = -1
            while (at := text.find(name, at + 1)) >= 0:
                uncut.append(at)
        for row in np.unique(np.searchsorted(bounds, uncut, "right") - 1).tolist():
            begins[bounds[row]:bounds[row + 1]] = False
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        return np.flatnonzero(begins)

    def _encode(self, chunks: list[str]) -> Iterator[np.ndarray]:
        """The ids of each chunk, from the library."""
        if self.parting is None:
            for one in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False):
                yield np.array(one.ids, np.uint32)
            return
        mark, name = self.parting
        for first in range(0, len(chunks), _TOGETHER):
            some = chunks[first:first + _TOGETHER]
            if any(name in chunk for chunk in some):
                yield from (np.array(self.tokenizer.encode(c, add_special_tokens=False).ids, np.uint32) for c in some)
                continue
            ids = np.array(self.tokenizer.encode_batch_fast([name.join(some)], add_special_tokens=False)[0].ids, np.uint32)
            begin = 0
            for end in [*np.flatnonzero(ids == mark).tolist(), len(ids)]:
                yield ids[begin:end]
                begin = end + 1

    def _ids(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of distinct chunks."""
        values = list(map(self.known.get, chunks))
        new = [k for k, value in enumerate(values) if value is None]
        if len(self.known) + len(new) > _MOST_CHUNKS:
            self.known.clear()
        for k, ids in zip(new, self._encode([chunks[k].decode() for k in new]), strict=True):
            values[k] = ids.tobytes()
            if len(chunks[k]) < 100:
                self.known[chunks[k]] = values[k]
        return values

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, ids, row bounds within them) for runs of rows; every text's ids end with ``end_id``.

        Null counts as an empty text.
        """
        for first, data, bounds in text_slices(texts, _PIECE_BYTES):
            counts = np.zeros(len(data) + 1, np.int64)
            ids = np.empty(0, np.uint32)
            if len(data):
                text = data.tobytes()
                starts = self._chunks(data, text, bounds)
                ends = np.append(starts[1:], len(data))
                numbers, owners = intern(data, starts, ends)
                values = self._ids([text[a:b] for a, b in zip(starts[owners].tolist(), ends[owners].tolist())])
                size = np.fromiter(map(len, values), np.int64, len(values)) // 4
                each, pool = size[numbers], np.frombuffer(b"".join(values), np.uint32)
                after = np.cumsum(each)
                shift = (np.cumsum(size) - size)[numbers] - (after - each)
                ids = pool[np.arange(after[-1]) + np.repeat(shift, each)]
                counts[starts + 1] = each
            row_bounds = np.cumsum(counts)[bounds]
            yield first, np.insert(ids, row_bounds[1:], end_id), row_bounds + np.arange(len(bounds))


@lru_cache(maxsize=4)
def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file; one per Python process, so that what it knows outlives a task."""
    return TokenIds(path)


def as_binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each row's ids as little-endian bytes."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4", copy=False))])
