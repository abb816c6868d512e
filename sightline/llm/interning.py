"""Interning of byte strings inside text buffers: equal strings get one slot of a table.

The table is open-addressed and lives in NumPy arrays. Strings are found by
their 64-bit xxHash and told apart by their bytes, so two strings share a slot
only if they are equal. All strings of a buffer go in together, without a
Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from sightline.llm.words import text_slices

_SHORT = 32
_PIECE_BYTES = 1 << 22
# The constants of the 64-bit xxHash.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _words_at(data: np.ndarray) -> np.ndarray:
    """View of ``data`` whose item k is the little-endian 64-bit word that begins at byte k."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    return np.ndarray(len(data) + 1, "<u8", padded, 0, (1,))


def xxhash64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit xxHash of every string ``data[start:end]``, with seed 0."""
    size, lanes = ends - starts, _words_at(data)
    h = _P5 + size.astype(np.uint64)
    long = np.flatnonzero(size >= _SHORT)
    for step in (0, 8, 16):
        at = np.flatnonzero((size >= step + 8) & (size < _SHORT))
        h[at] = _turn(h[at] ^ (_turn(lanes[starts[at] + step] * _P2, 31) * _P1), 27) * _P1 + _P4
    left, place = size & 7, starts + (size & ~7)
    at = np.flatnonzero(left >= 4)
    h[at] = _turn(h[at] ^ ((lanes[place[at]] & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
    place, left = place + (left & 4), left & 3
    for step in range(3):
        at = np.flatnonzero(left > step)
        h[at] = _turn(h[at] ^ (data[place[at] + step].astype(np.uint64) * _P5), 11) * _P1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    h ^= h >> np.uint64(32)
    view = memoryview(np.ascontiguousarray(data))
    for k in long.tolist():
        h[k] = xxhash.xxh64_intdigest(view[starts[k]:ends[k]])
    return h


def _equal(data: np.ndarray, lanes: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the strings of length ``size`` at ``a`` and at ``b`` have the same bytes."""
    same = np.ones(len(a), bool)
    for step in range(0, _SHORT, 8):
        at = np.flatnonzero((size > step) & (size < _SHORT))
        unused = 8 * np.clip(step + 8 - size[at], 0, 7).astype(np.uint64)
        same[at] &= (lanes[a[at] + step] ^ lanes[b[at] + step]) << unused == 0
    for k in np.flatnonzero((size >= _SHORT) & (a != b)).tolist():
        same[k] = np.array_equal(data[a[k]:a[k] + size[k]], data[b[k]:b[k] + size[k]])
    return same


def intern(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct strings ``data[start:end]``.

    Returns the number of every string, from 0, and for every number the place
    of one string that has it.
    """
    n = len(starts)
    keys, lanes, size = xxhash64(data, starts, ends), _words_at(data), ends - starts
    mask = (1 << (2 * n).bit_length()) - 1
    owner = np.full(mask + 1, -1, np.int64)
    slot = (keys & np.uint64(mask)).astype(np.int64)
    todo = np.arange(n)
    while len(todo):
        at = slot[todo]
        free = owner[at] < 0
        owner[at[free]] = todo[free]
        held = owner[at]
        same = (keys[todo] == keys[held]) & (size[todo] == size[held])
        alike = np.flatnonzero(same & (todo != held))
        same[alike] = _equal(data, lanes, starts[todo[alike]], starts[held[alike]], size[todo[alike]])
        todo = todo[~same]
        slot[todo] = (slot[todo] + 1) & mask
    used = np.flatnonzero(owner >= 0)
    number = np.empty(mask + 1, np.int64)
    number[used] = np.arange(len(used))
    return number[slot], owner[used]


def find_words(is_word: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of word bytes; a row's end also ends a word."""
    n = len(is_word)
    if not n:
        return (np.empty(0, np.int64),) * 3
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < n)]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    begins[inner] = is_word[inner]
    stops = is_word.copy()
    stops[:-1] &= ~is_word[1:]
    stops[inner - 1] = is_word[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(bounds, starts, "right") - 1


def text_pieces(column: pa.Array, is_word: np.ndarray, overlap: int = 0,
                limit: int = _PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Yield (first row, bytes, row bounds, repeated words) for all texts, in pieces of bounded size.

    ``is_word`` tells for each byte value whether it belongs to a word. A text
    longer than ``limit`` is cut between words; each further piece begins with
    the last ``overlap`` words of the piece before, whose number is the last item.
    """
    for first, data, bounds in text_slices(column):
        begin, repeated, size = 0, 0, limit
        while len(bounds) == 2 and begin + size < len(data):
            end = begin + size - int(np.argmin(is_word[data[begin:begin + size]][::-1]))
            starts, _, _ = find_words(is_word[data[begin:end]], np.array([0, end - begin]))
            if is_word[data[end - 1]] or len(starts) <= overlap:  # no place to cut, or nothing new before it
                size *= 2
                continue
            yield first, data[begin:end], np.array([0, end - begin]), repeated
            begin, repeated, size = (begin + int(starts[-overlap]), overlap, limit) if overlap else (end, 0, limit)
        yield first, data[begin:], bounds - begin if len(bounds) > 2 else np.array([0, len(data) - begin]), repeated
