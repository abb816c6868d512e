"""Words of Arrow text columns as 64-bit hashes, computed on the columns' byte buffers.

Whole slices of a column are hashed with a few NumPy passes, so no Python
string is made per word. Slices bound the memory that the passes take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE, WORD, MARK = 0, 1, 2
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

_KIND = np.full(256, MARK, np.uint8)
_KIND[128:] = WORD
_KIND[[ord(c) for c in "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = WORD
_KIND[[*range(9, 14), *range(28, 33)]] = SPACE
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            steps = np.full(max(n, SLICE_BYTES), _BASE, np.uint64)
            steps[0] = 1
            cls.up = np.multiply.accumulate(steps)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            cls.down = np.multiply.accumulate(steps)
        return cls.up[:n], cls.down[:n]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row bounds within them) for runs of rows of about ``limit`` bytes.

    Nulls count as empty texts. A text longer than ``limit`` gets a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    bounds = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def hash_words(data: np.ndarray, bounds: np.ndarray, marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of the words in UTF-8 ``data``, in text order.

    A word is a run of letters and digits; bytes of non-ASCII characters count
    as letters, except Latin-1 and general punctuation. With ``marks`` runs of
    punctuation are returned as well.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    kind = _KIND[data]
    for lead, second, width in ((0xE2, 0x80, 3), (0xC2, None, 2)):
        at = np.flatnonzero(data[:n - width + 1] == lead)
        if second is not None:
            at = at[data[at + 1] == second]
        for k in range(width):
            kind[at + k] = MARK
    edge = np.empty(n, bool)
    edge[0] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[bounds[:-1][bounds[:-1] < n]] = True
    starts = np.flatnonzero(edge)
    up, down = _Powers.get(n)
    sums = np.add.reduceat(_BYTE_VALUE[data] * up, starts) * down[starts]
    keep = kind[starts] != SPACE if marks else kind[starts] == WORD
    return mix(sums[keep]), np.searchsorted(bounds, starts[keep], "right") - 1


def shingles(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of every run of ``width`` words; a shorter text is one run of all its words."""
    n = len(words)
    total = np.zeros(n, np.uint64)
    complete = np.ones(n, bool)
    first = np.ones(n, bool)
    first[1:] = rows[1:] != rows[:-1]
    for k in range(width):
        factor = np.uint64(pow(_BASE, k + 1, 1 << 64))
        total[:n - k] += words[k:] * factor * (rows[k:] == rows[:n - k])
        if k:
            complete[n - k:] = False
            complete[:n - k] &= rows[k:] == rows[:n - k]
    keep = complete | first
    return mix(total[keep]), rows[keep]
