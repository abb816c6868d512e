"""Range asymmetric numeral system over a static frequency table.

A block spreads its ids over interleaved coder lanes that NumPy advances
together. Every ``CHECKPOINT`` steps it keeps the lanes' states and its place in
the word stream, each with a checksum of the ids that follow, so that parts of a
block can be decoded apart and damage is found.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BITS = 20
LANES = 1024
CHECKPOINT = 128
_MAGIC = b"rans"
_LOW = np.uint64(1 << 31)
_U32 = np.uint64(32)
_SLOTS = np.uint64(BITS)
_HEADER, _HEADER_BYTES = "<4sIII", 16


def quantise(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to ``2**BITS`` and are at least 1 for every id that occurs."""
    size = 1 << BITS
    seen = counts > 0
    if not seen.any() or seen.sum() > size:
        raise ValueError("the table needs between 1 and 2**BITS ids that occur")
    shares = np.where(seen, np.maximum(1, counts * (size / counts.sum())), 0).astype(np.int64)
    excess = int(shares.sum()) - size
    while excess > 0:
        spare = shares - 1
        top = np.argsort(-spare, kind="stable")[:max(1, min(excess, int((spare > 0).sum())))]
        cut = np.minimum(spare[top], -(-excess // len(top)))
        cut = np.minimum(cut, np.maximum(0, excess - (np.cumsum(cut) - cut)))
        shares[top] -= cut
        excess -= int(cut.sum())
    shares[int(np.argmax(shares))] -= excess
    return shares


class Coder:
    """Encodes and decodes arrays of ids by one shared table of frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """The block of ``ids``: header, checkpoints, words."""
        steps = -(-len(ids) // LANES)
        state = np.full(LANES, _LOW, np.uint64)
        frequency, start = self.frequency[ids], self.start[ids]
        if len(ids) and not frequency.all():
            raise ValueError("an id is not in the frequency table")
        most = frequency << np.uint64(63 - BITS)
        words, emitted, checkpoints = [], 0, []
        for step in range(steps - 1, -1, -1):
            part = slice(step * LANES, min((step + 1) * LANES, len(ids)))
            lanes = state[:part.stop - part.start]
            full = lanes >= most[part]
            if full.any():
                words.append(lanes[full].astype("<u4"))
                emitted += len(words[-1])
                lanes[full] >>= _U32
            quotient, rest = np.divmod(lanes, frequency[part])
            lanes[:] = (quotient << _SLOTS) + rest + start[part]
            if step % CHECKPOINT == 0:
                ids_after = ids[step * LANES:(step + CHECKPOINT) * LANES]
                checkpoints.append(struct.pack("<II", emitted, zlib.crc32(ids_after.astype("<u4").tobytes()))
                                   + state.astype("<u8").tobytes())
        stream = np.concatenate(words[::-1]).tobytes() if words else b""
        return b"".join([struct.pack(_HEADER, _MAGIC, len(ids), len(checkpoints), emitted), *checkpoints[::-1], stream])

    def decode(self, block: bytes, part: int | None = None) -> np.ndarray:
        """The ids of a block, or of its ``part``-th checkpoint alone."""
        magic, size, parts, total = struct.unpack_from(_HEADER, block)
        if magic != _MAGIC:
            raise ValueError("not a block of coded ids")
        width = 8 + 8 * LANES
        words = np.frombuffer(block, "<u4", total, _HEADER_BYTES + parts * width)
        out = np.empty(size, np.uint32)
        for k in range(parts) if part is None else [part]:
            at = _HEADER_BYTES + k * width
            left, checksum = struct.unpack_from("<II", block, at)
            state = np.frombuffer(block, "<u8", LANES, at + 8).astype(np.uint64)
            first, last = k * CHECKPOINT * LANES, min((k + 1) * CHECKPOINT * LANES, size)
            self._decode_part(state, words[total - left:], out[first:last])
            if zlib.crc32(out[first:last].astype("<u4").tobytes()) != checksum:
                raise ValueError(f"checksum of part {k} differs")
        return out if part is None else out[first:last]

    def _decode_part(self, state: np.ndarray, words: np.ndarray, out: np.ndarray) -> None:
        at, slots = 0, np.uint64((1 << BITS) - 1)
        for first in range(0, len(out), LANES):
            lanes = state[:len(out) - first]
            slot = lanes & slots
            ids = self.symbol[slot]
            out[first:first + LANES] = ids
            lanes[:] = self.frequency[ids] * (lanes >> _SLOTS) + slot - self.start[ids]
            low = np.flatnonzero(lanes < _LOW)
            lanes[low] = (lanes[low] << _U32) | words[at:at + len(low)]
            at += len(low)
