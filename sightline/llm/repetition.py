"""Quality rules on repetition, from a suffix array of each text's words.

The suffix array lists the places of a text in the order of the words that
follow them, so repeated passages stand side by side. The length of what two
neighbours have in common gives every maximal repeated passage. Texts that
repeat too much of themselves, or too long a passage, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.interning import find_words, intern
from sightline.llm.words import text_slices

LEAST_WORDS, MOST_WINDOWED = 50, 50
LEAST_REPEAT, MOST_COVERED, MOST_REPEAT = 8, 0.3, 100

_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
_BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_REPEATS = ["covered_chars", "longest_repeat"]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Places of ``symbols`` in the order of their suffixes; the last symbol must occur nowhere else."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    heads = np.diff(symbols[order], prepend=symbols[order[:1]] - 1) != 0
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    todo, step = np.flatnonzero(~(heads & np.append(heads[1:], True))), 1
    while len(todo):
        # Suffixes that agree so far are ordered by what comes ``step`` symbols later.
        some = order[todo]
        keys = rank[some] * n + rank[np.minimum(some + step, n - 1)]
        by_key = np.argsort(keys, kind="stable")
        some, keys = some[by_key], keys[by_key]
        order[todo] = some
        heads = np.diff(keys, prepend=-1) != 0
        rank[some] = np.maximum.accumulate(np.where(heads, todo, 0))
        todo = todo[~(heads & np.append(heads[1:], True))]
        step *= 2
    return order


def _common(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from ``a`` and from ``b`` on are equal; each pair must differ before the end."""
    length, todo, width = np.zeros(len(a), np.int64), np.arange(len(a)), 1
    while len(todo):
        reach = np.arange(width)
        parts = []
        for some in np.array_split(todo, 1 + len(todo) * width // (1 << 22)):
            at = np.minimum(np.stack([a[some], b[some]]) + length[some], len(symbols) - 1)[:, :, None] + reach
            differs = np.not_equal(*symbols[np.minimum(at, len(symbols) - 1)])
            found = differs.any(axis=1)
            length[some] += np.where(found, differs.argmax(axis=1), width)
            parts.append(some[~found])
        todo, width = np.concatenate(parts), 2 * width
    return length


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For every place, the length of the longest run from there on that also begins at another place.

    The last symbol must occur nowhere else.
    """
    n, order = len(symbols), suffix_array(symbols)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    # If the symbols in front of a suffix and its neighbour agree, its common length is one less than that in front.
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (symbols[:-1] == symbols[before[1:] - 1])
    free = np.flatnonzero(~follows & (before >= 0))
    common = np.zeros(n, np.int64)
    common[free] = _common(symbols, free, before[free])
    place = np.arange(n)
    last = np.maximum.accumulate(np.where(follows, 0, place))
    common = common[last] - (place - last)
    common[order[:-1]] = np.maximum(common[order[:-1]], common[order[1:]])
    return common


def _covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the runs."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0


def _per_row(rows: np.ndarray, values: np.ndarray | None, n: int) -> np.ndarray:
    return np.bincount(rows, values, n).astype(np.int64)


def measure(data: np.ndarray, bounds: np.ndarray, least_repeat: int) -> tuple[dict[str, np.ndarray], tuple]:
    """Counts of every row of a text buffer, and its repeated passages as (row, first character, end)."""
    n_rows = len(bounds) - 1
    starts, ends, rows = find_words(_IS_WORD[data], bounds)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    size, out = chars[ends] - chars[starts], {"n_words": np.bincount(rows, minlength=n_rows)}
    out["word_chars"] = _per_row(rows, size, n_rows)
    out["n_symbols"] = _per_row(np.searchsorted(bounds, np.flatnonzero(_IS_SYMBOL[data]), "right") - 1, None, n_rows)

    # A line with a word counts if an earlier one of its text has the same bytes.
    line_starts, line_ends, line_rows = find_words(data != ord("\n"), bounds)
    some = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    lines, line_rows = intern(data, line_starts[some], line_ends[some])[0], line_rows[some]
    first = np.unique(line_rows * (len(lines) + 1) + lines, return_index=True)[1]
    out["n_dup_lines"] = np.bincount(line_rows, minlength=n_rows) - np.bincount(line_rows[first], minlength=n_rows)

    # Words are told apart by text, and every text ends with a symbol of its own: no run crosses texts.
    numbers, owners = intern(data, starts, ends)
    kinds, place = len(owners) + 1, np.arange(len(starts)) + rows
    symbols = np.full(len(starts) + n_rows, kinds - 1, np.int64)
    symbols[place] = numbers
    text_of = np.zeros(len(symbols), np.int64)
    text_of[place] = rows
    closing = np.cumsum(out["n_words"]) + np.arange(n_rows)
    text_of[closing] = np.arange(n_rows)
    repeats = longest_repeats(text_of * kinds + symbols)[place] if len(starts) else place
    at = np.flatnonzero(repeats >= 3)
    out["n_repeat_words"] = _per_row(rows[_covered(at, at + 3, len(starts))], None, n_rows)

    # A repeat that only continues the one a word earlier is not maximal.
    longer = np.zeros(len(starts), bool)
    longer[1:] = (repeats[:-1] == repeats[1:] + 1) & (rows[1:] == rows[:-1])
    at = np.flatnonzero((repeats >= least_repeat) & ~longer)
    inside = _covered(at, at + repeats[at], len(starts))
    out["covered_chars"] = _per_row(rows[inside], size[inside], n_rows)
    out["longest_repeat"] = np.zeros(n_rows, np.int64)
    np.maximum.at(out["longest_repeat"], rows, repeats)
    edge = np.diff(np.concatenate([[0], inside.astype(np.int8), [0]]))
    begins, stops = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
    # Covered words of two texts may touch.
    cut = np.flatnonzero(inside[1:] & inside[:-1] & (rows[1:] != rows[:-1])) + 1
    begins, stops = np.sort(np.append(begins, cut)), np.sort(np.append(stops, cut - 1))
    from_row = chars[bounds[rows[begins]]]
    return out, (rows[begins], chars[starts[begins]] - from_row, chars[ends[stops]] - from_row)


def repetition_rules(docs: DataFrame, least_repeat: int = LEAST_REPEAT, most_covered: float = MOST_COVERED,
                     most_repeat: int = MOST_REPEAT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text, and whether it may stay.

    Returns one row per input row: key; n_words, word_chars, n_symbols,
    n_dup_lines and n_repeat_words; covered_chars (characters of words in
    repeated passages of ``least_repeat`` words or more); longest_repeat (words);
    repeats (the joined passages, as first character and end); base_failed (under
    ``LEAST_WORDS`` words, or over ``MOST_WINDOWED`` percent of them in repeated
    runs of three); and kept. A text is kept if the base did not fail, repeated
    passages cover at most ``most_covered`` of its word characters, and none is
    longer than ``most_repeat`` words. Null texts have no words. Texts are
    judged one by one, so repeated rows and keys do not matter. Memory is in
    proportion to the longest text. Other columns are not read.
    """
    counts = [*_BASE, *_REPEATS]
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                found, (rows, starts, ends) = measure(data, bounds, least_repeat)
                offsets = np.searchsorted(rows, np.arange(len(bounds))).astype(np.int32)
                spans = pa.StructArray.from_arrays([pa.array(starts), pa.array(ends)], fields=list(span))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1), *(pa.array(found[c]) for c in counts),
                     pa.ListArray.from_arrays(pa.array(offsets), spans)], ["key", *counts, "repeats"])

    kind = docs.schema[key].dataType.simpleString()
    counted = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        count, f"key {kind}, {', '.join(f'{c} long' for c in counts)}, repeats array<struct<start: long, end: long>>")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_WINDOWED * F.col("n_words"))
    repeats_little = ((F.col("covered_chars") <= most_covered * F.col("word_chars"))
                      & (F.col("longest_repeat") <= most_repeat))
    return counted.select(F.col("key").alias(key), *counts, "repeats", failed.alias("base_failed"),
                          (~failed & repeats_little).alias("kept"))
