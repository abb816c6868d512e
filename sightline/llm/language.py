"""Language of texts from a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows, forwards and backwards, and
gives every position a probability for each language. A document's probability
is the mean over its positions. It is trained by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.learning import Adam, is_held_out
from sightline.llm.words import text_slices

UNKNOWN = "und"
WINDOW, UNITS = 64, 8
# Up to 1,000 rows per language, Spark picks them in every task before it shuffles.
LANGUAGE_ROWS, PASSAGE_CHARS = 1_000, 2 * WINDOW
STEPS, BATCH = 400, 256
# A whole number of windows.
PIECE_BYTES = 1 << 18


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield runs of texts like ``text_slices``, but a text over ``PIECE_BYTES`` in parts of whole windows."""
    for first, data, bounds in text_slices(texts, PIECE_BYTES):
        if len(data) <= PIECE_BYTES:
            yield first, data, bounds
        else:
            for start in range(0, len(data), PIECE_BYTES):
                part = data[start:start + PIECE_BYTES]
                yield first, part, np.array([0, len(part)])


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of texts in rows of ``WINDOW``, zeros after a text's end, and the text of each row."""
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(sizes)), counts)
    out = np.zeros(len(rows) * WINDOW, np.uint8)
    shift = np.repeat((np.cumsum(counts) - counts) * WINDOW - bounds[:-1], sizes)
    out[np.arange(len(data)) + shift] = data
    return out.reshape(-1, WINDOW), rows


class LanguageModel:
    """One gated recurrent layer in each direction and a softmax at every position."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"out": rng.normal(0, 0.3, (2 * UNITS, len(languages))).astype(np.float32),
                        "base": np.zeros(len(languages), np.float32)}
        for way in "fb":
            self.weights[way + "x"] = rng.normal(0, 0.3, (256, 3 * UNITS)).astype(np.float32)
            self.weights[way + "h"] = rng.normal(0, 0.3, (UNITS, 3 * UNITS)).astype(np.float32)

    def _read(self, text: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each byte of ``text`` (time first), and in ``keep`` what training needs of each step."""
        inputs, inner = self.weights[way + "x"], self.weights[way + "h"]
        state = np.zeros((text.shape[1], UNITS), np.float32)
        states = np.empty((len(text), *state.shape), np.float32)
        for t in range(len(text)) if way == "f" else range(len(text) - 1, -1, -1):
            seen, own = inputs[text[t]], state @ inner
            gates = np.tanh(0.5 * (seen[:, :2 * UNITS] + own[:, :2 * UNITS])) * 0.5 + 0.5
            hold, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(seen[:, 2 * UNITS:] + reset * own[:, 2 * UNITS:])
            if keep is not None:
                keep.append((t, state, hold, reset, new, own[:, 2 * UNITS:]))
            state = new + hold * (state - new)
            states[t] = state
        return states

    def _position_shares(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        out = self.weights["out"]
        logits = ahead @ out[:UNITS] + behind @ out[UNITS:] + self.weights["base"]
        logits -= logits.max(axis=-1, keepdims=True)
        np.exp(logits, out=logits)
        return logits / logits.sum(axis=-1, keepdims=True)

    def train(self, texts: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 4) -> None:
        """Fit windows of bytes (one per row) to the index of their language, rare languages weighing as much."""
        rng, adam = np.random.default_rng(seed), Adam(self.weights, 0.01)
        worth = 1 / np.maximum(1, np.bincount(labels, minlength=len(self.languages)))
        worth = (worth[labels] / worth[labels].mean()).astype(np.float32)
        for step in range(steps):
            adam.rate = 0.01 * (1 - step / steps) + 0.0005
            some = rng.integers(0, len(texts), BATCH)
            text = texts[some].T
            kept = {"f": [], "b": []}
            ahead, behind = (self._read(text, way, kept[way]) for way in "fb")
            slope = self._position_shares(ahead, behind)
            slope[:, np.arange(len(some)), labels[some]] -= 1
            slope *= ((text > 0) * worth[some])[:, :, None] / text.size
            both = np.concatenate([ahead, behind], axis=2)
            slopes = {"out": np.tensordot(both, slope, ((0, 1), (0, 1))), "base": slope.sum(axis=(0, 1))}
            back = slope @ self.weights["out"].T
            for way, part in (("f", back[:, :, :UNITS]), ("b", back[:, :, UNITS:])):
                slopes |= self._through_time(text, way, kept[way], part)
            norm = np.sqrt(sum(float((s * s).sum()) for s in slopes.values()))
            adam.step({k: s / max(1, norm) for k, s in slopes.items()})

    def _through_time(self, text: np.ndarray, way: str, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        inner = self.weights[way + "h"]
        inputs_slope, inner_slope = np.zeros_like(self.weights[way + "x"]), np.zeros_like(inner)
        carried = np.zeros(slope.shape[1:], np.float32)
        for t, state, hold, reset, new, own in reversed(kept):
            carried = carried + slope[t]
            to_new = carried * (1 - hold) * (1 - new * new)
            to_hold = carried * (state - new) * hold * (1 - hold)
            to_reset = to_new * own * reset * (1 - reset)
            seen = np.concatenate([to_hold, to_reset, to_new], axis=1)
            through = np.concatenate([to_hold, to_reset, to_new * reset], axis=1)
            np.add.at(inputs_slope, text[t], seen)
            inner_slope += state.T @ through
            carried = carried * hold + through @ inner.T
        return {way + "x": inputs_slope, way + "h": inner_slope}

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Mean probability of each language over all bytes of each text; zeros for an empty text."""
        sums = np.zeros((len(texts), len(self.languages)))
        for first, data, bounds in pieces(texts):
            rows_of_bytes, rows = windows(data, bounds)
            text = np.ascontiguousarray(rows_of_bytes.T)
            by_position = self._position_shares(self._read(text, "f"), self._read(text, "b"))
            by_position *= (text > 0)[:, :, None]
            by_window = by_position.sum(axis=0)
            for k in range(len(self.languages)):
                sums[first:first + len(bounds) - 1, k] += np.bincount(rows, by_window[:, k], len(bounds) - 1)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def train_language(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                   language_rows: int = LANGUAGE_ROWS, passage_chars: int = PASSAGE_CHARS) -> LanguageModel | None:
    """Learn from up to ``language_rows`` documents of each language that are not held out.

    Rare languages are learned too, whatever their part of the corpus. Of each
    document it reads one passage of ``passage_chars`` characters, which starts
    anywhere in the text. Returns None if no row can teach.
    """
    size = F.char_length(text)
    start = F.pmod(F.xxhash64(key, F.lit(1)), F.greatest(size - passage_chars, F.lit(1))).cast("int") + 1
    order = ["draw", "passage"]
    # First among a 256th of a language's rows, so that no task gets the picks of all tasks.
    heat = F.row_number().over(Window.partitionBy("lang", F.pmod("draw", F.lit(256))).orderBy(*order))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    rows = (docs.where(F.col(lang).isNotNull() & (size > 0) & ~is_held_out(F.col(key)))
            .select(F.xxhash64(key).alias("draw"), F.col(lang).alias("lang"),
                    F.substring(F.col(text), start, F.lit(passage_chars)).alias("passage"))
            .withColumn("heat", heat).where(F.col("heat") <= language_rows)
            .withColumn("turn", turn).where(F.col("turn") <= language_rows)
            .toPandas().sort_values(["draw", "passage", "lang"]))
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    passages = rows["passage"].str.encode("utf-8")
    data = np.frombuffer(b"".join(passages), np.uint8)
    samples, of = windows(data, np.concatenate([[0], np.cumsum(passages.map(len))]))
    model = LanguageModel(languages)
    model.train(samples, np.searchsorted(languages, rows["lang"])[of])
    return model


def predict_language(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The likeliest language of every whole text: key, held_out, lang_pred and score (its probability).

    Null texts and texts without a letter are ``und`` with score 0, as are all
    texts where there is no model. Returns one row per input row; other columns
    of ``docs`` are not read.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False) & (model is not None)
            shares = model.shares(batch.column(1)) if model else np.zeros((batch.num_rows, 1))
            names = np.array(model.languages if model else [UNKNOWN], object)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(lettered, names[shares.argmax(axis=1)], UNKNOWN), pa.string()),
                 pa.array(np.where(lettered, np.minimum(shares.max(axis=1), 1.0), 0.0))], ["key", "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), lettered.alias("lettered")).mapInArrow(
        predict, f"key {kind}, lang_pred string, score double")
    return found.select(F.col("key").alias(key), is_held_out(F.col("key")).alias("held_out"), "lang_pred", "score")
