"""Quality rules: a calibrated n-gram classifier behind a few countable rules.

A document fails outright when it has too few words or when most of its words
stand in repeated three-word windows. Every other document is judged by a
logistic regression over hashed word n-grams (one and two words) and character
n-grams (three UTF-8 bytes), trained on labelled quality rows and calibrated
into a probability on labelled rows it has not seen.

Features are shares: a document's score is the mean weight of its word n-grams
plus the mean weight of its character n-grams. A long text is therefore judged
like a short one, and a whole Arrow batch is scored by a few numpy passes.

Odd input: a null text has no words and fails; a label row without a document,
or without a quality, is ignored; a document with several labels takes the
lowest; with labels of one kind only there is nothing to learn and the rules
decide alone; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import chunks, hash_words, mix, utf8_buffers, word_spans

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document is kept when its calibrated probability of good quality reaches this.
MIN_PROBABILITY = 0.5
#: Labelled rows used for training, chosen by the hash of their id. A quarter of them calibrates.
TRAINING_ROWS = 2048

WORD_BUCKETS = 1 << 13
CHAR_BUCKETS = 1 << 13

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityModel:
    """Bucket weights with intercept, and the calibration's slope and offset."""

    word_weights: np.ndarray
    char_weights: np.ndarray
    intercept: float
    slope: float
    offset: float


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each row's range of positions."""
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _rows_of(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _ngrams(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, bounds: np.ndarray):
    """Buckets of all word and character n-grams, each with the row it belongs to."""
    row = _rows_of(bounds)
    pair = row[1:] == row[:-1]
    two = mix(words[:-1] * np.uint64(3) + words[1:])[pair]
    shift = np.uint64(64 - WORD_BUCKETS.bit_length() + 1)
    word_buckets = (np.concatenate((words, two)) >> shift).astype(np.int64)
    b = data.astype(np.uint32)
    grams = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)) \
        if len(b) > 2 else np.zeros(0, np.uint32)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    char_buckets = (grams >> np.uint32(32 - CHAR_BUCKETS.bit_length() + 1)).astype(np.int64)
    ends = np.maximum(offsets[1:] - 2, offsets[:-1])
    return word_buckets, np.concatenate((row, row[:-1][pair])), char_buckets, ends


def _counts(data, offsets, starts, ends, bounds, exact) -> dict[str, np.ndarray]:
    """The countable measures of each row of a chunk."""
    n = len(offsets) - 1
    row = _rows_of(bounds)
    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    out = {"n_words": np.diff(bounds), "word_chars": _per_row(in_word & ((data & 0xC0) != 0x80), offsets),
           "n_symbols": _per_row(_SYMBOL[data], offsets)}

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_ends) else line_ends
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_row = np.searchsorted(offsets, line_starts, side="right") - 1
    keys = mix(hash_words(data, line_starts, line_ends, lower=False) + mix(line_row.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    out["n_dup_lines"] = np.bincount(line_row, minlength=n) - np.bincount(line_row[first], minlength=n)

    repeated = np.zeros(len(exact) + 1, dtype=np.int64)
    if len(exact) > 2:
        whole = np.flatnonzero(row[2:] == row[:-2])
        windows = mix(mix(exact[:-2] * np.uint64(5) + exact[1:-1]) * np.uint64(3) + exact[2:])[whole]
        windows = mix(windows + mix(row[whole].astype(np.uint64)))
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = whole[times[which] > 1]
        np.add.at(repeated, again, 1)
        np.subtract.at(repeated, again + 3, 1)
    out["n_repeat_words"] = _per_row(np.cumsum(repeated[:-1]) > 0, bounds)
    return out


def _mean(weights: np.ndarray, buckets: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, weights=weights[buckets], minlength=n) / np.maximum(np.bincount(rows, minlength=n), 1)


def measure(texts: pa.Array, model: QualityModel | None) -> dict[str, np.ndarray]:
    """Counts, rule verdict and calibrated probability for each text of a batch."""
    data, offsets = utf8_buffers(texts)
    parts = []
    for first, last in chunks(offsets):
        own, part = offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        starts, ends, bounds = word_spans(part, own)
        words = hash_words(part, starts, ends, lower=False)
        found = _counts(part, own, starts, ends, bounds, words)
        n = last - first
        if model is None:
            found["probability"] = np.ones(n)
        else:
            wb, wr, cb, char_ends = _ngrams(part, own, words, bounds)
            sums = np.concatenate((np.zeros(1), np.cumsum(model.char_weights[cb])))
            ends_in = np.minimum(char_ends, len(cb))
            begins = np.minimum(own[:-1], len(cb))
            z = _mean(model.word_weights, wb, wr, n) + (sums[ends_in] - sums[begins]) / np.maximum(ends_in - begins, 1)
            z = model.slope * (z + model.intercept) + model.offset
            found["probability"] = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        parts.append(found)
    names = (*_COUNTS, "probability")
    out = {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in names}
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    out["kept"] = ~out["base_failed"] & (out["probability"] >= MIN_PROBABILITY)
    return out


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sparse feature shares of labelled texts: (quality, buckets, shares)."""
    for batch in batches:
        data, offsets = utf8_buffers(batch.column("text"))
        buckets, shares = [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            part, own = data[a:b], np.array([0, b - a])
            starts, ends, bounds = word_spans(part, own)
            wb, _, cb, char_ends = _ngrams(part, own, hash_words(part, starts, ends, lower=False), bounds)
            w = np.bincount(wb, minlength=WORD_BUCKETS) / max(len(wb), 1)
            c = np.bincount(cb[:char_ends[0]], minlength=CHAR_BUCKETS) / max(int(char_ends[0]), 1)
            both = np.concatenate((w, c))
            used = np.flatnonzero(both)
            buckets.append(used.astype(np.int32).tobytes())
            shares.append(both[used].astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("quality").cast(pa.int32()), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())],
            names=["quality", "buckets", "shares"])


def _fit(y: np.ndarray, cols: list[np.ndarray], vals: list[np.ndarray], rounds: int = 100,
         scale: float = 30.0, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; shares are scaled up to comparable size."""
    lengths = np.array([len(c) for c in cols])
    row, col, val = np.repeat(np.arange(len(y)), lengths), np.concatenate(cols), np.concatenate(vals) * scale
    size = WORD_BUCKETS + CHAR_BUCKETS
    weight = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1))
    norm = np.bincount(row, weights=val * val, minlength=len(y))
    step = 4.0 / (float(norm.max()) + 1.0)
    w = look = np.zeros(size + 1)
    for k in range(rounds):
        z = np.bincount(row, weights=val * look[col], minlength=len(y)) + look[size]
        r = weight * (1 / (1 + np.exp(-np.clip(z, -50, 50))) - y)
        grad = np.append(np.bincount(col, weights=val * r[row], minlength=size) + ridge * look[:size], r.sum())
        new = look - step * grad
        look, w = new + k / (k + 3) * (new - w), new
    return w[:size] * scale, float(w[size])


def _calibrate(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities (Platt's smoothed targets, Newton steps)."""
    good, bad = (y == 1).sum(), (y == 0).sum()
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    spread = float(z.std()) or 1.0
    x = np.stack((z / spread, np.ones_like(z)), axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * theta), -2, 2)
    return float(theta[0] / spread), float(theta[1])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit and calibrate the classifier on at most ``max_rows`` labelled documents.

    The sample is the labelled ids with the smallest hashes, so it is the same
    on every run. Features are computed in tasks; only fixed-width bucket
    shares of the sample reach the driver.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("quality", "text")
            .mapInArrow(_feature_rows, "quality int, buckets binary, shares binary"))
    rows = rows.orderBy(F.xxhash64("buckets")).limit(max_rows).collect()
    y = np.array([r.quality for r in rows], dtype=np.float64)
    cols = [np.frombuffer(r.buckets, np.int32) for r in rows]
    vals = [np.frombuffer(r.shares, np.float32).astype(np.float64) for r in rows]
    held = np.arange(len(y)) % 4 == 0
    if any(len(np.unique(y[part])) < 2 for part in (held, ~held)):
        return None
    weights, intercept = _fit(y[~held], [c for c, h in zip(cols, held) if not h], [v for v, h in zip(vals, held) if not h])
    z = np.array([v @ weights[c] for c, v, h in zip(cols, vals, held) if h]) + intercept
    slope, offset = _calibrate(z, y[held])
    return QualityModel(weights[:WORD_BUCKETS], weights[WORD_BUCKETS:], intercept, slope, offset)


def judge(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """One row per document: its counts, probability of good quality, and whether it is kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[k].astype(np.int64)) for k in _COUNTS),
                 pa.array(found["probability"].astype(np.float64)), pa.array(found["base_failed"]), pa.array(found["kept"])],
                names=["doc_id", *_COUNTS, "probability", "base_failed", "kept"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{k} long" for k in _COUNTS) + ", probability double, base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents that pass, with all their columns. Only texts go to Python, and only verdicts come back."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def passes(texts: pa.Array) -> pa.Array:
        return pa.array(measure(texts, shared.value)["kept"].astype(bool))

    return docs.where(passes("text"))
