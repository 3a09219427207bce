"""Vectorised word hashing for Arrow batches of texts.

A word is a run of characters other than space and the control characters tab
to carriage return. Since none of those bytes occurs inside a multi-byte UTF-8
sequence, words can be cut on the raw UTF-8 buffer of an Arrow column, and all
words of a batch are hashed by a few numpy passes instead of a Python loop.

Hashes are 64-bit. Two different words (or word sequences) of one corpus share
a hash with a chance of about n^2 / 2^65 for n distinct ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes of text hashed at once; a longer document is hashed in one go by itself.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _byte_values(lower: bool) -> np.ndarray:
    values = np.arange(256, dtype=np.uint64)
    if lower:
        values[65:91] += np.uint64(32)
    return mix(values + np.uint64(1))


_VALUES = {True: _byte_values(True), False: _byte_values(False)}
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The raw bytes of a string column and its n + 1 offsets; a null has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each, so temporaries stay small."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about CHUNK_BYTES of text, so that many long texts never sit in one result."""
    for batch in batches:
        _, offsets = utf8_buffers(batch.column("text"))
        for first, last in chunks(offsets):
            yield batch.slice(first, last - first)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and per row the index of its first word (n + 1 values).

    ``offsets`` must start at 0 and end at ``len(data)``.
    """
    word = ~_IS_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets[:-1]] = True
    starts = np.flatnonzero(word & (np.concatenate(([True], ~word[:-1])) | first[:-1])) if len(data) else np.zeros(0, np.int64)
    first[len(data)] = True
    first[offsets[1:]] = True
    ends = np.flatnonzero(word & (np.concatenate((~word[1:], [True])) | first[1:])) + 1 if len(data) else np.zeros(0, np.int64)
    return starts, ends, np.searchsorted(starts, offsets, side="left")


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """One hash per word; with ``lower``, A-Z count as a-z."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    powers = _power_table(_BASE, len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[lower][data] * powers[:len(data)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))


def batch_words(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, word hashes, word index per row) for each chunk of a column."""
    data, offsets = utf8_buffers(texts)
    for first, last in chunks(offsets):
        own = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        starts, ends, bounds = word_spans(part, own)
        yield first, last, hash_words(part, starts, ends, lower), bounds


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; the whole sequence as one if it is shorter, none if empty."""
    n = len(words)
    if not n:
        return words
    size = min(size, n)
    h = np.full(n - size + 1, size, dtype=np.uint64)
    for k in range(size):
        h = h * np.uint64(_BASE) + words[k:n - size + 1 + k]
    return mix(h)
