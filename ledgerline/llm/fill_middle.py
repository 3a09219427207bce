"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two line starts into prefix, middle and suffix, and the middle
is moved to the end, behind marks that name the parts:

    psm: <P> prefix <S> suffix <M> middle        spm: <S> suffix <P> prefix <M> middle

The work is done in one byte buffer. The marks are inserted at the cuts, then two
neighbouring blocks change places by three reversals (each block, then both
together). The same exchange undoes it, so the text comes back exactly.

Cuts and form follow from a hash of the document's id, so they are the same on
every run. A text that holds a mark, an empty one, and those outside of the
share to rearrange stay plain.

Odd input: a null text is empty; a null id counts as an empty one; rows that
repeat are rearranged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.llm.words import small_batches, utf8_buffers

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes at each end of a block that a reversal holds at once.
STEP = 1 << 16


@dataclass(frozen=True)
class Plan:
    """Seed of the cuts, percent of texts to rearrange, and percent of those that start with the suffix."""

    seed: int = 7
    percent: int = 100
    suffix_first: int = 50


def reverse(buffer: bytearray, start: int, end: int) -> None:
    """Reverse ``buffer[start:end]`` in place."""
    while end - start > 1:
        n = min(STEP, (end - start) // 2)
        left = buffer[start:start + n]
        buffer[start:start + n] = buffer[end - n:end][::-1]
        buffer[end - n:end] = left[::-1]
        start, end = start + n, end - n


def exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Let the neighbouring blocks ``[start:border]`` and ``[border:end]`` change places."""
    reverse(buffer, start, border)
    reverse(buffer, border, end)
    reverse(buffer, start, end)


def rearrange(text: bytes, first: int, last: int, form: str) -> bytearray:
    """The text in ``form``, its middle being ``text[first:last]``."""
    buffer = bytearray(text)
    if form == "plain":
        return buffer
    for mark, at in ((SUFFIX, last), (MIDDLE, first), (PREFIX, 0)):
        buffer[at:at] = mark
    suffix = last + len(PREFIX) + len(MIDDLE)
    exchange(buffer, first + len(PREFIX) if form == "psm" else 0, suffix, len(buffer))
    return buffer


def restore(rearranged: bytes, form: str) -> bytearray:
    """The text that ``rearrange`` was given."""
    buffer = bytearray(rearranged)
    if form == "plain":
        return buffer
    if form == "psm":
        exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    else:
        exchange(buffer, 0, buffer.index(PREFIX), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at:at + len(mark)]
    return buffer


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _cuts(data: np.ndarray, doc_id: int | None, plan: Plan) -> tuple[int, int, int, str]:
    """Lines of a text, first and last byte of its middle, and its form unless it holds a mark."""
    starts = np.flatnonzero(data == 10) + 1
    starts = np.concatenate(([0], starts, [len(data)] if len(data) and data[-1] != 10 else [])).astype(np.int64)
    n = len(starts) - 1
    key = f"{plan.seed}:{'' if doc_id is None else doc_id}"
    one, two, rate, order = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
    first, last = sorted((one % (n + 1), two % (n + 1)))
    form = "plain" if not n or rate % 100 >= plan.percent else "spm" if order % 100 < plan.suffix_first else "psm"
    return n, int(starts[first]), int(starts[last]), form


def _as_text(values: list[bytearray]) -> pa.Array:
    return pa.array(map(bytes, values), pa.binary()).view(pa.string())


def fill_in_middle(docs: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """Per document: doc_id, n (lines), form, prefix_chars, middle_chars (null if plain) and the rearranged text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = utf8_buffers(batch.column("text"))
            found, texts = [], []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                own, text = data[a:b], data[a:b].tobytes()
                n, first, last, form = _cuts(own, doc_id, plan)
                if any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    form = "plain"
                sizes = (None, None) if form == "plain" else (_characters(own[:first]), _characters(own[first:last]))
                found.append((n, form, *sizes))
                texts.append(rearrange(text, first, last, form))
            n, form, prefix, middle = zip(*found) if found else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), _as_text(texts)],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """The rows with ``restored``, the text as it was, worked out from ``text`` and ``form`` alone."""
    schema = StructType([*rearranged.schema, StructField("restored", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = utf8_buffers(batch.column("text"))
            texts = [restore(data[a:b].tobytes(), form) for a, b, form in
                     zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, _as_text(texts)], names=schema.names)

    return rearranged.mapInArrow(run, schema)
