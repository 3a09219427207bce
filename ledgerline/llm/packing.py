"""Packing documents into fixed-length training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths, which is what attention within documents costs). Only
documents longer than a sequence are cut. Pieces are placed longest first, each
into the sequence that would have the smallest weighted norm of what is left of
its capacities (or the largest weighted dot product of piece and what is left),
among those where every capacity holds; if there is none, a new one is opened.

Pieces are dealt at random into groups of about ``GROUP_PIECES``, each packed by
one task. A group leaves about one sequence partly filled, which is under a
thousandth of its sequences, and its memory does not depend on the input size.

Odd input: a null text is empty and still takes its end token; rows that repeat
are packed as documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import set_apart
from ledgerline.llm.tokens import word_encoder
from ledgerline.sources.store import materialize

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
GROUP_PIECES = 8192
#: Pieces a task hands back to Spark together.
PIECES_AT_ONCE = 512


@dataclass(frozen=True)
class Capacities:
    """Limits of one sequence and the weight each has when sequences are compared.

    The defaults leave documents and attention bounded only by what a full sequence can reach, so that
    they never cost an extra sequence.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS ** 2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """Pieces of at most ``size`` tokens: doc_id, piece, start, length, ids (little-endian unsigned 32-bit)."""
    def table(ids: pa.Array, row: list[int], start: list[int], parts: list[bytes]) -> pa.RecordBatch:
        starts = np.array(start, np.int64)
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(row, pa.int64())), pa.array((starts // size).astype(np.int32)), pa.array(starts),
             pa.array(np.fromiter(map(len, parts), np.int64, len(parts)) // 4), pa.array(parts, pa.binary())],
            names=["doc_id", "piece", "start", "length", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            row, start, parts = [], [], []
            for k, found in enumerate(encoder.encode(batch.column("text"))):
                whole = np.append(found, end).astype("<u4")
                for a in range(0, len(whole), size):
                    row.append(k)
                    start.append(a)
                    parts.append(whole[a:a + size].tobytes())
                if len(parts) >= PIECES_AT_ONCE:
                    yield table(batch.column("doc_id"), row, start, parts)
                    row, start, parts = [], [], []
            yield table(batch.column("doc_id"), row, start, parts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacities: Capacities) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and offset of each piece."""
    limit = np.array([capacities.tokens, capacities.documents, capacities.attention], dtype=np.float64)
    weight = np.array(capacities.weights)
    left = np.zeros((3, len(lengths)))  # share of each capacity that is left, by open sequence
    name = np.zeros(len(lengths), dtype=np.int64)
    filled = np.zeros(len(lengths), dtype=np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = n = 0
    smallest = lengths.min() / limit[0] if len(lengths) else 0
    for at, k in enumerate(np.argsort(-lengths, kind="stable").tolist()):
        size = int(lengths[k])
        need = np.array([size, 1, size * size]) / limit
        if at % 512 == 511:  # sequences that take no piece any more are closed
            stay = np.flatnonzero(left[0, :n] >= smallest - 1e-12)
            left[:, :len(stay)], name[:len(stay)], n = left[:, stay], name[stay], len(stay)
        rest = left[:, :n] - need[:, None]
        if capacities.rule == "norm":
            score = weight @ (rest * rest)
        else:
            score = -((weight * need) @ left[:, :n])
        score[(rest < -1e-12).any(axis=0)] = np.inf
        best = int(score.argmin()) if n else 0
        if not n or score[best] == np.inf:
            best, n = n, n + 1
            left[:, best], name[best], opened = 1.0, opened, opened + 1
        left[:, best] -= need
        sequence[k], offset[k] = name[best], filled[name[best]]
        filled[name[best]] += size
    return sequence, offset


def pack(pieces: DataFrame, capacities: Capacities = Capacities()) -> DataFrame:
    """``pieces`` (any columns, with ``length``) plus the sequence_id and offset where each one goes, in place of earlier ones."""
    pieces, own = set_apart(pieces.drop("sequence_id", "offset"), ("length",))
    rows = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-rows.count() // GROUP_PIECES))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), capacities)
        group["sequence_id"] = group["_group"].to_numpy() * (1 << 24) + sequence
        group["offset"] = offset
        return group.drop(columns=["_row", "_group"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return (rows.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
            .groupBy("_group").applyInPandas(place, schema).select(*own, "sequence_id", "offset"))
