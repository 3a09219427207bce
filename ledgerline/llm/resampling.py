"""Draws documents that resemble a target text, by importance resampling.

Features are runs of one to three words, counted by hash bucket over all
documents and over the target. What a bucket gains, the log ratio of its share in
the target to its share in the documents, is one entry of an array of fixed size;
a document's weight is the sum of the gains of its features. Adding Gumbel noise
to the weights and taking the highest scores draws without replacement in
proportion to the weights.

Where the highest scores end is found by a quickselect over all tasks: rows chosen
at random serve as pivots, exact counts of the rows before, at and after each tell
between which two the last winner stands, and only rows between them are looked at
again. Only the winners are then sorted and ranked.

Odd input: a null text has no words, weighs nothing and is not drawn; a null id
sorts before all others; rows that repeat an id and a score take ranks of their
own, and only as many of them are drawn as fit; an empty table gives an empty
result, and an empty target a draw by rarity alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import small_batches, utf8_buffers
from ledgerline.operators.numbering import number_sorted
from ledgerline.sources.store import materialize

BUCKETS = 10_000
#: Rows that serve as pivots at once.
PIVOTS = 32

#: Letters in lower case and digits stay, as do all bytes of other scripts; everything else parts words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of every run of one to three of them."""
    words = text.translate(_WORD_BYTES).split()
    spaced = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced[1:], one))  # a checksum goes on from that of the words before
    three = list(map(crc32, spaced[2:], two))
    n = len(one) + len(two) + len(three)
    return len(words), np.fromiter(chain(one, two, three), np.int64, n) % BUCKETS


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    data, offsets = utf8_buffers(batch.column("text"))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[a:b].tobytes()


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features per bucket over all texts; tasks send one small table each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in _texts(batch):
                counts += np.bincount(feature_buckets(text)[1], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the target to that in the source, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _noise(seed: int, doc_id: Column) -> Column:
    """A thousand times a Gumbel draw made from the document's id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln(share)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """Per document: doc_id, n_words, n_features, weight and score."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = np.zeros((3, batch.num_rows), np.int64)
            for k, text in enumerate(_texts(batch)):
                words, buckets = feature_buckets(text)
                rows[:, k] = words, len(buckets), shared.value[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows)], names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")
    return rows.withColumn("score", F.col("weight") + _noise(seed, F.col("doc_id")))


def _key(score: Column, doc_id: Column) -> Column:
    """Sorts as the ranks do: high scores first, then small ids."""
    return F.struct((-score).cast("long").alias("a"), doc_id.cast("long").alias("b"))


def last_winner(scored: DataFrame, count: int, pivots: int = PIVOTS) -> tuple[int, int] | None:
    """(score, doc_id) of the row that ranks ``count``-th; None if there are fewer rows."""
    key, left = _key(F.col("score"), F.col("doc_id")), count
    rows, turn = scored.select("score", "doc_id"), 0
    while True:
        chosen = rows.orderBy(F.xxhash64("doc_id", "score", F.lit(turn))).limit(pivots).distinct().collect()
        if not chosen:
            return None
        chosen.sort(key=lambda r: (-r.score, r.doc_id is not None, r.doc_id or 0))
        at = F.array(*[_key(F.lit(r.score), F.lit(r.doc_id)) for r in chosen])
        before = F.size(F.filter(at, lambda p: p < key)).alias("before")
        counts = rows.groupBy(before, F.array_contains(at, key).alias("tied")).count().collect()
        for r in sorted(counts, key=lambda r: (r.before, r.tied)):
            if left <= r["count"]:
                break
            left -= r["count"]
        else:
            return None
        if r.tied:
            return chosen[r.before].score, chosen[r.before].doc_id
        if r.before:
            rows = rows.where(key > at[r.before - 1])
        if r.before < len(chosen):
            rows = rows.where(key < at[r.before])
        turn += 1


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Per document: doc_id, n_features, weight, score, and its rank among the ``percent`` drawn (null if it isn't).

    Only documents of at least ``min_words`` words take part in the draw.
    """
    scored = materialize(score_documents(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)), seed), "scored")
    fit = F.col("n_words") >= min_words
    drawn = scored.where(fit).count() * percent // 100
    last = last_winner(scored.where(fit), drawn) if drawn else None
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    wins = fit & (_key(F.col("score"), F.col("doc_id")) <= _key(F.lit(last[0]), F.lit(last[1])))
    ranked = number_sorted(scored.where(wins).select(*columns), [F.col("score").desc(), F.col("doc_id").asc()], "rank", start=1)
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank")))
