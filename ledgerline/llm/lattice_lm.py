"""Probability of whole texts under a subword lattice.

A text is a stream of pieces drawn one by one from an existing subword
vocabulary, ended by an end mark. A word can be cut into pieces in many ways;
its probability is the sum over all of them, found by a forward recursion in
log space. Words start with a mark of their own, so a text's log probability is
the sum over its words plus the end.

The vocabulary's own scores (ranks) weight a first segmentation of every word of
the training documents; piece probabilities are the counts this gives. Every
word of the corpus is scored once, in a lexicon that is spread over the tasks.
Words above a share of all tokens, at most ``FREQUENT`` of them, are sent to
every task and settle most tokens in place; the others are joined by hash.

The plain word model that a score can be held against (add 0.1 smoothing over
training words) is computed on the way.

Odd input: a null or empty text is its end mark alone; a null id counts as
training; rows that repeat are scored each; characters outside the vocabulary
are spelled in bytes; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch
from ledgerline.llm.token_counts import SPACE, read_vocabulary
from ledgerline.llm.words import batch_words, chunks, hash_words, mix, utf8_buffers, window_hashes, word_spans

#: Most words that are sent to every task.
FREQUENT = 1 << 18
SMOOTHING = 0.1
#: Distinct words a task counts before it hands them on.
MAX_COUNTED = 500_000
#: Bytes of text whose words are counted at once: more than elsewhere, since each round visits every distinct word.
COUNTED_BYTES = 1 << 20
END = "<end>"
#: Pieces that spell characters outside the vocabulary, one for each byte.
BYTES = {b: f"<0x{b:02X}>" for b in range(256)}
#: Characters of words that are worked on at once.
LOT = 1 << 16


class Lattice:
    """Log probabilities of pieces, and of words over all their segmentations.

    Many words are worked on at once: those of similar length advance together,
    one character at a time, and look back at all pieces that end there. Pieces
    are found by 64-bit hashes of their characters.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        marks = {END, *BYTES.values()}
        self.pieces = [p for p in scores if p not in marks]
        self.logs = np.array([scores[p] for p in self.pieces])
        self.longest = max(map(len, self.pieces))
        sizes = np.array([len(p) for p in self.pieces])
        #: For each size, the sorted hashes of its pieces and which pieces they are.
        self.by_size = []
        for size in range(1, self.longest + 1):
            which = np.flatnonzero(sizes == size)
            keys = window_hashes(_characters("".join(self.pieces[k] for k in which))[1], size)[::size]
            order = np.argsort(keys)
            self.by_size.append((keys[order], which[order]))

    def _ending(self, text: str, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each character the pieces of size 1, 2, ... that end there (-1: none), the log probability of
        every piece, and the unknown characters, which count as further pieces."""
        points, hashed = _characters(text)
        ending = np.full((len(text), self.longest), -1)
        for back, (keys, which) in enumerate(self.by_size):
            if len(keys) and len(text) > back:
                found = window_hashes(hashed, back + 1)
                at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                ending[back:, back] = np.where((keys[at] == found) & (place[back:] >= back), which[at], -1)
        strange = ending[:, 0] < 0
        unknown, which = np.unique(points[strange], return_inverse=True)
        ending[strange, 0] = len(self.pieces) + which
        spelled = [sum(self.scores[BYTES[b]] for b in chr(c).encode()) for c in unknown]
        return ending, np.concatenate((self.logs, spelled, [-np.inf])), unknown

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability, summed over all segmentations."""
        out = np.zeros(len(words))
        for lot in _lots(words):
            sizes, first, text, place = _laid_out([words[k] for k in lot])
            ending, logs, _ = self._ending(text, place)
            reached, begin = np.zeros(self.longest + len(text) + len(lot)), first + np.arange(len(lot)) + self.longest
            for k in range(1, sizes[0] + 1):
                n, back = np.searchsorted(-sizes, -k, side="right"), min(k, self.longest)
                ways = reached[(begin[:n] + k)[:, None] - np.arange(1, back + 1)] + logs[ending[first[:n] + k - 1, :back]]
                top = ways.max(axis=1)
                reached[begin[:n] + k] = top + np.log(np.exp(ways - top[:, None]).sum(axis=1))
            out[lot] = reached[begin + sizes]
        return out

    def count_pieces(self, words: list[str], times: np.ndarray) -> Counter[str]:
        """How often each piece occurs in the most probable segmentations of words that occur so many times."""
        counts: Counter[str] = Counter()
        for lot in _lots(words):
            sizes, first, text, place = _laid_out([words[k] for k in lot])
            ending, logs, unknown = self._ending(text, place)
            reached, begin = np.zeros(self.longest + len(text) + len(lot)), first + np.arange(len(lot)) + self.longest
            chosen = np.zeros(len(text), np.int64)
            for k in range(1, sizes[0] + 1):
                n, back = np.searchsorted(-sizes, -k, side="right"), min(k, self.longest)
                ways = reached[(begin[:n] + k)[:, None] - np.arange(1, back + 1)] + logs[ending[first[:n] + k - 1, :back]]
                chosen[first[:n] + k - 1] = ways.argmax(axis=1)
                reached[begin[:n] + k] = ways.max(axis=1)
            used, left, weights = np.zeros(len(logs), np.int64), sizes.copy(), times[lot]
            while len(live := np.flatnonzero(left)):
                at = first[live] + left[live] - 1
                np.add.at(used, ending[at, chosen[at]], weights[live])
                left[live] -= chosen[at] + 1
            for k in np.flatnonzero(used).tolist():
                spelled = [self.pieces[k]] if k < len(self.pieces) else [BYTES[b] for b in chr(unknown[k - len(self.pieces)]).encode()]
                for piece in spelled:
                    counts[piece] += int(used[k])
        return counts


def _characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The code points of a text, and a 64-bit hash of each."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return points, mix(points.astype(np.uint64) + np.uint64(1))


def _lots(words: list[str]) -> list[np.ndarray]:
    """The words' positions, longest words first, cut into lots of about LOT characters."""
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    order = np.argsort(-sizes, kind="stable")
    return [lot for lot in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // LOT)) + 1) if len(lot)]


def _laid_out(words: list[str]) -> tuple[np.ndarray, np.ndarray, str, np.ndarray]:
    """Sizes and first positions of words joined into one text, that text, and each character's place in its word."""
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    first = np.cumsum(sizes) - sizes
    return sizes, first, "".join(SPACE + w for w in words), np.arange(sizes.sum()) - np.repeat(first, sizes)


def first_lattice(vocabulary: str) -> Lattice:
    """The vocabulary's scores as a first guess: the piece of rank r is as likely as 1 / (r + 10)."""
    pieces, fixed = read_vocabulary(vocabulary)
    ranked = {p: -math.log(10 - s) for p, s in pieces.items() if p not in fixed}
    return Lattice(ranked | dict.fromkeys(BYTES.values(), -math.log(10 + len(pieces))))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count): every lower-cased word of the corpus and how often training documents hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}
        words: list[bytes] = []
        counts = np.zeros(1 << 16, np.int64)

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts[:len(words)])], names=["word", "count"])

        for batch in batches:
            data, offsets = utf8_buffers(batch.column("text"))
            training = ~np.array(batch.column("held_out").to_pylist(), dtype=bool)
            for first, last in chunks(offsets, COUNTED_BYTES):
                part = data[offsets[first]:offsets[last]]
                starts, ends, bounds = word_spans(part, offsets[first:last + 1] - offsets[first])
                distinct, where, which = np.unique(hash_words(part, starts, ends), return_index=True, return_inverse=True)
                times = np.bincount(which, weights=np.repeat(training[first:last], np.diff(bounds)), minlength=len(distinct)).astype(np.int64)
                raw, slots = part.tobytes(), []
                for h, a, b in zip(distinct.tolist(), starts[where].tolist(), ends[where].tolist()):
                    slot = known.setdefault(h, len(words))
                    if slot == len(words):
                        words.append(raw[a:b].lower())
                    slots.append(slot)
                while len(words) > len(counts):
                    counts = np.concatenate((counts, np.zeros_like(counts)))
                counts[slots] += times
                if len(words) > MAX_COUNTED:
                    yield table()
                    known, words, counts = {}, [], np.zeros(1 << 16, np.int64)
        yield table()

    return docs.select("held_out", "text").mapInArrow(run, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def learn(words: DataFrame, ends: int, vocabulary: str) -> Lattice:
    """Piece probabilities from the best first-guess segmentation of every training word; one count per piece reaches the driver."""
    guess = first_lattice(vocabulary)
    shared = words.sparkSession.sparkContext.broadcast(guess)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            counts.update(shared.value.count_pieces(batch.column("word").to_pylist(), batch.column("count").to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["piece", "count"])

    found = {r.piece: r["count"] for r in words.where("count > 0").mapInArrow(run, "piece string, count long")
             .groupBy("piece").agg(F.sum("count").alias("count")).collect()}
    total = sum(found.values()) + ends + SMOOTHING * (len(guess.scores) + 1)
    return Lattice({p: math.log((found.get(p, 0) + SMOOTHING) / total) for p in guess.scores} | {END: math.log((ends + SMOOTHING) / total)})


def _scored(words: DataFrame, lattice: Lattice) -> DataFrame:
    """(hash, count, log10) of every word."""
    shared = words.sparkSession.sparkContext.broadcast(lattice)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [h for _, _, h, _ in batch_words(batch.column("word"))]
            scores = shared.value.log_probabilities(batch.column("word").to_pylist()) / math.log(10)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes).view(np.int64) if hashes else [], pa.int64()),
                                              batch.column("count"), pa.array(scores, pa.float64())], names=["hash", "count", "log10"])

    return words.mapInArrow(run, "hash long, count long, log10 double")


def score_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    Documents whose id has a CRC-32 divisible by 10 are held out; the model learns from all others.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text", F.monotonically_increasing_id().alias("row"))
    words = scratch.keep(count_words(texts), "words")
    ends = texts.where("NOT held_out").count()
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    total, kinds = tokens + ends, distinct + (ends > 0)
    lattice = learn(words, ends, vocabulary)
    lexicon = scratch.keep(_scored(words, lattice), "lexicon")

    def base(count):
        return np.log10((count + SMOOTHING) / (total + SMOOTHING * (kinds + 1)))

    top = lexicon.where(F.col("count") * FREQUENT > total).toPandas().astype({"hash": np.int64})
    order = np.argsort(top["hash"].to_numpy().view(np.uint64))
    shared = spark.sparkContext.broadcast((top["hash"].to_numpy().view(np.uint64)[order], base(top["count"].to_numpy(np.float64)[order]), top["log10"].to_numpy()[order]))
    end_base, end_score = float(base(ends)), lattice.scores[END] / math.log(10)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bases, scores = shared.value
        for batch in batches:
            ids = np.array(batch.column("row").to_pylist(), np.int64)
            for first, last, hashes, bounds in batch_words(batch.column("text")):
                n, row = last - first, np.repeat(np.arange(last - first), np.diff(bounds))
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                rare, at = ~hit, at[hit]
                sums = [np.bincount(row[hit], weights=w, minlength=n) for w in (bases[at], scores[at], np.ones(len(at)))]
                size, left = np.diff(bounds), int(rare.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((ids[first:last], ids[first:last][row[rare]]))),
                     pa.array(np.concatenate((np.zeros(n, np.int64), hashes[rare].view(np.int64))), mask=np.arange(n + left) < n),
                     pa.array(np.concatenate((size + 1, np.zeros(left, np.int64)))),
                     pa.array(np.concatenate((sums[2].astype(np.int64) + (ends > 0), np.zeros(left, np.int64)))),
                     pa.array(np.concatenate((sums[0] + end_base, np.zeros(left)))), pa.array(np.concatenate((sums[1] + end_score, np.zeros(left))))],
                    names=["row", "hash", "n_tokens", "n_known", "base_score", "score"])

    parts = scratch.keep(texts.select("row", "text").mapInArrow(
        run, "row long, hash long, n_tokens long, n_known long, base_score double, score double"), "token_scores")
    share = F.log10((F.col("count") + SMOOTHING) / (total + SMOOTHING * (kinds + 1)))
    rare = (parts.where("hash IS NOT NULL").select("row", "hash").join(lexicon, "hash")
            .select("row", F.lit(0).cast("long").alias("n_tokens"), (F.col("count") > 0).cast("long").alias("n_known"), share.alias("base_score"), F.col("log10").alias("score")))
    sums = parts.where("hash IS NULL").drop("hash").unionByName(rare).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    return scratch.finish(texts.select("row", "doc_id", "held_out").join(sums, "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"), "text_scores")
