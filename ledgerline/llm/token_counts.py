"""Token counts of whole texts under a unigram vocabulary, without producing the tokens.

A unigram tokenizer picks the segmentation with the highest sum of piece scores.
An Aho-Corasick automaton over the vocabulary lists every piece that ends at a
position; dynamic programming carries the best score up to each position and
the number of pieces that reach it. Ties go to the piece that starts first, a
character without a piece costs ``UNKNOWN_PENALTY`` less than the worst piece
and counts one token for each of its bytes, as in SentencePiece.

No piece reaches across the start of a space, so a text is counted stretch by
stretch, and each worker remembers the stretches it has met. Scores are summed
per stretch in double precision; a tokenizer that sums them over a whole long
text in single precision may break near-ties differently.

Odd input: a null or empty text has no tokens; a null id is reported as null;
rows that repeat are counted each; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
MAX_REMEMBERED = 500_000
#: Scores below this are placeholders for pieces that are not meant to be chosen by score.
LEAST_SCORE = -1e8

_STRETCH = re.compile(" *[^ ]+| +")


class PieceCounter:
    """Counts the pieces of the best segmentation. ``pieces`` maps each piece to its score."""

    def __init__(self, pieces: dict[str, float], fixed: frozenset[str] = frozenset()):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        normal = [score for piece, score in pieces.items() if piece not in fixed]
        best, self.unknown = max(normal), min(normal) - UNKNOWN_PENALTY
        for piece, score in pieces.items():  # pieces fixed by the vocabulary's author always win
            self.automaton.add_word(piece, (len(piece), len(piece.encode()) * best - 0.1 if piece in fixed else score))
        self.automaton.make_automaton()
        self.remembered: dict[str, int] = {}

    def best(self, text: str) -> int:
        """Pieces in the best segmentation of a text whose spaces are already marked."""
        size = len(text)
        scores, counts = [0.0] * (size + 1), [0] * (size + 1)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, piece in self.automaton.iter(text):
            ending[last + 1].append(piece)
        for end in range(1, size + 1):
            top, count, single = None, 0, False
            for length, score in sorted(ending[end], reverse=True) if len(ending[end]) > 1 else ending[end]:
                single |= length == 1
                total = scores[end - length] + score
                if top is None or total > top:
                    top, count = total, counts[end - length] + 1
            if not single:
                total = scores[end - 1] + self.unknown
                if top is None or total > top:
                    top, count = total, counts[end - 1] + len(text[end - 1].encode())
            scores[end], counts[end] = top, count
        return counts[size]

    def count(self, text: str) -> int:
        """Tokens of a whole text; a space is assumed before it."""
        total = 0
        for stretch in _STRETCH.findall(" " + text) if text else ():
            found = self.remembered.get(stretch)
            if found is None:
                if len(self.remembered) >= MAX_REMEMBERED:
                    self.remembered.clear()
                found = self.remembered[stretch] = self.best(stretch.replace(" ", SPACE))
            total += found
        return total


def read_vocabulary(path: str) -> tuple[dict[str, float], frozenset[str]]:
    """Pieces with their scores, and those that are fixed, from a SentencePiece model file."""
    from sentencepiece import sentencepiece_model_pb2 as format_

    model = format_.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = format_.ModelProto.SentencePiece
    used = [p for p in model.pieces if p.type == kinds.USER_DEFINED or p.type == kinds.NORMAL and p.score > LEAST_SCORE]
    return {p.piece: p.score for p in used}, frozenset(p.piece for p in used if p.type == kinds.USER_DEFINED)


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    """The worker's counter for a vocabulary file."""
    return PieceCounter(*read_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and n_tokens of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")
