"""Token ids of whole texts, encoding each distinct part of a text once per worker.

The tokenizers this serves split a text at white space before anything else, so
the ids of a text are the ids of its words in order. Parts repeat a lot: a worker
hashes all parts of a batch, has the tokenizer encode only those it has not
met, and puts the ids of each text together by array lookups.

Where the tokenizer splits words further, by ``SPLIT``, parts are smaller than
words: next to each other in ASCII, letters, single digits and other signs never
share a token, so "Word," costs nothing once "word" and "," are known. Parts of one
kind are then encoded many at a time; the marks of word ends tell their ids apart.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ledgerline.llm.words import chunks, hash_words, utf8_buffers, word_spans

#: Parts whose ids a worker remembers before it starts afresh, the ids it remembers for them, and parts it encodes at once.
MAX_REMEMBERED = 1_000_000
MAX_IDS = 8_000_000
ENCODE_AT_ONCE = 4096

#: The pattern of tokenizers that split words into contractions, runs of letters, digits, and runs of other signs.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"

_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _OTHER = range(5)
_KIND = np.array([_OTHER if c > 127 else _LETTER if chr(c).isalpha() else _DIGIT if chr(c).isdigit() else
                  _APOSTROPHE if c == 39 else _SIGN for c in range(256)], np.uint8)
#: Whether a part may end before a byte of one kind (column) that follows one of another (row).
_ENDS = np.ones((5, 5), dtype=bool)
_ENDS[_OTHER, :] = _ENDS[:, _OTHER] = False
_ENDS[_LETTER, _LETTER] = _ENDS[_APOSTROPHE, _LETTER] = False
_ENDS[_SIGN:_APOSTROPHE + 1, _SIGN:_APOSTROPHE + 1] = False


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Places:
    """Numbers 64-bit hashes in the order in which they are added; whole arrays are looked up at once."""

    def __init__(self, most: int):
        self.size = 1 << (2 * most - 1).bit_length()
        self.keys, self.values = np.zeros(self.size, np.uint64), np.zeros(self.size, np.int32)
        self.used = 0

    def _at(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(self.size - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for those not added."""
        found, at, left = np.full(len(keys), -1, np.int64), self._at(keys), np.arange(len(keys))
        while len(left):
            there = self.keys[at]
            hit = there == keys[left]
            found[left[hit]] = self.values[at[hit]]
            on = ~hit & (there != 0)
            left, at = left[on], (at[on] + 1) & (self.size - 1)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that are not there yet."""
        numbers, at = np.arange(self.used, self.used + len(keys), dtype=np.int32), self._at(keys)
        self.used += len(keys)
        while len(keys):
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[free]
            placed = free & (self.keys[at] == keys)  # of those that want one place, one gets it
            self.values[at[placed]] = numbers[placed]
            keys, numbers, at = keys[~placed], numbers[~placed], (at[~placed] + 1) & (self.size - 1)


class WordEncoder:
    """Encodes Arrow columns of text with a tokenizer that never joins words across white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            written = json.load(file)
        rules = json.dumps([written.get("normalizer"), written.get("pre_tokenizer")])
        self.split = json.dumps(SPLIT) in rules and written["model"].get("end_of_word_suffix") == WORD_END
        self.lower = '"Lowercase"' in rules
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.special = [t["content"].encode() for t in written.get("added_tokens") or []]
        self._forget()

    def _forget(self, at_least: int = 0) -> None:
        self.places = Places(max(MAX_REMEMBERED, at_least))
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0
        self.starts, self.lengths = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def _parts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray):
        """Cut words into parts that are encoded by themselves."""
        if not len(starts):
            return starts, ends, bounds
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        kind = _KIND[data]
        cut = _ENDS[kind[:-1], kind[1:]] & (np.cumsum(inside[:-1], dtype=np.int8)[1:] > 0)
        cut[starts[starts > 0] - 1] = False
        at = np.flatnonzero(cut) + 1
        if not len(at):
            return starts, ends, bounds
        own = np.concatenate((starts, [len(data)]))[bounds]
        starts = np.sort(np.concatenate((starts, at)))
        return starts, np.sort(np.concatenate((ends, at))), np.searchsorted(starts, own)

    def _ids(self, texts: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)]

    def _encode_new(self, data: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each part has, and the ids of all of them."""
        texts = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        plain = np.zeros(len(texts), dtype=bool)
        if self.split:
            mixed = np.concatenate(([0], np.cumsum(_KIND[data] >= _APOSTROPHE)))
            plain = (mixed[ends] == mixed[starts]) & (_KIND[data[starts]] == _KIND[data[ends - 1]])
            ids = np.array(self._ids([b" ".join(t for t, p in zip(texts, plain) if p)])[0], np.uint32)
            stops = np.flatnonzero(self.last[ids]) + 1
            if len(stops) != plain.sum():  # some part is more than one word to the tokenizer
                plain[:] = False
        rest = self._ids([t for t, p in zip(texts, plain) if not p])
        lengths = np.zeros(len(texts), np.int64)
        lengths[~plain] = [len(x) for x in rest]
        if plain.any():
            lengths[plain] = np.diff(stops, prepend=0)
        out, of_plain = np.zeros(int(lengths.sum()), np.uint32), np.repeat(plain, lengths)
        out[~of_plain] = [i for part in rest for i in part]
        if plain.any():
            out[of_plain] = ids
        return lengths, out

    def _learn(self, hashes: np.ndarray, data: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        for a in range(0, len(hashes), ENCODE_AT_ONCE):
            lengths, ids = self._encode_new(data, raw, starts[a:a + ENCODE_AT_ONCE], ends[a:a + ENCODE_AT_ONCE])
            while self.used + len(ids) > len(self.pool):
                self.pool = np.concatenate((self.pool, np.zeros_like(self.pool)))
            known = self.places.used
            while known + len(lengths) > len(self.starts):
                self.starts, self.lengths = (np.concatenate((x, np.zeros_like(x))) for x in (self.starts, self.lengths))
            self.pool[self.used:self.used + len(ids)] = ids
            self.starts[known:known + len(lengths)] = self.used + np.cumsum(lengths) - lengths
            self.lengths[known:known + len(lengths)] = lengths
            self.used += len(ids)
            self.places.add(hashes[a:a + ENCODE_AT_ONCE])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text, in order."""
        data, offsets = utf8_buffers(texts)
        for first, last in chunks(offsets):
            part = data[offsets[first]:offsets[last]]
            starts, ends, bounds = word_spans(part, offsets[first:last + 1] - offsets[first])
            raw = part.tobytes()
            ordinary = not any(token in raw for token in self.special)  # special tokens are matched letter by letter
            if ordinary and self.split:
                starts, ends, bounds = self._parts(part, starts, ends, bounds)
            hashes = hash_words(part, starts, ends, lower=self.lower and ordinary)
            distinct, where, which = np.unique(hashes, return_index=True, return_inverse=True)
            if self.places.used + len(distinct) > MAX_REMEMBERED or self.used > MAX_IDS:
                self._forget(len(distinct))
            slots = self.places.find(distinct)
            if len(new := np.flatnonzero(slots < 0)):
                known = self.places.used
                self._learn(distinct[new], part, raw, starts[where[new]], ends[where[new]])
                slots[new] = np.arange(known, known + len(new))
            slots = slots[which]
            lengths = self.lengths[slots]
            total = np.concatenate(([0], np.cumsum(lengths)))
            ids = self.pool[np.repeat(self.starts[slots] - total[:-1], lengths) + np.arange(total[-1])]
            for a, b in zip(total[bounds[:-1]], total[bounds[1:]]):
                yield ids[a:b]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; tasks that follow each other on a worker share what it remembers."""
    return WordEncoder(path)
