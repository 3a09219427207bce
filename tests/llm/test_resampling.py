"""Importance resampling against a plain Python version. All texts are made up for the test."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from ledgerline.llm import resampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string"


def _features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = WORD.findall(lower)
    return len(w), [crc32(" ".join(w[i:i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(w) - k + 1)]


def _expected(docs, target, percent, min_words):
    s, t = (Counter(f for text in texts for f in _features(text)[1]) for texts in ([d[1] for d in docs], target))
    total_s, total_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    rows = []
    for doc_id, text, _ in docs:
        n, found = _features(text)
        weight = sum(math.floor(1000 * math.log((t[f] + 1) * total_s / ((s[f] + 1) * total_t))) for f in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296))), n])
    fit = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(fit[:len(fit) * percent // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_draw_equals_a_plain_version(spark):
    rng = random.Random(3)
    words = [f"W{i}" for i in range(50)] + ["Größe", "梦", "x-y", "ÀB"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([2, 19, 20, 40]))), "clash") for i in range(300)]
    docs += [(300, None, None), (301, "", None), (302, "\t \n", None), (303, "Long word " * 20000, None)]
    target = [" ".join(rng.choices(words[:10], k=30)) for _ in range(5)] + [None]
    out = resampling.resample(spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), 10)
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == _expected(docs, target, 10, 20)


def test_last_winner_among_ties(spark):
    rows = [(s, i) for s in (5, 5, 7, 1) for i in (None, *range(40))] + [(5, 3)] * 30
    ranked = sorted(rows, key=lambda r: (-r[0], r[1] is not None, r[1] or 0))
    table = spark.createDataFrame(rows, "score long, doc_id long")
    for k in (1, 41, 60, 100, len(rows)):
        assert resampling.last_winner(table, k, pivots=3) == ranked[k - 1]
    assert resampling.last_winner(table, len(rows) + 1) is None


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same words here", None)] * 10, SCHEMA)
    none = docs.limit(0)
    out = resampling.resample(docs, none, percent=50, min_words=1).collect()
    assert sorted(r["rank"] for r in out if r["rank"]) == [1, 2, 3, 4, 5] and len(out) == 10
    assert resampling.resample(none, docs).collect() == []
