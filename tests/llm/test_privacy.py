"""Direct identifiers against plain patterns, on made-up fragments; long lists of numbers and addresses."""

import random
import re

from pyspark.sql import functions as F

from ledgerline.llm import privacy

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _fits(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _expected(text):
    return sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PLAIN.items())
                  for m in re.finditer(pattern, text or "") if _fits(kind, m.group()))


def test_identifiers_equal_plain_patterns(spark):
    rng = random.Random(9)
    parts = ["4111 1111 1111 1111", "4111111111111111", "1", "22", " ", "-", "  ", ".", "+", "(0)", "a@b.cd", "@", "é", "梦", "10.0.0.255", "256.1.1.1", "x.y", "0000", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(1500)] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.select("doc_id", privacy.personal_data(F.coalesce("text", F.lit(""))).alias("spans")).collect()
    for r in found:
        assert [(s.start, s["rank"], s.end, s.kind) for s in r.spans] == _expected(texts[r.doc_id]), texts[r.doc_id]


def test_long_lists_keep_their_places(spark):
    text = "12 " * 50000 + ", ".join(f"é{k} a{k}@mail.example" for k in range(5000))
    spans = spark.createDataFrame([(text,)], "text string").select(privacy.personal_data(F.col("text")).alias("s")).first().s
    assert [(s.start, s["rank"], s.end, s.kind) for s in spans] == _expected(text) and len(spans) == 5000
