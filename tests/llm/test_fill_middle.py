"""Texts rearranged for filling in the middle, against plain slicing. All texts are made up for the test."""

import hashlib
import random
import re

from ledgerline.llm import fill_middle


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, text, text
    form = "spm" if h[3] % 100 < 50 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), out, text


def test_texts_are_rearranged_and_restored(spark):
    rng = random.Random(2)
    docs = [(i, "".join(rng.choices(["line", "é梦\n", "\n", "<", ">", "<P", "S>", "x y\r\n"], k=rng.randrange(12)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "\n"), (203, "a<S>b\n"), (204, "long line ü\n" * 100000), (204, "one"), (204, "one")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    out = fill_middle.restore_texts(fill_middle.fill_in_middle(frame)).collect()
    assert sorted(map(tuple, out), key=str) == sorted((_expected(*d) for d in docs), key=str)
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(frame.limit(0)).collect() == []


def test_a_share_stays_plain_and_odd_rows_pass(spark):
    docs = spark.createDataFrame([(None, "a\nb", "x"), (1, "a\nb", "y")], "doc_id long, text string, form string")
    assert [r.form for r in fill_middle.fill_in_middle(docs, fill_middle.Plan(percent=0)).collect()] == ["plain"] * 2
    assert {r.restored for r in fill_middle.restore_texts(fill_middle.fill_in_middle(docs)).collect()} == {"a\nb"}


def test_blocks_change_places_whatever_their_size():
    for a, b in ((0, 5), (3, 0), (1, 1), (fill_middle.STEP * 3 + 7, 11), (2, fill_middle.STEP * 2)):
        one, two = bytes(i % 251 for i in range(a)), bytes(i % 241 for i in range(b))
        buffer = bytearray(b"[" + one + two + b"]")
        fill_middle.exchange(buffer, 1, 1 + a, 1 + a + b)
        assert buffer == b"[" + two + one + b"]"
