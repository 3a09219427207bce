"""Corpus operators on small built rows, against plain Python versions. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat, exact_dedup, lattice_lm, mixing, near_dedup, packing, pages, privacy, quality, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string"


def _text(rng, n):
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = [(i, _text(rng, rng.choice([1, 3, 4, 60, 200])), rng.choice(["a", "b", None])) for i in range(40)]
    for i in range(40, 70):  # near and exact copies
        words = out[i % 10 + 3][1].split(" ")
        if i % 3:
            words[rng.randrange(len(words))] = "changed"
        out.append((i, "  ".join(words) if i % 2 else " ".join(words), "b"))
    return [*out, (70, None, "a"), (71, "", "a"), (72, " \n", None), (73, "é" * 3000 + " x", "b"), (None, "no id", "b"), (0, out[0][1], "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates(docs, rows):
    found = exact_dedup.duplicate_groups(docs).collect()
    groups = {}
    for doc_id, text, _ in rows:
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
        groups.setdefault(digest, []).append(doc_id)
    assert len(found) == len(rows)
    for r in found:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == min((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in found) == len(groups) == exact_dedup.drop_duplicates(docs).count()


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingles(text):
        w = WORD.findall((text or "").lower())
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets, group = [shingles(t) for _, t, _ in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    expected = Counter((rows[i][0], len(sets[i]), min((rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None), default=None))
                       for i in range(len(rows)))
    found = near_dedup.near_duplicate_groups(docs, 4, 85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def test_mix_reaches_targets(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 3 = 1 THEN 'b' END AS source", "id % 50 AS _size")
    out = mixing.systematic_copies(docs).groupBy("source").agg(
        F.sum(F.col("_size") * F.col("_copies")).alias("taken"), F.first("_target").alias("target"), F.max("_copies").alias("most")).collect()
    assert len(out) == 3 and all(abs(r.taken - r.target) <= 0.02 * r.target and r.most <= 2 for r in out)


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    for rule in ("norm", "dot"):
        sequence, offset = packing.best_fit(lengths, packing.Capacities(100, 4, 10000, rule=rule))
        for k in range(sequence.max() + 1):
            own = np.flatnonzero(sequence == k)
            own = own[np.argsort(offset[own])]
            assert lengths[own].sum() <= 100 and len(own) <= 4
            assert (offset[own] == np.cumsum(lengths[own]) - lengths[own]).all()


def test_quality_counts():
    import pyarrow as pa

    text = "a b c a b c\nsame line\nsame line\n\n# é"
    found = quality.measure(pa.array([text, None, ""]), None)
    assert [int(found[k][0]) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [12, 24, 1, 1, 6]
    assert found["base_failed"].all() and not found["kept"].any()


def test_chat_reads_back(spark):
    said = "<|end|> <\\|start|> \\ <|next|>"
    rows = [(1, 1, "assistant", said), (1, 0, "user", "q"), (1, 2, "assistant", None), (2, None, None, "x")]
    out = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in out.select("conv_id", chat.read_back(F.col("formatted")).alias("turns")).collect()}
    assert turns == {1: [("user", "q"), ("assistant", said), ("assistant", "")], 2: [("", "x")]}


def test_page_text():
    page = ('<body><nav>menu</nav><div class="post-7"><header>h</header><h1>T &amp; x</h1><p>One <b>two</b><p>a<br>b'
            '<div class="comments"><p>me</p></div><form>f</form></div><footer>z</footer>')
    assert pages.main_text(page, None) == "T & x\nOne two\na b"
    assert pages.main_text(None, None) == ""


def test_marked_wrappers_and_headings_stay():
    article = '<article><h2 id="related-work">Related work</h2><p>Long text <span class="share">tweet</span></p></article>'
    rest = '<div class="comments"><p>a comment that is longer than the article itself</p></div><div class="sidebar"><p>side</p></div>'
    assert pages.main_text(f'<body><div class="site no-sidebar">{article}{rest}</div>', "") == "Related work\nLong text"
    assert pages.main_text('<body><div class="no-sidebar"><p>Long text</p><div class="ad">buy</div></div>', "") == "Long text"


def test_the_whole_article_is_taken():
    inner = f'<h1>Title</h1><p>intro</p><div class="entry-content"><p>{"long text " * 20}</p></div>'
    for tag in ("article", "main"):
        assert pages.main_text(f"<body><{tag}>{inner}</{tag}><p>other</p>", None) == "Title\nintro\n" + ("long text " * 20).strip()


def test_revealing_terms_are_removed(spark):
    rows = [(i, f"{w} writes Zorblax at z@mail.example {w} today") for i, w in enumerate(["red", "blue", "green", "pink"])]
    rows += [(10 + i, f"others writes at today {i}") for i in range(60)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("size(spans) > 0")
    texts = [r[0] for r in found.select(privacy.sanitise(F.col("text"), F.col("spans"))).collect()]
    assert len(texts) == 4 and all("Zorblax" not in t and "[email]" in t and "writes" in t for t in texts)


def test_a_single_document_reveals(spark):
    # Names and addresses are made up for the test.
    rows = [(0, "Zorblax writes today. " + "others write at length " * 20 + "to zorblax.quim@mail.example or +1 (017) 555-0100")]
    rows += [(i, f"others writes write today at length to {i}") for i in range(1, 60)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("size(spans) > 0").collect()
    assert [[(s.kind, s.value) for s in r.spans] for r in found] == [
        [("removed", "Zorblax"), ("email", "zorblax.quim@mail.example"), ("phone", "+1 (017) 555-0100")]]


def test_counts_equal_the_tokenizer():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as format_

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = format_.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        if piece.score < token_counts.LEAST_SCORE:
            piece.type = format_.ModelProto.SentencePiece.UNUSED
    tokenizer, counter = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString()), token_counts.piece_counter(path)
    for text in ("", " ", "the cat  sat", "é\n梦x 12,5 ☃☃", "a" * 50):
        assert counter.count(text) == len(tokenizer.encode(text))


def test_lattice_sums_all_segmentations():
    lattice = lattice_lm.Lattice({"▁": np.log(.1), "▁a": np.log(.2), "a": np.log(.3), "b": np.log(.1), "ab": np.log(.2)})
    expected = [.1 * .3 * .1 + .1 * .2 + .2 * .1, .1, .1 * .3 + .2]
    assert np.allclose(np.exp(lattice.log_probabilities(["ab", "", "a"])), expected)
    clear = lattice_lm.Lattice({"▁": np.log(.1), "▁a": np.log(.4), "a": np.log(.1), "b": np.log(.2), "ab": np.log(.1)})
    assert clear.count_pieces(["ab", "a"], np.array([3, 1])) == {"▁a": 4, "b": 3}


def test_lattice_spells_unknown_characters_in_bytes():
    lattice = lattice_lm.Lattice({"▁": np.log(.5)} | dict.fromkeys(lattice_lm.BYTES.values(), np.log(.1)))
    assert np.allclose(np.exp(lattice.log_probabilities(["é"])), .5 * .1 ** 2)
    assert lattice.count_pieces(["éé"], np.array([2])) == {"▁": 2, "<0xC3>": 4, "<0xA9>": 4}


def test_token_ids_equal_the_tokenizer_on_whole_texts():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from ledgerline.llm.tokens import WordEncoder, tokenizer_path

    rng = random.Random(4)
    parts = ["a", "B", "'s", "'", "’", "é", "́", "≠", "1", "23", "!", "??", " ", "\n", "\x01", "\xa0", "İ", "梦", "LL", "'ll", "Σ",
             "<|startoftext|>", "<|STARTOFTEXT|>", "hello", "Hello,"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)] + [None, "", "long, Text " * 60000]
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), WordEncoder(path)
    for a in range(0, len(texts), 300):
        lot = texts[a:a + 300]
        for text, ids in zip(lot, encoder.encode(pa.array(lot))):
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_deep_nesting_takes_little_memory():
    import tracemalloc

    tracemalloc.start()
    page = "<div class='a'>x" * 30000 + "<div class='comments'>" * 30000 + "y"
    assert pages.main_text(page, None) == "\n".join("x" * 30000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
