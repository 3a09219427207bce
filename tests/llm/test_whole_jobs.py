"""Whole corpus operators and every pipeline stage on built rows, odd ones included. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import chat, lattice_lm, packing, quality
from ledgerline.llm.tokens import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOOD, BAD = "river valley castle garden letter winter".split(), "click cheap casino winner bonus offer".split()
CLASHING = ["_size", "_copies", "_part", "row_key", "_row_key", "_row", "_group", "sequence_id", "offset", "length", "own_1", "_doc", "_digest", "kept"]


def _text(rng, words, n):
    return " ".join(rng.choice(words) + str(rng.randrange(300)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with clashing column names, copies, near copies, odd texts and labels."""
    rng = random.Random(2)
    rows = [(i, _text(rng, GOOD if i % 2 else BAD, 120), rng.choice(["a", "b", None])) for i in range(160)]
    rows += [(200 + k, rows[2 * k + 1][1], "b") for k in range(10)]
    rows += [(300 + k, rows[2 * k + 1][1] + " end", "b") for k in range(10)]
    rows += [(400, None, "a"), (401, "", None), (402, " \n", "a"), (403, "x" * 50_000, "b"), (404, _text(rng, GOOD, 9000), "a")]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING]).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path, rows


def test_every_stage_keeps_the_columns_and_does_its_part(spark, folder):
    path, rows = folder
    docs = source = spark.read.parquet(f"{path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == source.columns
        docs = spark.createDataFrame(docs.collect(), source.schema)
        assert docs.where(" OR ".join(f"`{c}` <> 'own {c}'" for c in CLASHING)).count() == 0
        kept[name] = Counter(r.doc_id for r in docs.collect())
    good = {r[0] for r in rows if r[1] and "castle" in r[1]}
    assert len(good - set(kept["quality rules"])) <= 2 and len(set(kept["quality rules"]) - good) <= 2
    assert not any(200 <= i < 300 for i in kept["exact dedup"]) and sum(300 <= i < 400 for i in kept["exact dedup"]) >= 9
    assert not any(300 <= i < 400 for i in kept["near duplicates"])
    assert kept["near duplicates"].keys() >= kept["source mix"].keys()
    pieces = corpus_pipeline.pack_sequences(spark, docs, path).groupBy("doc_id").agg(F.sum((F.col("start") == 0).cast("int")).alias("n")).collect()
    assert {r.doc_id: r.n for r in pieces} == kept["source mix"]


def test_pipeline_over_empty_tables(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder[0]}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_quality_verdicts_hold_on_unseen_documents(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    found = quality.judge(docs, quality.train(docs, spark.read.parquet(f"{folder[0]}/labels.parquet"))).collect()
    unseen = [r for r in found if 120 <= r.doc_id < 160]
    assert sum(r.kept == (r.doc_id % 2 == 1) for r in unseen) >= 38
    assert all(r.base_failed and not r.kept for r in found if 400 <= r.doc_id < 404)


def test_pieces_hold_the_tokenizer_s_ids_and_fill_sequences_without_gaps(spark, folder):
    path, rows = folder
    name = tokenizer_path("word_bpe_49k.json")
    pieces = packing.token_pieces(spark.read.parquet(f"{path}/documents.parquet"), name)
    tokenizer, found = Tokenizer.from_file(name), {}
    packed = packing.pack(pieces).collect()
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text, _ in rows}
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096 and len(ends) <= math.ceil(sum(ends.values()) / 4096) + 1


def test_word_model_and_lattice_scores(spark, folder):
    path, rows = folder
    found = {r.doc_id: r for r in lattice_lm.score_texts(spark.read.parquet(f"{path}/documents.parquet"), tokenizer_path("piece_bpe_32k.model")).collect()}
    tokens = {i: [*WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)})), None] for i, text, _ in rows}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(t for i, own in tokens.items() if i not in held for t in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + .1) / (total + .1 * (distinct + 1))) for t in own))
        assert math.isfinite(r.score) and r.score < 0


def test_chat_digests_match_the_turns(spark):
    rng, turns = random.Random(4), []
    for conv in range(30):
        for k in range(rng.randrange(1, 7)):
            turns.append((conv, k, rng.choice(["user", "assistant", "system"]),
                          rng.choice([None, "", "hi\n", "<|end|>", "<|start|>user\n", "<|next|>", "\\<|", "&lt;", "é 😀"])))
    shuffled = rng.sample(turns, len(turns))
    found = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string"))).collect()}
    for conv in range(30):
        own = [(role, text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(own), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
