"""Jobs over the text tables, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (exact_dedup, fill_middle, lattice_lm, mixing, near_dedup, packing, pages, privacy, quality,
                            resampling, sharding, token_counts)
from ledgerline.llm.tokens import tokenizer_path
from ledgerline.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, probability and verdict of every document."""
    docs = _read(spark, data_dir, "documents")
    return quality.judge(docs, quality.train(docs, _read(spark, data_dir, "labels")))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one stays of those with equal text."""
    return exact_dedup.duplicate_groups(_read(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words the weighted mix of sources takes."""
    docs = _read(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("_size"))
    return mixing.systematic_copies(sized).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document goes in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(_read(spark, data_dir, "documents"), tokenizer or tokenizer_path("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates each document belongs to: four-word shingles, 85 % similar or more."""
    return near_dedup.near_duplicate_groups(_read(spark, data_dir, "documents"), words=4, percent=85).drop("row_key")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page and its length in characters."""
    return pages.extract_main_text(_read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, and terms that give it away."""
    return privacy.span_digests(privacy.find_personal_data(_read(spark, data_dir, "documents")))


def count_document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return token_counts.count_tokens(_read(spark, data_dir, "documents"), vocabulary or tokenizer_path("piece_bpe_32k.model"))


def score_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Log probability of every document under the subword lattice and under a plain word model."""
    return lattice_lm.score_texts(_read(spark, data_dir, "documents"), vocabulary or tokenizer_path("piece_bpe_32k.model"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document out of eight, its place there, and its shard once there is a ninth."""
    shards = sharding.even_shards(8)
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    rows = sharding.assign_shards(sharding.assign_shards(rows, shards), sharding.with_new_shard(shards), shard="grown_shard")
    return sharding.number_in_shard(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    out = fill_middle.restore_texts(fill_middle.fill_in_middle(_read(spark, data_dir, "documents")))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                      F.sha2("restored", 256).alias("restored_sha256"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of the documents that is drawn for its likeness to the benchmark, by rank."""
    return resampling.resample(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
