"""Exact duplicates: one document stays of each group with equal text.

Texts are equal when they are identical after every run of white space became
one space; a null text counts as empty. The row with the smallest id stays.

A few texts can be copied so often that the task given their digest would hold
most of the table. A frequent-items sketch (the Misra-Gries family: every
digest above a share of the rows is certain to be in it) finds such digests;
their exact winners and counts, a table of at most ``MAX_FREQUENT`` rows, are
broadcast and settle all copies where they lie. Only the other digests, none of
them frequent, are shuffled. Everything runs as built-in Spark expressions.

Odd input: a null id counts as larger than any other; rows that repeat both id
and text keep one of them; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.store import materialize

#: Digests the sketch may report, and counters it holds to find them.
MAX_FREQUENT = 1000
SKETCH_COUNTERS = 16384
#: A digest on more than one in so many rows is frequent.
FREQUENT_ONE_IN = 2000


def normalised(text: Column) -> Column:
    """The text with every run of white space turned into one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _frequent_winners(keyed: DataFrame) -> DataFrame:
    """Exact winner and group size of each frequent digest: (_digest, _winner, _size).

    ``keyed`` has ``_digest`` and the sortable ``_rank`` that decides who stays.
    """
    found = keyed.agg(F.count("*").alias("n"), F.expr(
        f"approx_top_k(_digest, {MAX_FREQUENT}, {SKETCH_COUNTERS})").alias("top"))
    digests = (found.select("n", F.explode("top").alias("t"))
               .where(F.col("t.count") * FREQUENT_ONE_IN > F.col("n")).select(F.col("t.item").alias("_digest")))
    return (keyed.join(F.broadcast(digests), "_digest", "left_semi")
            .groupBy("_digest").agg(F.min("_rank").alias("_winner"), F.count("*").alias("_size")))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the text's SHA-256.

    The digests are written once, so the text itself is read a single time and never shuffled.
    """
    rows = materialize(docs.select(
        "doc_id", F.sha2(normalised(F.col("text")), 256).alias("_digest"),
        F.monotonically_increasing_id().alias("_row")), "digests")
    keyed = rows.withColumn("_rank", F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", "_row"))
    split = keyed.join(F.broadcast(_frequent_winners(keyed)), "_digest", "left")
    group = Window.partitionBy("_digest")
    rare = (split.where("_size IS NULL").withColumn("_winner", F.min("_rank").over(group))
            .withColumn("_size", F.count("*").over(group)))
    return split.where("_size IS NOT NULL").unionByName(rare).select(
        "doc_id", F.col("_winner.doc_id").alias("keep_id"), F.col("_size").alias("group_size"),
        (F.col("_winner._row") == F.col("_row")).alias("kept"), F.col("_digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Copies of frequent texts are removed on the map side; what is left of each group meets in one task.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")
    keyed = docs.select(row, F.sha2(normalised(F.col("text")), 256).alias("_digest"),
                        F.struct(F.col("doc_id").isNull().alias("absent"), F.col("doc_id")).alias("_rank"))
    winners = F.broadcast(_frequent_winners(keyed.select("_digest", "_rank")))
    left = keyed.join(winners, "_digest", "left").where("_winner IS NULL OR _rank = _winner")
    order = Window.partitionBy("_digest").orderBy("_rank")
    return left.withColumn("_place", F.row_number().over(order)).where("_place = 1").select("_doc.*")
