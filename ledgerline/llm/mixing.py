"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words: its weight's share of the mix, but
never more than ``MAX_REPEATS`` times what the source holds; what a source
cannot take is shared among the others by weight. Within a source each document
then expects target / size copies. Laid end to end, ordered by size, these
expectations cover a line that starts at a random offset, and a document is
emitted once for every whole number its stretch crosses. So a document gets the
expected number of copies rounded up or down, and since neighbours on the line
are of like size, the words taken come close to the target.

The line is laid by a range sort over all sources together, so a source holding
a third of the rows is spread over many tasks; only row counts per partition
and source are summed up to give each partition its start. Positions are fixed-point
integers, which keeps them exact however long the line is.

Odd input: a null text has size 0; a null source is a source of its own and
comes last; documents without words cost nothing and take part like others;
rows that repeat are separate documents; an empty table gives an empty result;
other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import set_apart
from ledgerline.sources.store import materialize

WEIGHTS = (5, 2, 1)
#: Words of the whole mix, as a share of all words there are.
MIX_SHARE = 1.5
MAX_REPEATS = 2
SEED = 20

_UNIT = 1 << 31


def word_count(text) -> F.Column:
    """Number of runs of characters other than white space; 0 for null."""
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return F.when(spaced == "", 0).otherwise(F.length(spaced) - F.length(F.replace(spaced, F.lit(" "))) + 1).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = MIX_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sorted by how much of its own words each unit of weight would take, the
    sources that reach their ceiling come first, so one pass of running sums
    settles all of them. The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    w = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    w = w.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w = (w.withColumn("_left", F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
         .withColumn("_level", F.col("_left") / F.sum("weight").over(onwards)))
    w = w.withColumn("_full", F.col("_level") * F.col("weight") >= F.col("cap"))
    level = F.coalesce(F.first(F.when(~F.col("_full"), F.col("_level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(0.0))
    return w.select("source", "source_size", F.when(F.col("_full"), F.col("cap")).otherwise(
        F.least(level * F.col("weight"), F.col("cap"))).alias("target"))


def systematic_copies(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with the columns _size, _source_size, _target and _copies added.

    Needs ``source``, ``doc_id`` and ``text`` or a ready ``_size``. The sorted rows are written once:
    both the counts per partition and the positions then see the same partitions.
    """
    sized = docs if "_size" in docs.columns else docs.withColumn("_size", word_count(F.col("text")))
    tie = [F.xxhash64("text")] if "text" in docs.columns else []
    order = [F.col("source").asc_nulls_last(), F.col("_size"), F.col("doc_id"), *tie]
    laid = materialize(sized.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("_place", F.monotonically_increasing_id()), "mix")
    part = F.shiftright("_place", 33)
    runs = (laid.groupBy(part.alias("_part"), "source")
            .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"), F.sum("_size").alias("size")))
    ahead = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(runs.select("source", "size"))
    starts = (runs.withColumn("_before", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)))
              .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
              .select("_part", F.col("source").alias("_s"), "_first", "_before",
                      F.col("source_size").alias("_source_size"), F.col("target").alias("_target")))
    step = F.when(F.col("_source_size") > 0, F.floor(F.col("_target") / F.col("_source_size") * _UNIT)).otherwise(0).cast("long")
    start = F.pmod(F.xxhash64(F.coalesce("_s", F.lit("")), F.lit(seed)), F.lit(_UNIT))
    place = F.col("_place") - F.col("_first") + F.col("_before")
    at = F.pmod(start + F.pmod(place, F.lit(_UNIT)) * F.pmod(step, F.lit(_UNIT)), F.lit(_UNIT))
    return (laid.withColumn("_part", part)
            .join(F.broadcast(starts), (F.col("source").eqNullSafe(F.col("_s"))) & (laid["_place"] >= F.col("_first"))
                  & (F.shiftright(laid["_place"], 33) == starts["_part"]))
            .withColumn("_copies", F.floor((at + step) / _UNIT).cast("long"))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c != "_size"], "_size", "_source_size", "_target", "_copies"))


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed documents with their own columns; a document taken twice appears twice."""
    rows, own = set_apart(docs, ("source", "doc_id", "text"))
    return systematic_copies(rows, seed).where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*own)
