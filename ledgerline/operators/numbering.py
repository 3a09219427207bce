"""Gapless row numbers without a window over all rows.

Rows are first laid out in partitions and written, so that their places are
fixed. A small table of how many rows each partition holds then tells where
each partition's numbers start.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.skew import broadcast_if_small
from ledgerline.sources.store import materialize

#: ``monotonically_increasing_id`` holds the partition above this many bits and the row's place in it below.
PLACE_BITS = 33


def number_held(rows: DataFrame, name: str, within: str | None = None, start: int = 0) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... in the order in which the partitions hold the rows.

    With ``within``, every value of that column (NULL is one) is numbered by
    itself; each partition must hold the rows of one value next to each other.
    """
    held = materialize(rows.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", PLACE_BITS).alias("_part")
    counts = [F.count("*").alias("_rows"), F.min("_at").alias("_first")]
    if within is None:
        # One row for each partition.
        runs = held.groupBy(part).agg(*counts).orderBy("_part").collect()
        before = accumulate((r["_rows"] for r in runs), initial=start)
        shifts = rows.sparkSession.createDataFrame(
            [(r["_part"], n - r["_first"]) for r, n in zip(runs, before)], "_p long, _shift long")
        same = F.col("_part") == F.col("_p")
    else:
        earlier = Window.partitionBy("_group").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
        shifts = held.groupBy(F.col(within).alias("_group"), part.alias("_p")).agg(*counts).select(
            "_group", "_p", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + start).alias("_shift"))
        same = (F.col("_part") == F.col("_p")) & F.col(within).eqNullSafe(F.col("_group"))
    return (held.select("*", part).join(broadcast_if_small(shifts), same)
            .select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(name)))


def number_sorted(rows: DataFrame, order: Sequence[str | Column], name: str, start: int = 0) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... in ``order``; rows that tie are numbered in any order."""
    return number_held(rows.repartitionByRange(*order).sortWithinPartitions(*order), name, start=start)
