"""Reduce a landed feed to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str],
                   keep_null_keys: bool = True) -> DataFrame:
    """Keep, per non-NULL key, the row that is greatest by ``order``.

    The winner is chosen with ``max`` over a struct led by the ordering
    columns: an aggregate with map-side partial combining, so a key that holds
    a large share of the rows is reduced on every mapper before the shuffle
    (a ranking window would pull the whole group into one task). The winner is
    taken whole, NULL columns included. Rows with a NULL key never match each
    other; they are all kept, exact copies counting once.
    """
    columns = df.columns
    rest = [c for c in columns if c != key and c not in order]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    winners = (df.where(F.col(key).isNotNull())
               .groupBy(key).agg(F.max(ranked).alias("_w"))
               .select(key, *[F.col(f"_w.{c}").alias(c) for c in list(order) + rest]))
    if keep_null_keys:
        winners = winners.unionByName(df.where(F.col(key).isNull()).dropDuplicates())
    return winners.select(*columns)
