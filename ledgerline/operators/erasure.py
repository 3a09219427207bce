"""Erasing personal values from tables kept in buckets by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.skew import lookup_join
from ledgerline.sources.keyed import KeyedTable


def blank(rows: DataFrame, keys: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``columns`` set to NULL wherever ``key`` is among ``keys``."""
    marked = lookup_join(rows, keys.select(key, F.lit(True).alias("_erase")), key)
    return marked.select(*[F.when(F.col("_erase").isNull(), F.col(c)).alias(c) if c in columns else c for c in rows.columns])


def erase(tables: Sequence[KeyedTable], keys: DataFrame, columns: Sequence[str]) -> Mapping[str, list[str]]:
    """Set ``columns`` to NULL for ``keys`` in every table and remove the older versions that still hold the values.

    All rows stay, so counts and history add up as before. Only buckets that hold such
    a key are rewritten, and erasing again changes nothing. Returned are, for each
    table, folders with older content that another run wrote: they are not removed
    here, and hold the values until whoever runs the storage has removed them.
    """
    left = {}
    for table in tables:
        distinct = keys.where(F.col(table.key).isNotNull()).select(table.key).distinct()
        table.advance(distinct, lambda old, new, key=table.key: blank(old, new, key, columns))
        left[table.root] = table.forget_older()
    return left
