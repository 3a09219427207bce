"""Reports over a star model: dimension filters reach the facts through surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from ledgerline.operators.skew import lookup_join, semi_join


@dataclass(frozen=True)
class Dimension:
    """Dimension rows, unique by surrogate ``key``, the filter on them (if any) and the columns to take from them."""

    rows: DataFrame
    key: str
    where: Column | None = None
    take: Sequence[str] = ()


def star_rows(fact: DataFrame, *dimensions: Dimension) -> DataFrame:
    """The facts that every filter lets through, with the columns taken from each dimension.

    A filter acts on dimension rows; a fact counts only when its surrogate key
    belongs to a row that passes. A dimension without a filter restricts
    nothing, not even facts that have no row in it. Filtered dimensions come first
    and are reduced to key and taken columns, so they thin out the facts before
    anything else is looked up.
    """
    for d in sorted(dimensions, key=lambda d: d.where is None):
        if d.where is not None and not d.take:
            fact = semi_join(fact, d.rows.where(d.where), d.key)
        elif d.where is not None:
            fact = lookup_join(fact.where(fact[d.key].isNotNull()), d.rows.where(d.where).select(d.key, *d.take), d.key, "inner")
        elif d.take:
            fact = lookup_join(fact, d.rows.select(d.key, *d.take), d.key)
    return fact
