"""Scores by rank among all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_sorted


def rank_score(rows: DataFrame, value: str, key: str, parts: int = 5) -> Column:
    """1 to ``parts``: 1 plus the whole part of ``parts`` times the share of rows with a smaller value.

    A row reaches a score exactly if the value at that score's place in sorted order is
    smaller than its own. So only ``parts - 1`` values are needed, and equal values score alike.
    ``key`` tells equal values apart, which spreads a common one over partitions.
    """
    placed = number_sorted(rows.select(value, key), [value, key], "_at")
    count = placed.count()
    places = [-(-k * count // parts) - 1 for k in range(1, parts)] if count else []
    edges = {r["_at"]: r["edge"] for r in placed.where(F.col("_at").isin(places)).select("_at", F.col(value).cast("string").alias("edge")).collect()}
    kind = rows.schema[value].dataType
    return sum(((F.col(value) > F.lit(edges[p]).cast(kind)).cast("int") for p in places), F.lit(1))
