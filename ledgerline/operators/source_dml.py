"""Source-table DML as DataFrame operations: inserts with defaults, keyed updates, identities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_sorted


def insert_with_defaults(target: DataFrame, rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Append ``rows`` to ``target``; columns ``rows`` omits take their default, else NULL.

    A column that ``rows`` supplies keeps its value even when it is NULL; only
    omitted columns are defaulted.
    """
    cols = []
    for field in target.schema:
        if field.name in rows.columns:
            value = F.col(field.name)
        elif field.name in defaults:
            value = defaults[field.name]
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return target.unionByName(rows.select(*cols))


def update_where(target: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``condition`` holds; other rows and columns stay."""
    hit = F.coalesce(condition, F.lit(False))
    return target.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def assign_identity(rows: DataFrame, after: int, order: Sequence[str], id_col: str) -> DataFrame:
    """Number ``rows`` ``after + 1, after + 2, ...`` in ``order``, after a range sort over all tasks."""
    return number_sorted(rows, order, id_col, start=after + 1)
