"""Columns that an operator carries along without using them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_apart(rows: DataFrame, used: Collection[str]) -> tuple[DataFrame, list[Column]]:
    """The rows with every column outside ``used`` under a neutral name, and the columns that give all names back.

    So a column of the input can't clash with one that the operator adds for itself.
    """
    names = {c: c if c in used else f"own_{k}" for k, c in enumerate(rows.columns)}
    return (rows.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]),
            [F.col(name).alias(c) for c, name in names.items()])
