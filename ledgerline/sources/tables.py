"""Declared-schema scans of the warehouse's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema.

    Filters and projections applied afterwards are pushed into the Parquet
    scan by Catalyst, so callers never need to prune columns by hand.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))
