"""Partitioned reads of a query result from a relational source over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_source_scan(spark: SparkSession, url: str, query: str, *, partition_column: str | None = None,
                     lower_bound: int | None = None, upper_bound: int | None = None,
                     num_partitions: int = 1, properties: dict | None = None,
                     fetch_size: int = 10_000) -> DataFrame:
    """Read ``query`` from the source as a DataFrame.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries running in parallel; filters applied
    afterwards on plain columns are pushed to the source.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) AS src").option("fetchsize", fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()
