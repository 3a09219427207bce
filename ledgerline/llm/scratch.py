"""Intermediate tables of one operator run, removed once its result no longer needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import new_run_folder
from ledgerline.sources.store import write_parquet


class Scratch:
    """Writes tables to fresh folders in the shared state folder and removes those it wrote itself."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.tables: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write ``df`` and read it back: a lost executor costs a read, not the whole plan again."""
        path = new_run_folder(self.spark, purpose)
        write_parquet(df, path)
        self.tables.append((self.spark.read.parquet(path), path))
        return self.tables[-1][0]

    def release(self, *tables: DataFrame) -> None:
        """Remove tables of this run that no later step reads."""
        for path in [path for table, path in self.tables if any(table is t for t in tables)]:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.tables = [(table, path) for table, path in self.tables if not any(table is t for t in tables)]

    def finish(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write the result, then remove every other table of this run."""
        result = self.keep(df, purpose)
        self.release(*[table for table, _ in self.tables if table is not result])
        return result
