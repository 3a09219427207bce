"""Erasing customers that were deleted at the source from every stored layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import cdc, scd2
from ledgerline.operators.erasure import erase
from ledgerline.plans import warehouse as W
from ledgerline.session import new_run_folder
from ledgerline.sources.keyed import KeyedTable
from ledgerline.sources.tables import read_table

PERSONAL = ("full_name", "email", "phone", "address")


def customer_layers(spark: SparkSession, data_dir: str, root: str) -> dict[str, KeyedTable]:
    """Store bronze, curated, staging, snapshot and dimension of the customers under ``root``."""
    key, attrs = schemas.CUSTOMER_KEY, schemas.CUSTOMER_ATTRS
    tables = {name: KeyedTable(spark, f"{root}/{name}", key, spread=() if name in ("snapshot", "dimension") else ("_file", "_row"))
              for name in ("bronze", "curated", "staging", "snapshot", "dimension")}

    def store(name: str, rows: DataFrame) -> DataFrame:
        return tables[name].advance(rows, lambda old, new: new, "build", 1)

    bronze = store("bronze", read_table(spark, data_dir, "bronze_customers"))
    store("staging", store("curated", W.curated(bronze, key)))
    store("dimension", scd2.dimension(store("snapshot", scd2.history_from_feed(bronze, key, attrs)), key, attrs))
    return tables


def erase_customers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The customer dimension after the personal data of deleted customers was erased from all stored layers."""
    tables = customer_layers(spark, data_dir, root or new_run_folder(spark, "erasure"))
    last = cdc.last_change(read_table(spark, data_dir, "customer_log"), schemas.CUSTOMER_KEY, [])
    erase(list(tables.values()), last.where(F.col("operation") == cdc.OP_DELETE), PERSONAL)
    return tables["dimension"].latest()
