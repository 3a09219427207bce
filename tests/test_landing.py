"""Landing net changes and loading them into bronze: the laws a loader must keep."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import cdc
from ledgerline.session import new_run_folder
from ledgerline.sources.landing import (ChangeSource, extract_land, landed_schema, last_landed_lsn,
                                        load_bronze)
from ledgerline.sources.tables import read_table

NOW = dt.datetime(2024, 7, 1)
PAYLOAD = [n for n, _ in schemas.TXN_PAYLOAD[1:]]
BRONZE_COLUMNS = [c for c in schemas.BRONZE_TXNS.fieldNames() if c not in ("landed_at", "_file", "_row")]


def test_land_then_load_keeps_rows_lineage_and_is_idempotent(spark, data_root):
    log = read_table(spark, os.path.join(data_root, "sf0.001"), "txn_log")
    root = new_run_folder(spark, "landing-test")
    sources = {"transactions": ChangeSource(log, "transaction_id", PAYLOAD)}
    manifest = extract_land(spark, sources, f"{root}/landing", NOW).collect()
    net = cdc.net_changes(log, "transaction_id", PAYLOAD)
    assert manifest[0]["rows_landed"] == net.count()
    assert last_landed_lsn(spark, f"{root}/landing", "transactions") == log.agg(F.max("start_lsn")).first()[0]

    schema = landed_schema(schemas.TXN_LOG, "transaction_id", PAYLOAD)

    def load():
        return load_bronze(spark, f"{root}/landing/transactions", schema, BRONZE_COLUMNS,
                           f"{root}/bronze", NOW)

    before = load_bronze(spark, f"{root}/nothing_landed", schema, BRONZE_COLUMNS, f"{root}/other_bronze", NOW)
    assert before.count() == 0 and before.columns == schemas.BRONZE_TXNS.fieldNames()

    bronze = load()
    assert bronze.columns == schemas.BRONZE_TXNS.fieldNames()
    assert bronze.groupBy("_file", "_row").count().where("count > 1").count() == 0
    assert bronze.where(F.col("landed_at") != F.lit(NOW)).count() == 0
    assert sorted(map(tuple, bronze.select(*BRONZE_COLUMNS).collect()), key=repr) == \
        sorted(map(tuple, net.select(*BRONZE_COLUMNS).collect()), key=repr)
    # _file and _row point back to the landed row.
    landed = spark.read.schema(schema).parquet(f"{root}/landing/transactions") \
        .select(F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.row_index").alias("_row"), "transaction_id")
    assert bronze.join(landed, ["_file", "_row", "transaction_id"], "left_anti").count() == 0

    assert load().count() == bronze.count()   # loading the same files again adds nothing

    again = extract_land(spark, sources, f"{root}/landing", NOW + dt.timedelta(days=1)).collect()
    assert again[0]["rows_landed"] == 0 and again[0]["max_lsn"] is None
    assert last_landed_lsn(spark, f"{root}/landing", "transactions") == manifest[0]["max_lsn"]


def test_retried_landing_and_later_loads_add_only_what_is_new(spark, data_root):
    log = read_table(spark, os.path.join(data_root, "sf0.001"), "txn_log")
    numbers = sorted(r.start_lsn for r in log.select("start_lsn").collect())
    early = log.where(F.col("start_lsn") <= numbers[len(numbers) // 2])
    root = new_run_folder(spark, "landing-retry")
    schema = landed_schema(schemas.TXN_LOG, "transaction_id", PAYLOAD)

    def land(source, windows=None):
        sources = {"transactions": ChangeSource(source, "transaction_id", PAYLOAD)}
        return extract_land(spark, sources, f"{root}/landing", NOW, windows).first()

    def load():
        return load_bronze(spark, f"{root}/landing/transactions", schema, BRONZE_COLUMNS, f"{root}/bronze", NOW)

    first = land(early)
    land(early, windows={"transactions": (first.min_lsn, first.max_lsn)})   # the same window again
    assert load().count() == first.rows_landed
    files = set(load().inputFiles())
    second = land(log)
    bronze = load()
    assert second.rows_landed > 0 and bronze.count() == first.rows_landed + second.rows_landed
    assert files < set(bronze.inputFiles())   # earlier parts stay as they were


def test_a_window_retried_on_another_date_lands_once(spark, data_root):
    log = read_table(spark, os.path.join(data_root, "odd"), "txn_log")
    root = new_run_folder(spark, "landing-date")
    sources = {"transactions": ChangeSource(log, "transaction_id", PAYLOAD)}
    window = {"transactions": (log.agg(F.min("start_lsn")).first()[0], None)}
    extract_land(spark, sources, root, NOW, window)
    once = spark.read.parquet(f"{root}/transactions").count()
    extract_land(spark, sources, root, NOW + dt.timedelta(days=1), window)
    assert 0 < once == spark.read.parquet(f"{root}/transactions").count()
