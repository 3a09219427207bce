"""Change-data jobs over the source change logs and the curated customers feed.

Logs are addressed by inclusive LSN windows compared as text; the default
window is the whole log. States of a source table are rebuilt by replaying
its log up to an LSN.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import cdc
from ledgerline.operators.skew import broadcast_if_small
from ledgerline.operators.source_dml import assign_identity, insert_with_defaults, update_where
from ledgerline.functions.text import mask_card_number, status_is
from ledgerline.functions.timeexpr import ts_literal
from ledgerline.plans import warehouse as W
from ledgerline.session import new_run_folder
from ledgerline.sources.landing import ChangeSource, extract_land, landed_schema, load_bronze
from ledgerline.sources.tables import read_table

# (log table, key, payload columns after the key) per source table.
LOGS = {
    "transactions": ("txn_log", schemas.TXN_KEY, [n for n, _ in schemas.TXN_PAYLOAD[1:]]),
    "cards": ("card_log", schemas.CARD_KEY, [n for n, _ in schemas.CARD_PAYLOAD[1:]]),
    "customers": ("customer_log", schemas.CUSTOMER_KEY, [n for n, _ in schemas.CUSTOMER_PAYLOAD[1:]]),
}
# Change-feed read times of the curated customers table.
FEED_OLD_READ, FEED_NEW_READ = W.FIRST_STAGING_RUN, W.dt.datetime(2024, 5, 1)


def _log(spark: SparkSession, data_dir: str, table: str) -> tuple[DataFrame, str, list[str]]:
    name, key, payload = LOGS[table]
    return read_table(spark, data_dir, name), key, payload


def _net(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    log, key, payload = _log(spark, data_dir, table)
    return cdc.net_changes(log, key, payload)


def txn_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one net change per transaction over the whole log."""
    return _net(spark, data_dir, "transactions")


def card_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one net change per card over the whole log."""
    return _net(spark, data_dir, "cards")


def customer_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one net change per customer over the whole log."""
    return _net(spark, data_dir, "customers")


def customer_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers source table replayed to the log's last LSN."""
    log, key, payload = _log(spark, data_dir, "customers")
    return cdc.state_as_of(log, key, payload)


def _card_states(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, str]:
    """Card states at the median LSN and at the last LSN, and the median LSN."""
    log, key, payload = _log(spark, data_dir, "cards")
    a = cdc.lower_median_distinct(log, "start_lsn")
    return cdc.state_as_of(log, key, payload, a), cdc.state_as_of(log, key, payload), a


def cdc_capture_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, update or delete row per card that differs between two states of the table."""
    before, after, _ = _card_states(spark, data_dir)
    return cdc.capture_diff(before, after, "card_id", LOGS["cards"][2])


def cdc_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card state at the median LSN with the later net changes applied."""
    log, key, payload = _log(spark, data_dir, "cards")
    a = cdc.lower_median_distinct(log, "start_lsn")
    state = cdc.state_as_of(log, key, payload, a)
    changes = cdc.net_changes(cdc.lsn_window(log, a, None, exclusive_from=True), key, payload)
    return cdc.apply_changes(state, changes, key)


def curated_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows of curated customers between two reads (updates as flagged pairs)."""
    feed = read_table(spark, data_dir, "bronze_customers").where(F.col("customer_id").isNotNull())
    columns = [*schemas.CUSTOMER_ATTRS, "landed_at"]
    old = W.curated(W.landed_upto(feed, FEED_OLD_READ), "customer_id").select("customer_id", *columns)
    new = W.curated(W.landed_upto(feed, FEED_NEW_READ), "customer_id").select("customer_id", *columns)
    return cdc.change_rows(old, new, "customer_id", columns)


def _sources(spark: SparkSession, data_dir: str, tables) -> dict[str, ChangeSource]:
    out = {}
    for table in tables:
        log, key, payload = _log(spark, data_dir, table)
        out[table] = ChangeSource(log, key, payload)
    return out


def cdc_extract_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each table's net changes over the whole log and return the run's manifest."""
    root = new_run_folder(spark, "landing")
    return extract_land(spark, _sources(spark, data_dir, LOGS), root, W.REPORT_NOW)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the transactions log's net changes, then load the landed files into bronze."""
    root = new_run_folder(spark, "bronze_load")
    extract_land(spark, _sources(spark, data_dir, ["transactions"]), f"{root}/landing", W.REPORT_NOW)
    _, key, payload = LOGS["transactions"]
    schema = landed_schema(schemas.TXN_LOG, key, payload)
    bronze_columns = [c for c in schemas.BRONZE_TXNS.fieldNames() if c not in ("landed_at", "_file", "_row")]
    return load_bronze(spark, f"{root}/landing/transactions", schema, bronze_columns,
                       f"{root}/bronze", W.REPORT_NOW)


def _source_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    log, key, payload = _log(spark, data_dir, "transactions")
    return cdc.state_as_of(log, key, payload)


def append_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append id-less bronze transactions to the source table with new ids and defaults."""
    target = _source_transactions(spark, data_dir)
    last_id = target.agg(F.max("transaction_id")).first()[0] or 0
    arrivals = read_table(spark, data_dir, "bronze_txns").where(F.col("transaction_id").isNull()) \
        .select("card_id", "merchant", "amount", "status", "_file", "_row")
    # Landing order; rows tied on (_file, _row) are ordered by their values so ids are repeatable.
    numbered = assign_identity(arrivals, last_id, ["_file", "_row", "card_id", "merchant", "amount", "status"],
                               "transaction_id")
    now = ts_literal(W.REPORT_NOW)
    return insert_with_defaults(
        target, numbered.select("transaction_id", "card_id", "merchant", "amount", "status"),
        {"currency": F.lit("BRL"), "event_ts": now, "created_at": now, "updated_at": now})


def apply_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark source transactions charged back in bronze as chargeback and bump updated_at."""
    target = _source_transactions(spark, data_dir)
    charged = read_table(spark, data_dir, "bronze_txns") \
        .where(status_is("status", "CHARGEBACK") & F.col("transaction_id").isNotNull()) \
        .select("transaction_id").distinct().withColumn("_hit", F.lit(True))
    flagged = target.join(broadcast_if_small(charged), "transaction_id", "left")
    updated = update_where(flagged, F.col("_hit"), {"status": F.lit("chargeback"),
                                                    "updated_at": ts_literal(W.REPORT_NOW)})
    return updated.select(*target.columns)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on which the upsert-only warehouse disagrees with the source."""
    found = []
    for table in LOGS:
        log, key, payload = _log(spark, data_dir, table)
        compare = [c for c in payload if c not in ("created_at", "updated_at")]
        found.append(cdc.landed_against_source(log, key, payload, compare).select(F.lit(table).alias("table_name"), "row_id", "issue"))
    return found[0].unionByName(found[1]).unionByName(found[2])


def chargeback_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chargeback losses by purchase month and days since purchase."""
    return cdc.first_event_losses(read_table(spark, data_dir, "txn_log"), "CHARGEBACK")


def change_audit_trail(spark: SparkSession, data_dir: str, role: str = "ANALYST") -> DataFrame:
    """Every attribute of customers and cards that a source change altered, as ``role`` may see it."""
    trails = []
    for table in ("customers", "cards"):
        log, key, payload = _log(spark, data_dir, table)
        columns = [c for c in payload if c not in ("created_at", "updated_at")]
        found = cdc.attribute_changes(log, key, columns, {"card_number": lambda v: mask_card_number(v, role)})
        trails.append(found.select(F.lit(table).alias("table_name"), "*"))
    return trails[0].unionByName(trails[1])


def lost_changes(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of the source tables that a gap in their change logs (by table name) left wrong."""
    return reduce(DataFrame.unionByName, [
        cdc.lost_changes(log, *LOGS[table][1:]).select(F.lit(table).alias("table_name"), "*") for table, log in logs.items()])
