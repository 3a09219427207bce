"""Quality checks, access policies and reconciliation over the warehouse.

Checks run on unfiltered, unmasked tables after the fact is published and
never block it; policies are applied only when serving.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import CARD_MASK_PREFIX, email_is_valid, hash_diff
from ledgerline.operators import policies, quality
from ledgerline.operators.policies import Principal
from ledgerline.operators.quality import ColumnRule
from ledgerline.operators.scd2 import current_rows
from ledgerline.plans import warehouse as W
from ledgerline.sources.tables import read_table

# Principals the published reports are served to.
ANALYST = Principal("analyst", "ANALYST")
BI_READER = Principal("bi", "PBI_READER")
STATE_USER = Principal("VA", "ANALYST")
REGION_MANAGER = Principal("Sudeste", "ANALYST")

# Column contract of the source tables: required columns and text length limits.
SOURCE_CONTRACT = {
    "customers": [
        ColumnRule("customer_id", "not_null"), ColumnRule("full_name", "not_null"),
        ColumnRule("email", "not_null"),
        ColumnRule("full_name", "max_length", 120), ColumnRule("email", "max_length", 256),
        ColumnRule("phone", "max_length", 32), ColumnRule("address", "max_length", 256),
        ColumnRule("city", "max_length", 120), ColumnRule("state_code", "max_length", 2),
    ],
    "cards": [
        ColumnRule("card_id", "not_null"), ColumnRule("customer_id", "not_null"),
        ColumnRule("card_number", "not_null"), ColumnRule("status", "not_null"),
        ColumnRule("credit_limit", "not_null"), ColumnRule("available_limit", "not_null"),
        ColumnRule("card_number", "max_length", 32), ColumnRule("status", "max_length", 20),
    ],
    "transactions": [
        ColumnRule("transaction_id", "not_null"), ColumnRule("card_id", "not_null"),
        ColumnRule("merchant", "not_null"), ColumnRule("amount", "not_null"),
        ColumnRule("currency", "not_null"), ColumnRule("status", "not_null"),
        ColumnRule("event_ts", "not_null"),
        ColumnRule("merchant", "max_length", 200), ColumnRule("currency", "max_length", 3),
        ColumnRule("status", "max_length", 20),
    ],
}


def _curated(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    table, key, _ = W.ENTITIES[entity]
    return W.curated(read_table(spark, data_dir, table), key)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def suite(stg_t: DataFrame, stg_cu: DataFrame, stg_ca: DataFrame, dim_cu: DataFrame,
          dim_ca: DataFrame, fact: DataFrame, now, role: str = ANALYST.role) -> DataFrame:
    """The 21 declared checks over already-built tables, as one report."""
    q = quality
    return _union([
        q.run_checks(stg_t, "stg_transactions", [q.not_null("transaction_id"), q.not_null("card_id")]),
        q.unique_check(stg_t, "stg_transactions", "transaction_id"),
        q.run_checks(stg_cu, "stg_customers", [q.not_null("customer_id"), q.not_null("email")]),
        q.unique_check(stg_cu, "stg_customers", "customer_id"),
        q.run_checks(stg_ca, "stg_cards", [q.not_null("card_id")]),
        q.unique_check(stg_ca, "stg_cards", "card_id"),
        q.run_checks(dim_cu, "dim_customers_scd2", [
            q.not_null("customer_id"), q.accepted_values("is_current", [True, False]),
            q.missing_count("customer_id"), q.valid_email_format("email")]),
        q.run_checks(dim_ca, "dim_cards_scd2", [
            q.not_null("card_id"), q.accepted_values("is_current", [True, False])]),
        q.run_checks(fact, "fct_transactions", [
            q.not_null("transaction_id"), q.not_null("processed_at"), q.row_count(),
            q.freshness("event_ts", now), q.high_value_requires_pci_role("amount", role)]),
        q.unique_check(fact, "fct_transactions", "transaction_id"),
        q.unique_check(fact, "fct_transactions", "transaction_id", "duplicate_count"),
    ])


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 declared checks on staging, dimensions and fact as one report."""
    return suite(W.stg_transactions(spark, data_dir), W.stg_customers(spark, data_dir),
                 W.stg_cards(spark, data_dir), W.customer_dim(spark, data_dir),
                 W.card_dim(spark, data_dir), W.fact_table(spark, data_dir), W.REPORT_NOW)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids repeated in the closed-bounds fact, with their copies."""
    return quality.duplicated_keys(W.fact_table(spark, data_dir, closed=True), "transaction_id")


def email_format_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers whose stored email fails the format check."""
    current = current_rows(W.customer_dim(spark, data_dir))
    return current.where(F.col("email").isNotNull() & ~email_is_valid("email")) \
        .select("customer_id", "email")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated cards without a customer and curated transactions without a card."""
    customers = _curated(spark, data_dir, "customers")
    cards = _curated(spark, data_dir, "cards")
    txns = _curated(spark, data_dir, "transactions")
    return quality.foreign_key_orphans(cards, customers, "card_id", "customer_id", "customer_id", "cards") \
        .unionByName(quality.foreign_key_orphans(txns, cards, "transaction_id", "card_id", "card_id",
                                                 "transactions"))


def column_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated tables checked against the source's required columns and text lengths."""
    return _union([quality.column_contract(_curated(spark, data_dir, entity), entity, rules)
                   for entity, rules in SOURCE_CONTRACT.items()])


def high_value_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows above 10000 seen by a role without clearance (here ANALYST)."""
    fact = W.fact_table(spark, data_dir)
    cols = ["transaction_id", "card_id", "customer_id", "amount", "currency", "status", "event_ts"]
    if ANALYST.role in quality.HIGH_VALUE_ROLES:
        return fact.select(*cols).limit(0)
    return fact.where(F.col("amount") > F.lit(quality.HIGH_VALUE_LIMIT)).select(*cols)


def fact_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions a full rebuild of the fact would restate.

    The run-by-run fact credits each transaction to the card holder known at
    its run and never revisits it; a full rebuild uses the whole card history.
    One row per non-NULL transaction_id whose credited customer differs
    between the two (NULL equal to NULL), or that only one of them holds
    (a transaction with no landing time enters only the full rebuild). Both
    facts hold one row per id, so the comparison is a keyed full outer join.
    Versions are valid from their landing time, so a holder can only change
    for an event stamped after its own run; the audit shows whether any are.
    """
    cols = ["card_id", "customer_id", "event_ts", "processed_at"]
    inc = W.fct_transactions_incremental(spark, data_dir).where(F.col("transaction_id").isNotNull()) \
        .select("transaction_id", *[F.col(c).alias(f"i_{c}") for c in cols], F.lit(True).alias("_in_i"))
    full = W.fact_table(spark, data_dir).where(F.col("transaction_id").isNotNull()) \
        .select("transaction_id", *[F.col(c).alias(f"f_{c}") for c in cols], F.lit(True).alias("_in_f"))
    both = inc.join(full, "transaction_id", "full_outer")
    reason = (F.when(F.col("_in_f").isNull(), F.lit("only_incremental"))
              .when(F.col("_in_i").isNull(), F.lit("only_full"))
              .when(~F.col("i_customer_id").eqNullSafe(F.col("f_customer_id")), F.lit("holder_changed")))
    return both.select(
        "transaction_id",
        F.coalesce("f_card_id", "i_card_id").alias("card_id"),
        F.coalesce("f_event_ts", "i_event_ts").alias("event_ts"),
        F.col("i_customer_id").alias("credited_customer_id"),
        F.col("f_customer_id").alias("restated_customer_id"),
        F.col("i_processed_at").alias("credited_at"),
        reason.alias("reason")).where(F.col("reason").isNotNull())


def reconciled_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of curated transactions found in the fact with equal amount and status."""
    cur = _curated(spark, data_dir, "transactions").where(F.col("transaction_id").isNotNull()) \
        .select("transaction_id", "amount", "status")
    fact = W.fact_table(spark, data_dir).select(
        F.col("transaction_id").alias("f_id"), F.col("amount").alias("f_amount"),
        F.col("status").alias("f_status"), F.lit(True).alias("found")).distinct()
    cond = ((F.col("transaction_id") == F.col("f_id")) & F.col("amount").eqNullSafe(F.col("f_amount"))
            & F.col("status").eqNullSafe(F.col("f_status")))
    joined = cur.join(fact, cond, "left")
    agg = joined.agg(F.count(F.lit(1)).alias("curated_rows"),
                     F.count_if(F.col("found").isNotNull()).alias("reconciled_rows"))
    return agg.select(F.col("curated_rows").cast("bigint"), F.col("reconciled_rows").cast("bigint"),
                      F.try_divide(F.col("reconciled_rows").cast("double"),
                                   F.col("curated_rows").cast("double")).alias("reconciled_pct"))


def masked_card_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cards, and those whose number is served masked to the BI role."""
    served = policies.mask_card_numbers(current_rows(W.card_dim(spark, data_dir)), BI_READER)
    return served.agg(
        F.count(F.lit(1)).cast("bigint").alias("current_cards"),
        F.count_if(F.coalesce(F.col("card_number").startswith(CARD_MASK_PREFIX), F.lit(False)))
        .cast("bigint").alias("masked_cards"))


def rls_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension rows visible to a user named after a state code."""
    return policies.rls_customer_state(W.customer_dim(spark, data_dir), STATE_USER)


def mask_card_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers of the card dimension as served to the BI role."""
    dim = W.card_dim(spark, data_dir)
    return policies.mask_card_numbers(dim, BI_READER).select("card_id", "valid_from", "card_number")


def rls_region_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of customers whose current region is the manager's."""
    current = current_rows(W.customer_dim(spark, data_dir))
    return policies.rls_region_manager(W.fact_table(spark, data_dir), current,
                                       read_table(spark, data_dir, "state_regions"), REGION_MANAGER)


def hash_diff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row hash of each customer version and whether it changed from the previous one."""
    hist = W.snapshot_customers(spark, data_dir)
    hashed = hist.select("customer_id", "valid_from",
                         hash_diff("full_name", "email", "phone", "address", "city", "state_code")
                         .alias("row_hash"))
    prev = F.lag("row_hash").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy("valid_from")) == 1
    return hashed.select("customer_id", "valid_from", "row_hash",
                         F.when(first, F.lit(True)).otherwise(F.col("row_hash") != prev).alias("changed"))
