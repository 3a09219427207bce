"""Publishing the warehouse under stable names, and reports on the published star model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import status_is
from ledgerline.operators import marts, scd2
from ledgerline.operators.policies import rls_customer_state
from ledgerline.operators.star import Dimension, star_rows
from ledgerline.plans import reports as R
from ledgerline.plans import warehouse as W
from ledgerline.session import state_root
from ledgerline.sources.published import Published
from ledgerline.sources.tables import read_table


def layers(spark: SparkSession, data_dir: str) -> dict[tuple[str, str], Callable[[], DataFrame]]:
    """How each published table is built, in order; later ones read earlier ones by name."""
    def side(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    def dim(entity: str) -> DataFrame:
        _, key, attrs = W.ENTITIES[entity]
        return scd2.dimension(spark.table(f"snapshots.{entity}_snapshot"), key, attrs)

    cards, customers, fact = "dw.dim_cards_scd2", "dw.dim_customers_scd2", "dw.fct_transactions"
    t = spark.table
    return {
        ("streaming", "transactions"): lambda: W.curated_transactions(spark, data_dir),
        ("streaming", "customers"): lambda: W.curated_customers(spark, data_dir),
        ("streaming", "cards"): lambda: W.curated_cards(spark, data_dir),
        ("raw", "stg_transactions"): lambda: W.stg_transactions(spark, data_dir),
        ("raw", "stg_customers"): lambda: W.stg_customers(spark, data_dir),
        ("raw", "stg_cards"): lambda: W.stg_cards(spark, data_dir),
        ("snapshots", "customers_snapshot"): lambda: W.snapshot_customers(spark, data_dir),
        ("snapshots", "cards_snapshot"): lambda: W.snapshot_cards(spark, data_dir),
        ("dw", "dim_customers_scd2"): lambda: dim("customers"),
        ("dw", "dim_cards_scd2"): lambda: dim("cards"),
        ("dw", "fct_transactions"): lambda: W.merge_fact(None, t("streaming.transactions"), t(cards), t(customers), W.REPORT_NOW),
        ("certified", "dim_customers"): lambda: marts.bi_dim_customers(t(customers), side("state_regions"), side("customer_profiles")),
        ("certified", "dim_cards"): lambda: marts.bi_dim_cards(t(cards), t(customers), side("card_products")),
        ("certified", "fct_transactions"): lambda: marts.bi_fct_transactions(t(fact), t(cards), t(customers), side("merchant_codes")),
        ("certified", "v_transactions_daily"): lambda: marts.transactions_daily(t(fact), side("merchant_codes"), side("card_products")),
        ("certified", "v_customers_portfolio"): lambda: marts.customers_portfolio(
            rls_customer_state(scd2.current_rows(t(customers)), R.PORTFOLIO_VIEWER), scd2.current_rows(t(cards)), R.PORTFOLIO_VIEWER.role),
        ("certified", "v_risk_exposure"): lambda: marts.risk_exposure(scd2.current_rows(t(cards))),
    }


def publish_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish every layer and BI view under its stable name; return the catalogue as read back by name.

    Any session finds the tables after ``Published(spark, root).attach()``; ``root``
    defaults to a fixed folder under the shared state folder.
    """
    published = Published(spark, root or f"{state_root(spark)}/published")
    rows = []
    for (schema, table), build in layers(spark, data_dir).items():
        found = published.publish(schema, table, build())
        rows.append((schema, table, found.count(), len(found.columns)))
    return spark.createDataFrame(rows, "schema_name string, table_name string, row_count long, column_count int")


def star_report(spark: SparkSession, data_dir: str, customers: Column | None = None, cards: Column | None = None) -> DataFrame:
    """Transactions by segment and product under any filter on the two dimensions.

    The filters default to current versions, and customers of the region Sudeste.
    """
    customers = F.col("is_current") & (F.col("region") == "Sudeste") if customers is None else customers
    cards = F.col("is_current") if cards is None else cards
    rows = star_rows(R.bi_fct_transactions(spark, data_dir),
                     Dimension(R.bi_dim_customers(spark, data_dir), "customer_sk", customers, ["segment"]),
                     Dimension(R.bi_dim_cards(spark, data_dir).drop("customer_sk"), "card_sk", cards, ["product"]))
    return rows.groupBy("segment", "product").agg(
        F.count("*").alias("txn_count"), F.sum("amount").alias("total_amount"),
        F.sum(F.when(status_is("status", "APPROVED"), F.col("amount"))).alias("approved_amount"))
