"""Reporting jobs: monthly measures, scorecard, portfolio measures, BI tables and views.

All fact-based reports read the published fact table (written once per job),
so the bronze-to-fact plan runs once however many passes a report makes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timeexpr import month_start
from ledgerline.operators import marts
from ledgerline.operators.matching import match_merchants
from ledgerline.operators.measures import fact_measures, join_slices
from ledgerline.operators.policies import Principal, rls_customer_state
from ledgerline.operators.portfolio import daily_exposure, portfolio_measures
from ledgerline.operators.scd2 import current_rows
from ledgerline.operators.skew import broadcast_if_small, lookup_join
from ledgerline.plans import warehouse as W
from ledgerline.sources.store import materialize
from ledgerline.sources.tables import read_table

PORTFOLIO_VIEWER = Principal("analyst", "DW_ANALYST")


def _monthly(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    fact = W.fact_table(spark, data_dir).withColumn("month", month_start("event_ts"))
    codes = read_table(spark, data_dir, "merchant_codes")
    return fact_measures(fact, ["month"], codes, measures=list(measures))


def total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per month over all statuses and currencies."""
    return _monthly(spark, data_dir, "total_amount")


def transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per month."""
    return _monthly(spark, data_dir, "transaction_count")


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount over row count per month (NULL amounts count in the denominator)."""
    return _monthly(spark, data_dir, "average_ticket")


def approved_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved amount per month."""
    return _monthly(spark, data_dir, "approved_amount")


def approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved share of the amount per month."""
    return _monthly(spark, data_dir, "approval_rate")


def chargeback_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged-back amount per month."""
    return _monthly(spark, data_dir, "chargeback_amount")


def net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved minus charged-back amount per month."""
    return _monthly(spark, data_dir, "net_amount")


def reversal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reversed rows per month."""
    return _monthly(spark, data_dir, "reversal_rate")


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the trailing 24 hours before each month's latest event."""
    return _monthly(spark, data_dir, "daily_volume")


def mcc_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's amount held by its top merchant categories."""
    return _monthly(spark, data_dir, "top_amount", "mcc_concentration")


def landing_latency_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from the month's latest event to its latest landing."""
    return _monthly(spark, data_dir, "latency_min")


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All main fact measures per month and card brand."""
    fact = W.fact_table(spark, data_dir).withColumn("month", month_start("event_ts"))
    products = read_table(spark, data_dir, "card_products").select("card_id", "brand")
    fact = lookup_join(fact, products, "card_id")
    codes = read_table(spark, data_dir, "merchant_codes")
    return fact_measures(fact, ["month", "brand"], codes, measures=[
        "total_amount", "transaction_count", "average_ticket", "approved_amount", "approval_rate",
        "chargeback_amount", "net_amount", "reversal_rate", "daily_volume", "mcc_concentration",
        "latency_min"])


def _current_customers_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = read_table(spark, data_dir, "state_regions").select("state_code", "region")
    return lookup_join(current_rows(W.customer_dim(spark, data_dir)), regions, "state_code")


def _current_cards_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "card_products").select("card_id", "product")
    return lookup_join(current_rows(W.card_dim(spark, data_dir)), products, "card_id")


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a current version per region."""
    return _current_customers_with_region(spark, data_dir).groupBy("region") \
        .agg(F.count_distinct("customer_id").cast("bigint").alias("active_customers"))


def active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with a current version per product, whatever their status."""
    return _current_cards_with_product(spark, data_dir).groupBy("product") \
        .agg(F.count_distinct("card_id").cast("bigint").alias("active_cards"))


def utilized_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction amount over the sum of current card limits per product.

    The fact is first reduced to one amount per card (map-side combining
    absorbs a hot card), then mapped to products; limits are summed apart, so
    no limit is counted twice.
    """
    products = read_table(spark, data_dir, "card_products").select("card_id", "product")
    per_card = W.fact_table(spark, data_dir).groupBy("card_id").agg(F.sum("amount").alias("_amt"))
    spend = per_card.join(products, "card_id", "left").groupBy("product") \
        .agg(F.sum("_amt").cast("decimal(28,2)").alias("total_amount"))
    limits = _current_cards_with_product(spark, data_dir).groupBy("product") \
        .agg(F.sum("credit_limit").cast("decimal(28,2)").alias("limit_sum"))
    both = join_slices(spend, limits, ["product"], "full_outer")
    nonzero = F.col("limit_sum").isNotNull() & (F.col("limit_sum") != 0)
    return both.select("product", "total_amount", "limit_sum",
                       F.when(nonzero, F.col("total_amount").cast("double")
                              / F.col("limit_sum").cast("double")).alias("utilized_credit"))


def avg_utilization_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction amount per active customer, by region of the customer's current version."""
    customers = _current_customers_with_region(spark, data_dir)
    per_customer = W.fact_table(spark, data_dir).groupBy("customer_id").agg(F.sum("amount").alias("_amt"))
    regions = customers.select("customer_id", "region")
    spend = per_customer.join(broadcast_if_small(regions), "customer_id", "left").groupBy("region") \
        .agg(F.sum("_amt").cast("decimal(28,2)").alias("total_amount"))
    active = customers.groupBy("region").agg(F.count_distinct("customer_id").cast("bigint")
                                             .alias("active_customers"))
    both = join_slices(spend, active, ["region"], "full_outer")
    nonzero = F.col("active_customers").isNotNull() & (F.col("active_customers") != 0)
    return both.select("region", "total_amount", "active_customers",
                       F.when(nonzero, F.col("total_amount").cast("double")
                              / F.col("active_customers").cast("double")).alias("avg_per_customer"))


def bi_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension in the BI contract."""
    return marts.bi_dim_customers(W.customer_dim(spark, data_dir),
                                  read_table(spark, data_dir, "state_regions"),
                                  read_table(spark, data_dir, "customer_profiles"))


def bi_dim_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card dimension in the BI contract."""
    return marts.bi_dim_cards(W.card_dim(spark, data_dir), W.customer_dim(spark, data_dir),
                              read_table(spark, data_dir, "card_products"))


def bi_fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction fact in the BI contract."""
    cards = materialize(W.card_dim(spark, data_dir), "dim_cards_scd2")
    customers = materialize(W.customer_dim(spark, data_dir), "dim_customers_scd2")
    return marts.bi_fct_transactions(W.fact_table(spark, data_dir), cards, customers,
                                     read_table(spark, data_dir, "merchant_codes"))


def v_transactions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certified daily view, written out as a table for BI."""
    view = marts.transactions_daily(W.fact_table(spark, data_dir),
                                    read_table(spark, data_dir, "merchant_codes"),
                                    read_table(spark, data_dir, "card_products"))
    return materialize(view, "v_transactions_daily")


def v_customers_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certified portfolio view: current customers with their current cards."""
    customers = rls_customer_state(current_rows(W.customer_dim(spark, data_dir)), PORTFOLIO_VIEWER)
    return marts.customers_portfolio(customers, current_rows(W.card_dim(spark, data_dir)),
                                     PORTFOLIO_VIEWER.role)


def v_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certified risk view: limit, used credit and leverage per card and per customer."""
    return marts.risk_exposure(current_rows(W.card_dim(spark, data_dir)))


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and amount along region, state and city with subtotals and a grand total."""
    customers = materialize(W.customer_dim(spark, data_dir), "dim_customers_scd2")
    return marts.geo_rollup(W.fact_table(spark, data_dir), customers,
                            read_table(spark, data_dir, "state_regions"))


def calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free calendar over the span of event dates."""
    return marts.calendar(W.fact_table(spark, data_dir))


def exposure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards, limits, used credit and leverage per product at each day's end."""
    products = read_table(spark, data_dir, "card_products").select("card_id", "product")
    cards = materialize(W.card_dim(spark, data_dir), "dim_cards_scd2")
    return daily_exposure(lookup_join(cards, products, "card_id"), ["product"])


def portfolio_scorecard(spark: SparkSession, data_dir: str, customer_slices: Sequence[str] = ("region", "segment"),
                        card_slices: Sequence[str] = ()) -> DataFrame:
    """Customers, cards, limits, credit use and amount per customer, by any columns of the two dimensions."""
    profiles = read_table(spark, data_dir, "customer_profiles").select("customer_id", "segment")
    customers = lookup_join(_current_customers_with_region(spark, data_dir), profiles, "customer_id")
    return portfolio_measures(W.fact_table(spark, data_dir), customers, _current_cards_with_product(spark, data_dir),
                              customer_slices, card_slices)


def merchant_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known merchant behind every merchant text of the transactions, and how it was found."""
    txns = W.curated(read_table(spark, data_dir, "bronze_txns"), "transaction_id")
    texts = txns.where("merchant IS NOT NULL").groupBy("merchant").agg(F.count("*").alias("txn_count"))
    return match_merchants(texts, read_table(spark, data_dir, "merchant_codes"))
