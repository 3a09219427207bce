"""Jobs that describe customers and card use for marketing, finance and fraud review."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import status_is
from ledgerline.operators import restatement
from ledgerline.operators.behaviour import event_features
from ledgerline.operators.linking import linked_groups
from ledgerline.operators.ranking import rank_score
from ledgerline.plans import warehouse as W
from ledgerline.sources.store import materialize
from ledgerline.sources.tables import read_table


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each transaction's card had done before it: recent count and amount, usual amount, idle time, new merchant."""
    txns = materialize(W.curated(read_table(spark, data_dir, "bronze_txns"), "transaction_id"), "curated_transactions")
    return event_features(txns, "transaction_id", "card_id", "event_ts", "amount", "merchant")


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored in fifths by how recently, how often and for how much they bought."""
    bought = W.fact_table(spark, data_dir).where(status_is("status", "APPROVED") & F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
    customers = materialize(bought.groupBy("customer_id").agg(
        F.max("event_ts").alias("last_purchase"), F.count("*").alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount")), "customer_purchases")
    scores = {"recency_score": "last_purchase", "frequency_score": "purchases", "amount_score": "total_amount"}
    return customers.select("*", *[rank_score(customers, value, "customer_id").alias(name) for name, value in scores.items()])


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by the emails, phones, documents and cards they share, now or in the past."""
    def held(rows: DataFrame, kind: str, value: Column) -> DataFrame:
        return rows.select("customer_id", F.when(value != "", F.concat(F.lit(f"{kind}:"), value)).alias("value"))

    def digits(c: str) -> Column:
        return F.regexp_replace(c, "[^0-9]", "")

    customers = materialize(W.customer_dim(spark, data_dir), "dim_customers_scd2")
    holds = [held(customers, "email", F.lower(F.trim("email"))), held(customers, "phone", digits("phone")),
             held(read_table(spark, data_dir, "customer_profiles"), "document", digits("document_number")),
             held(W.card_dim(spark, data_dir), "card", F.col("card_id").cast("string"))]
    return linked_groups(customers, reduce(DataFrame.unionByName, holds), "customer_id")


def restated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's count, total and approved amount were restated by later landings."""
    return restatement.restated_totals(read_table(spark, data_dir, "bronze_txns"))
