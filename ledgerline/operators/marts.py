"""Serving layer: BI-contract tables, certified views, hierarchy rollup, calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.keys import surrogate_key
from ledgerline.functions.text import mask_card_number, status_is
from ledgerline.functions.timeexpr import as_utc_instant
from ledgerline.operators.skew import lookup_join, semi_join
from ledgerline.operators.temporal import pit_join

# Role the BI model connects with.
BI_ROLE = "PBI_READER"


def with_surrogate_key(dim: DataFrame, key: str, sk: str) -> DataFrame:
    return dim.withColumn(sk, surrogate_key(key, "valid_from"))


def bi_dim_customers(customer_dim: DataFrame, state_regions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customer dimension in the BI contract (surrogate key, text id, region, segment, masked document)."""
    regions = state_regions.select("state_code", "region")
    prof = profiles.select("customer_id", "segment", "document_number")
    rows = lookup_join(lookup_join(customer_dim, regions, "state_code"), prof, "customer_id")
    return rows.select(
        surrogate_key("customer_id", "valid_from").alias("customer_sk"),
        F.col("customer_id").cast("string").alias("customer_id"),
        "full_name", "region", F.col("state_code").alias("state"), "city", "segment",
        F.concat(F.lit("***"), F.right(F.col("document_number"), F.lit(3))).alias("masked_document"),
        "is_current", as_utc_instant("valid_from").alias("valid_from"),
        as_utc_instant("valid_to").alias("valid_to"))


def bi_dim_cards(card_dim: DataFrame, customer_dim: DataFrame, products: DataFrame) -> DataFrame:
    """Card dimension in the BI contract; the owner key is the customer version valid when the card version began."""
    customers = with_surrogate_key(customer_dim, "customer_id", "customer_sk")
    cards = pit_join(card_dim, customers, "customer_id", "valid_from", {"customer_sk": "customer_sk"})
    cards = lookup_join(cards, products.select("card_id", "product"), "card_id")
    return cards.select(
        surrogate_key("card_id", "valid_from").alias("card_sk"),
        F.col("card_id").cast("string").alias("card_id"), "customer_sk", "product",
        F.col("credit_limit").cast("double").alias("limit_amount"), "status",
        mask_card_number("card_number", BI_ROLE).alias("masked_pan"), "is_current",
        as_utc_instant("valid_from").alias("valid_from"), as_utc_instant("valid_to").alias("valid_to"))


def bi_fct_transactions(fact: DataFrame, card_dim: DataFrame, customer_dim: DataFrame,
                        merchant_codes: DataFrame) -> DataFrame:
    """Fact in the BI contract with surrogate keys of the versions valid at event time."""
    cards = with_surrogate_key(card_dim, "card_id", "card_sk")
    customers = with_surrogate_key(customer_dim, "customer_id", "customer_sk")
    rows = pit_join(fact, cards, "card_id", "event_ts", {"card_sk": "card_sk"})
    rows = pit_join(rows, customers, "customer_id", "event_ts", {"customer_sk": "customer_sk"})
    rows = lookup_join(rows, merchant_codes.select("merchant", "mcc"), "merchant")
    return rows.select(
        F.col("transaction_id").cast("string").alias("txn_id"), as_utc_instant("event_ts").alias("txn_ts"),
        "card_sk", "customer_sk", "mcc", "status", F.col("amount").cast("double").alias("amount"),
        "currency", F.lit(None).cast("string").alias("auth_code"),
        F.coalesce(status_is("status", "CHARGEBACK"), F.lit(False)).alias("is_reversed"),
        as_utc_instant("landed_at").alias("ingestion_ts"))


def transactions_daily(fact: DataFrame, merchant_codes: DataFrame, products: DataFrame) -> DataFrame:
    """Count and amount per day, status, merchant category and card brand (NULL is a group)."""
    rows = lookup_join(fact, merchant_codes.select("merchant", "mcc"), "merchant")
    rows = lookup_join(rows, products.select("card_id", "brand"), "card_id")
    return rows.groupBy(F.to_date("event_ts").alias("day"), "status", "mcc", "brand").agg(
        F.count(F.lit(1)).cast("bigint").alias("txn_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"))


def customers_portfolio(current_customers: DataFrame, current_cards: DataFrame, role: str) -> DataFrame:
    """Current customers with their current cards (customers without cards kept once).

    The cards are the large, possibly skewed side (one corporate customer can
    hold a third of all cards), so each card looks up its customer (a
    size-checked broadcast, else a join with the hot customers salted), and
    customers without a current card are added by an anti join on the
    cards' distinct owners.
    """
    people = current_customers.select("customer_id", "full_name", "state_code")
    cards = current_cards.select("customer_id", "card_id",
                                 mask_card_number("card_number", role).alias("masked_pan"),
                                 F.col("status").alias("card_status"), "credit_limit", "available_limit")
    card_cols = [c for c in cards.columns if c != "customer_id"]
    owned = lookup_join(cards.where(F.col("customer_id").isNotNull()), people, "customer_id", how="inner")
    without = semi_join(people, cards, "customer_id", anti=True).select(
        *people.columns, *[F.lit(None).cast(cards.schema[c].dataType).alias(c) for c in card_cols])
    return owned.select(*people.columns, *card_cols).unionByName(without)


def risk_exposure(current_cards: DataFrame) -> DataFrame:
    """Limit, used credit and leverage per current card and per customer."""
    used = (F.col("credit_limit") - F.col("available_limit"))
    card = current_cards.select(
        F.lit("card").alias("level"), "customer_id", "card_id",
        F.col("credit_limit").cast("decimal(28,2)").alias("limit_amount"),
        used.cast("decimal(29,2)").alias("used_amount"))
    customer = current_cards.groupBy("customer_id").agg(
        F.sum("credit_limit").cast("decimal(28,2)").alias("limit_amount"),
        F.sum(used).cast("decimal(29,2)").alias("used_amount")) \
        .select(F.lit("customer").alias("level"), "customer_id",
                F.lit(None).cast("bigint").alias("card_id"), "limit_amount", "used_amount")
    both = card.unionByName(customer)
    nonzero = F.col("limit_amount").isNotNull() & (F.col("limit_amount") != 0)
    return both.withColumn("leverage", F.when(nonzero, F.col("used_amount").cast("double")
                                              / F.col("limit_amount").cast("double")))


def geo_rollup(fact: DataFrame, customer_dim: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Count and amount along region > state > city of the customer version valid at event time."""
    rows = pit_join(fact.select("customer_id", "event_ts", "amount"), customer_dim, "customer_id",
                    "event_ts", {"state": "state_code", "city": "city"})
    regions = state_regions.select(F.col("state_code").alias("state"), "region")
    rows = lookup_join(rows, regions, "state")
    gid = F.grouping_id("region", "state", "city")
    level = (gid.bitwiseAND(1) + F.shiftright(gid, 1).bitwiseAND(1) + F.shiftright(gid, 2).bitwiseAND(1))
    return rows.rollup("region", "state", "city").agg(
        level.cast("int").alias("level"), F.count(F.lit(1)).cast("bigint").alias("txn_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount")) \
        .select("level", "region", "state", "city", "txn_count", "total_amount")


def calendar(fact: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Gap-free calendar over the span of event dates, with date parts."""
    span = fact.where(F.col(ts).isNotNull()).agg(F.min(F.to_date(ts)).alias("lo"), F.max(F.to_date(ts)).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("cal_date"))
    d = F.col("cal_date")
    dow = ((F.dayofweek(d) + 5) % 7 + 1).cast("int")
    return days.select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), dow.alias("day_of_week"), F.weekofyear(d).alias("iso_week"),
        (dow >= 6).alias("is_weekend"), F.trunc(d, "month").alias("month_start"))
