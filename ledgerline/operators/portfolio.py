"""Credit portfolio over time and by any slice of the customer and card dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.skew import lookup_join


def _ratio(over: str, under: str) -> Column:
    return F.when(F.col(under) != 0, F.col(over).cast("double") / F.col(under).cast("double"))


def daily_exposure(versions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cards, limits, used credit and leverage per slice at the midnight that ends each day.

    Each version adds to its slice on the day it opens and takes away on the day
    it closes. Running sums over these changes give the state after each day with
    a change, which holds until the next one; no version is spread over its days.
    Days run from the first version's start to the last one's.
    """
    def ends_on(time: str) -> Column:  # the first day whose closing midnight is not before this time
        return F.to_date(F.col(time) - F.expr("INTERVAL 1 MICROSECOND"))

    first, last = versions.agg(F.min(F.to_date("valid_from")), F.max(F.to_date("valid_from"))).first()
    used = F.col("credit_limit") - F.col("available_limit")
    values = {"cards": F.lit(1).cast("decimal(28,2)"), "limit_amount": F.col("credit_limit"), "limits": F.col("credit_limit").isNotNull().cast("int"),
              "used_amount": used, "used": used.isNotNull().cast("int")}

    def changes(time: str, sign: int) -> DataFrame:
        return versions.where(F.col(time).isNotNull() & F.col("valid_from").isNotNull()).select(
            *by, F.greatest(ends_on(time), F.lit(first)).alias("day"), *[(v * sign).alias(k) for k, v in values.items()])

    daily = changes("valid_from", 1).unionByName(changes("valid_to", -1)).groupBy(*by, "day").agg(
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in values]).where(F.col("day") <= F.lit(last))
    order = Window.partitionBy(*by).orderBy("day")
    states = daily.select(*by, "day", *[F.sum(k).over(order).alias(k) for k in values],
                          F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.lit(last)).alias("_until")).where("cards > 0")
    return states.select(
        F.explode(F.sequence("day", "_until")).alias("day"), *by, F.col("cards").cast("long").alias("cards"),
        F.when(F.col("limits") > 0, F.col("limit_amount")).cast("decimal(28,2)").alias("limit_amount"),
        F.when(F.col("used") > 0, F.col("used_amount")).cast("decimal(29,2)").alias("used_amount"),
    ).withColumn("leverage", _ratio("used_amount", "limit_amount"))


def portfolio_measures(fact: DataFrame, customers: DataFrame, cards: DataFrame, customer_slices: Sequence[str] = (),
                       card_slices: Sequence[str] = ()) -> DataFrame:
    """Active customers and cards, limits, credit use and amount per customer for any columns of both dimensions.

    ``customers`` and ``cards`` hold current rows, one per key. Cards belong to the
    slice of their owner, transactions to those of their customer and card; with
    card slices, a customer counts wherever it owns a card. What has no current row
    falls into the NULL slice. Every measure is reduced before it is looked up, then all
    are stacked and added, so each sums to its grand total.
    """
    by, people = [*customer_slices, *card_slices], customers.where("customer_id IS NOT NULL").select("customer_id", *customer_slices)
    held = lookup_join(cards.select("customer_id", "card_id", "credit_limit", *card_slices), people, "customer_id")
    spent = fact.groupBy("customer_id", *(["card_id"] if card_slices else [])).agg(F.sum("amount").alias("amount"))
    spent = lookup_join(spent, people, "customer_id")
    if card_slices:
        spent = lookup_join(spent, cards.select("card_id", *card_slices), "card_id")
        active = held.join(people.select("customer_id"), "customer_id", "left_semi").select("customer_id", *by).distinct()
    else:
        active = people
    parts = [active.groupBy(*by).agg(F.count("*").alias("active_customers")),
             held.groupBy(*by).agg(F.count("*").alias("active_cards"), F.sum("credit_limit").alias("limit_sum")),
             spent.groupBy(*by).agg(F.sum("amount").alias("total_amount"), F.count("*").alias("_seen"))]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy(*by).agg(
        F.coalesce(F.sum("active_customers"), F.lit(0)).alias("active_customers"), F.coalesce(F.sum("active_cards"), F.lit(0)).alias("active_cards"),
        F.sum("limit_sum").cast("decimal(28,2)").alias("limit_sum"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"),
    ).withColumns({"utilized_credit": _ratio("total_amount", "limit_sum"), "avg_per_customer": _ratio("total_amount", "active_customers")})
