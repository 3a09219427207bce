"""How reported totals of a day change as rows land later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import status_is


def restated_totals(feed: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Count, total and approved amount per event date, for every report date that changed them.

    A report covers what landed before its day ended, one row per key. No report is
    built: each key's newest row of a landing day replaces its last one, which takes
    away from one event date and adds to another. Running sums over these changes, at most
    one row per event and report date, are the reports.
    """
    landed = ["landed_at", "_file", "_row"]
    rest = [c for c in feed.columns if c not in (key, *landed)]
    known = feed.where(F.col(key).isNotNull() & F.col("landed_at").isNotNull())
    newest = known.groupBy(key, F.to_date("landed_at").alias("report_date")).agg(F.max(F.struct(*landed, *rest)).alias("_row"))
    replaced = newest.withColumn("_old", F.lag("_row").over(Window.partitionBy(key).orderBy("report_date")))
    change = replaced.select("report_date", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("_row").alias("r")), F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("r")))).alias("_c")) \
        .select("report_date", "_c.sign", F.to_date("_c.r.event_ts").alias("event_date"), "_c.r.amount",
                F.coalesce(status_is("_c.r.status", "APPROVED"), F.lit(False)).alias("approved")).where("event_date IS NOT NULL")

    has, signed = F.col("amount").isNotNull(), F.col("amount") * F.col("sign")
    changes = {"n": F.sum("sign"), "known": F.sum(F.when(has, F.col("sign"))), "total": F.sum(signed),
               "known_approved": F.sum(F.when(has & F.col("approved"), F.col("sign"))), "approved": F.sum(F.when(F.col("approved"), signed))}
    daily = change.groupBy("event_date", "report_date").agg(*[F.coalesce(f, F.lit(0)).alias(c) for c, f in changes.items()])
    order = Window.partitionBy("event_date").orderBy("report_date")
    reports = daily.select("event_date", "report_date", *[F.sum(c).over(order).alias(c) for c in changes]).select(
        "event_date", "report_date", F.struct(
            F.col("n").cast("long").alias("txn_count"), F.when(F.col("known") > 0, F.col("total")).cast("decimal(28,2)").alias("total_amount"),
            F.when(F.col("known_approved") > 0, F.col("approved")).cast("decimal(28,2)").alias("approved_amount")).alias("_now"))
    before = reports.withColumn("_last", F.lag("_now").over(order))
    same = F.col("_now.txn_count").eqNullSafe(F.coalesce("_last.txn_count", F.lit(0)))
    for c in ("total_amount", "approved_amount"):
        same = same & F.col(f"_now.{c}").eqNullSafe(F.col(f"_last.{c}"))
    moved = F.coalesce("_now.total_amount", F.lit(0)) - F.coalesce("_last.total_amount", F.lit(0))
    return before.where(~same).select("event_date", "report_date", "_now.*", moved.cast("decimal(29,2)").alias("amount_change"))
