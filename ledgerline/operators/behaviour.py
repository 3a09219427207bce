"""What a key had done before each of its events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timeexpr import epoch_micros

RECENT = dt.timedelta(hours=24)
USUAL = dt.timedelta(days=30)
#: Time that one task covers of a key.
SPAN = dt.timedelta(days=1)


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _before(events: DataFrame, looks: dict[str, dt.timedelta], span: dt.timedelta) -> DataFrame:
    """Per key ``k`` and moment ``t``: totals n, amount, known and the last moment of all events before ``t - look``, for every look.

    Totals of a stretch of time are the difference of two running totals, so no event is
    compared with those around it. They are run by key and span, from totals carried over from
    earlier spans, so a key that holds much of the events is spread over tasks.
    """
    moments = events.groupBy("k", "t").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"), F.count("amount").alias("known"))
    marks = F.array(*[F.struct(F.lit(name).alias("look"), (F.col("t") - _micros(back)).alias("at")) for name, back in looks.items()])
    own = F.col("m.at") == F.col("t")
    points = moments.select("*", F.explode(marks).alias("m")).select(
        "k", "t", "m.look", "m.at", F.floor(F.col("m.at") / _micros(span)).alias("span"), F.when(own, F.col("t")).alias("last"),
        *[F.when(own, F.coalesce(c, F.lit(0))).otherwise(0).alias(c) for c in ("n", "amount", "known")])
    totals = {"n": F.sum, "amount": F.sum, "known": F.sum, "last": F.max}

    # Marks come before the events of their moment, which they don't count.
    within = Window.partitionBy("k", "span").orderBy("at", F.col("last").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("k").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = points.groupBy("k", "span").agg(*[f(c).alias(c) for c, f in totals.items()]) \
        .select("k", "span", *[f(c).over(earlier).alias(f"_{c}") for c, f in totals.items()])
    run = points.select("k", "t", "look", "span", *[f(c).over(within).alias(c) for c, f in totals.items()]).join(carried, ["k", "span"])

    def upto(c: str, f) -> Column:
        return F.greatest(c, f"_{c}") if f is F.max else F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))

    return run.groupBy("k", "t").agg(*[F.max(F.when(F.col("look") == name, upto(c, f))).alias(f"{name}_{c}")
                                       for name in looks for c, f in totals.items()])


def event_features(events: DataFrame, event: str, key: str, ts: str, amount: str, text: str, recent: dt.timedelta = RECENT,
                   usual: dt.timedelta = USUAL, span: dt.timedelta = SPAN) -> DataFrame:
    """Each event with what its key had done strictly before it.

    Adds the count and amount of the ``recent`` past, the mean amount of the ``usual``
    past and the ratio to it, the seconds since the last event, and whether ``text`` is
    new for the key. Events of the same moment don't count for each other. What nothing
    contributes to is NULL, counts are 0. Events without id, key or time are left out.
    """
    known = events.where(F.col(event).isNotNull() & F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        event, F.col(key).alias("k"), F.col(ts).alias("_ts"), epoch_micros(ts).alias("t"), F.col(amount).alias("amount"), F.col(text).alias("text"))
    past = _before(known, {"now": dt.timedelta(0), "recent": recent, "usual": usual}, span)
    # The first moment of every text is joined by time as well, which spreads a busy key.
    first = known.where("text IS NOT NULL").groupBy("k", "text").agg(F.min("t").alias("t")).withColumn("_new", F.lit(True))

    def since(look: str, c: str) -> Column:
        return F.col(f"now_{c}") - F.col(f"{look}_{c}")

    mean = F.when(since("usual", "known") > 0, since("usual", "amount").cast("double") / since("usual", "known"))
    return known.join(past, ["k", "t"]).join(first, ["k", "text", "t"], "left").withColumn("usual_amount", mean).select(
        event, F.col("k").alias(key), F.col("_ts").alias(ts), since("recent", "n").alias("txns_24h"),
        F.when(since("recent", "known") > 0, since("recent", "amount")).cast("decimal(28,2)").alias("amount_24h"), "usual_amount",
        F.when(F.col("usual_amount") != 0, F.col("amount").cast("double") / F.col("usual_amount")).alias("amount_ratio"),
        ((F.col("t") - F.col("now_last")) / 1e6).alias("idle_s"),
        F.when(F.col("text").isNotNull(), F.col("_new").isNotNull()).alias("new_merchant"))
