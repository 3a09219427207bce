"""Bursts: runs of events of one key in quick succession, kept up to date slot by slot.

Events are cut into time slots. Within a slot of a key, events at most ``gap``
apart form a run. Only runs near a slot's edge can continue in the next slot, so a
key's history is never sorted as a whole: slots are worked out by themselves, and
joining runs across edges looks at two runs per slot at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timeexpr import epoch_micros

GAP = dt.timedelta(minutes=10)
SLOT = dt.timedelta(hours=6)


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def slot_of(ts: Column | str, slot: dt.timedelta = SLOT) -> Column:
    """The number of the slot that a time lies in."""
    return F.floor(epoch_micros(ts) / F.lit(_micros(slot)))


def slot_key(key: str, ts: str, slot: dt.timedelta = SLOT) -> Column:
    """One value for a key and the slot of a time; NULL if either is."""
    return F.concat(F.col(key).cast("string"), F.lit(":"), slot_of(ts, slot).cast("string")).alias("slot_key")


def _runs(rows: DataFrame, within: str, key: str, gap: dt.timedelta) -> DataFrame:
    """Join rows (run_start, run_end, n, amount) of one ``within`` that follow each other within ``gap``."""
    order = Window.partitionBy(within).orderBy("run_start", "run_end")
    apart = F.coalesce(epoch_micros("run_start") - epoch_micros(F.lag("run_end").over(order)) > _micros(gap), F.lit(True))
    numbered = rows.withColumn("_new", apart.cast("int")).withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*dict.fromkeys((within, key)), "_run").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("n").alias("n"), F.sum("amount").alias("amount")).drop("_run")


def slot_runs(events: DataFrame, key: str, ts: str, amount: str, gap: dt.timedelta = GAP, slot: dt.timedelta = SLOT) -> DataFrame:
    """The runs of every slot that are bursts or may become part of one: slot_key, key, run_start, run_end, n, amount."""
    known = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    # Events at the same moment are added up before anything is sorted.
    moments = known.groupBy(slot_key(key, ts, slot), key, F.col(ts).alias("run_start")).agg(
        F.count("*").alias("n"), F.sum(amount).alias("amount")).withColumn("run_end", F.col("run_start"))
    runs = _runs(moments, "slot_key", key, gap)
    return runs.where((F.col("n") > 1) | _near_edge(gap, slot))


def _near_edge(gap: dt.timedelta, slot: dt.timedelta) -> Column:
    width = F.lit(_micros(slot))
    return (F.pmod(epoch_micros("run_start"), width) < _micros(gap)) | (width - F.pmod(epoch_micros("run_end"), width) <= _micros(gap))


def join_slots(runs: DataFrame, key: str, gap: dt.timedelta = GAP, slot: dt.timedelta = SLOT) -> DataFrame:
    """The bursts behind the runs of all slots: key, run_start, run_end, n, amount."""
    near = _near_edge(gap, slot)
    columns = [key, "run_start", "run_end", "n", "amount"]
    joined = _runs(runs.where(near).drop("slot_key"), key, key, gap)
    return runs.where(~near).select(*columns).unionByName(joined.select(*columns)).where("n > 1")
