"""Bursts of card use, kept up to date while the transactions feed is merged.

Every micro-batch is merged into the curated transactions first. What differs
between the curated version that the bursts know and the newest one tells which
card slots to work out again: those of new, late and replaced transactions, and
those that a replaced one has left. The burst table notes the curated version it
reflects, so a stop at any point loses and repeats nothing, and the bursts are the
same for every way of cutting the feed into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.bursts import join_slots, slot_key, slot_runs
from ledgerline.operators.skew import semi_join
from ledgerline.sources.keyed import KeyedTable
from ledgerline.streaming.curated_stream import run_curated_stream

RUNS = "slot_key string, card_id long, run_start timestamp_ntz, run_end timestamp_ntz, n long, amount decimal(28,2)"


def update_runs(curated: KeyedTable, runs: KeyedTable) -> None:
    """Bring the runs up to the newest version of the curated transactions."""
    version, changed = curated.changes(runs.last_batch("curated") or 0)
    if changed is None:
        return
    slots = changed.select(slot_key("card_id", "event_ts")).where("slot_key IS NOT NULL").distinct()

    def again(old: DataFrame | None, slots: DataFrame) -> DataFrame:
        rows = curated.latest().select("card_id", "event_ts", "amount", slot_key("card_id", "event_ts"))
        new = slot_runs(semi_join(rows, slots, "slot_key").drop("slot_key"), "card_id", "event_ts", "amount")
        new = new.withColumn("amount", F.col("amount").cast("decimal(28,2)"))
        return new if old is None else semi_join(old, slots, "slot_key", anti=True).unionByName(new)

    runs.advance(slots, again, "curated", version)


def run_burst_stream(spark: SparkSession, source_dir: str, schema: StructType, root: str, checkpoint: str,
                     now: dt.datetime, **options) -> DataFrame:
    """Drain the transactions feed and return the bursts: card_id, burst_start, burst_end, txn_count, total_amount."""
    curated = KeyedTable(spark, f"{root}/curated", "transaction_id", spread=("_file", "_row"))
    runs = KeyedTable(spark, f"{root}/runs", "slot_key")
    run_curated_stream(spark, source_dir, schema, "transaction_id", curated.root, checkpoint, now,
                       after_batch=lambda: update_runs(curated, runs), **options)
    update_runs(curated, runs)
    found = runs.latest()
    bursts = join_slots(spark.createDataFrame([], RUNS) if found is None else found, "card_id")
    return bursts.select("card_id", F.col("run_start").alias("burst_start"), F.col("run_end").alias("burst_end"),
                         F.col("n").alias("txn_count"), F.col("amount").cast("decimal(28,2)").alias("total_amount"))
