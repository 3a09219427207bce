"""The scheduled warehouse cycle: one landing batch through every layer, in order.

``run_cycle`` merges the batch into the curated tables, advances both type 2
snapshots for the keys of the batch, copies the increment into staging, rebuilds
the dimensions, resolves and merges the new facts, and runs the quality checks on
the result. Dimensions always advance before the fact of the same batch. Curated
tables, staging, snapshots and the fact lie in buckets by key, of which a cycle
rewrites only those with keys of its batch; dimensions and check reports are
written whole. Every table notes the cycle, so a retried one changes nothing. It can
be called from a scheduler or from ``foreachBatch`` of a stream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timeexpr import ts_literal
from ledgerline.operators import scd2
from ledgerline.operators.merge import append_parts, high_water_mark_filter, merge_latest, newest_parts, sync_parts
from ledgerline.operators.skew import semi_join
from ledgerline.plans import warehouse as W
from ledgerline.sources.keyed import KeyedTable, Rows, beside, replace_keys
from ledgerline.sources.store import VersionedTable

ENTITY_ORDER = ("customers", "cards", "transactions")


#: Columns that spread rows without a key.
LANDED_AS, FACT_ROW = ("_file", "_row"), ("card_id", "event_ts", "amount", "landed_at")
#: Key and spreading columns of the tables kept in buckets.
KEYED = {f"{layer}_{entity}": (W.ENTITIES[entity][1], LANDED_AS) for layer in ("curated", "stg") for entity in ENTITY_ORDER} | {
    "snapshot_customers": ("customer_id", ()), "snapshot_cards": ("card_id", ()), "fct_transactions": ("transaction_id", FACT_ROW)}


class WarehouseState:
    """The tables of one warehouse under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> KeyedTable | VersionedTable:
        if name in KEYED:
            return KeyedTable(self.spark, f"{self.root}/{name}", *KEYED[name])
        return VersionedTable(self.spark, f"{self.root}/{name}")


def snapshot_rows(history: DataFrame | None, keys: DataFrame, source: DataFrame, key: str, attrs: Sequence[str], now: dt.datetime) -> Rows:
    """The history after a run in which only ``keys`` may have changed."""
    if history is None:
        return scd2.snapshot_changed(None, keys, source, key, attrs, "landed_at", now)
    return replace_keys(history, keys, key, scd2.snapshot_step(
        semi_join(history, keys, key), semi_join(source, keys, key), key, attrs, "landed_at", now))


def run_cycle(spark: SparkSession, state: WarehouseState, batch: Mapping[str, DataFrame],
              now: dt.datetime, cycle: int) -> DataFrame:
    """Carry one batch of bronze rows (per entity) through the warehouse; return the check report."""
    from ledgerline.plans.checks import suite

    staging, dims = {}, {}
    for entity in ENTITY_ORDER:
        _, key, attrs = W.ENTITIES[entity]
        rows = merge_latest(batch[entity], key, now)
        curated = state.table(f"curated_{entity}").advance(
            rows, lambda old, new, key=key: new if old is None else beside(*newest_parts(old, new, key), new), "cycle", cycle)

        stg_table = state.table(f"stg_{entity}")
        staging[entity] = stg_table.advance(
            high_water_mark_filter(curated, stg_table.latest()),
            lambda old, new, key=key: new if old is None else beside(*sync_parts(old, new, key), new), "cycle", cycle, stored=True)

        if entity != "transactions":
            history = state.table(f"snapshot_{entity}").advance(
                rows.where(F.col(key).isNotNull()).select(key),
                lambda old, keys, source=curated, key=key, attrs=attrs: snapshot_rows(
                    old, keys, source, key, attrs, now), "cycle", cycle)
            dims[entity] = state.table(f"dim_{entity}").commit(scd2.dimension(history, key, attrs), cycle)

    fact_table = state.table("fct_transactions")
    increment = W.build_fact(high_water_mark_filter(staging["transactions"], fact_table.latest()), dims["cards"], None, now)
    fact = fact_table.advance(
        increment, lambda old, new: new if old is None else beside(*append_parts(old, new, "transaction_id"), new), "cycle", cycle)
    report = suite(staging["transactions"], staging["customers"], staging["cards"],
                   dims["customers"], dims["cards"], fact, now)
    return state.table("dq_report").commit(
        report.withColumn("cycle", F.lit(cycle)).withColumn("run_at", ts_literal(now)),
        cycle)


def batch_between(feed: DataFrame, after: dt.datetime | None, upto: dt.datetime | None,
                  include_unknown: bool = False) -> DataFrame:
    """Bronze rows landed in ``(after, upto]``; optionally also rows with no landing time."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("landed_at") > ts_literal(after))
    if upto is not None:
        cond = cond & (F.col("landed_at") <= ts_literal(upto))
    if include_unknown:
        cond = cond | F.col("landed_at").isNull()
    return feed.where(cond)
