"""The card warehouse's layers, from bronze feeds to the point-in-time fact.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the bronze feeds,
change logs and side tables as Parquet. Layer builders are plain functions of
DataFrames so a scheduled cycle, a backfill and a report can share them.

Clock: ``REPORT_NOW`` is the merge time of these jobs (NULL landing times
become it, and it stamps ``processed_at``); ``FIRST_STAGING_RUN`` is when the
first staging run happened in the two-run incremental jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.text import status_is
from ledgerline.functions.timeexpr import ts_literal
from ledgerline.operators import scd2
from ledgerline.operators.merge import (high_water_mark_filter, incremental_merge, merge_latest, upsert_append_columns,
                                        upsert_sync_schema)
from ledgerline.operators.skew import lookup_join, semi_join
from ledgerline.operators.temporal import pit_join
from ledgerline.session import kept_folder, new_run_folder
from ledgerline.sources.keyed import KeyedTable
from ledgerline.sources.store import materialize
from ledgerline.sources.tables import read_table
from ledgerline.streaming.burst_stream import run_burst_stream
from ledgerline.streaming.curated_stream import run_curated_stream

REPORT_NOW = dt.datetime(2024, 7, 1)
FIRST_STAGING_RUN = dt.datetime(2024, 4, 1)
# Daily runs of the incremental fact and of the hard-delete snapshot.
FACT_FIRST_RUN, FACT_LAST_RUN = dt.datetime(2024, 3, 2), dt.datetime(2024, 7, 1)
LOG_SNAPSHOT_FIRST_RUN, LOG_SNAPSHOT_LAST_RUN = dt.datetime(2024, 3, 2), dt.datetime(2024, 5, 1)

# (bronze table, key, attributes) per entity.
ENTITIES = {
    "transactions": ("bronze_txns", schemas.TXN_KEY, schemas.TXN_ATTRS),
    "customers": ("bronze_customers", schemas.CUSTOMER_KEY, schemas.CUSTOMER_ATTRS),
    "cards": ("bronze_cards", schemas.CARD_KEY, schemas.CARD_ATTRS),
}
FACT_COLUMNS = ["transaction_id", "card_id", "customer_id", "merchant", "amount", "currency",
                "status", "event_ts", "landed_at", "processed_at"]


# ---------------------------------------------------------------- layers

def landed_upto(feed: DataFrame, upto: dt.datetime) -> DataFrame:
    """Bronze rows visible at ``upto``: landed at or before it (NULL times never are)."""
    return feed.where(F.col("landed_at") <= ts_literal(upto))


def curated(feed: DataFrame, key: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    """Latest landed row per key (see ``merge_latest``)."""
    return merge_latest(feed, key, now)


def staging_two_runs(feed: DataFrame, key: str, first_run: dt.datetime = FIRST_STAGING_RUN,
                     now: dt.datetime = REPORT_NOW, target: DataFrame | None = None) -> DataFrame:
    """Staging after a first full run at ``first_run`` and an incremental run at ``now``."""
    run1 = incremental_merge(curated(landed_upto(feed, first_run), key, first_run), target, key)
    return incremental_merge(curated(feed, key, now), run1, key)


def history(feed: DataFrame, entity: str) -> DataFrame:
    """Type 2 history of an entity, one version per key and landing time."""
    _, key, attrs = ENTITIES[entity]
    return scd2.history_from_feed(feed, key, attrs, "landed_at")


def dimension(feed: DataFrame, entity: str) -> DataFrame:
    _, key, attrs = ENTITIES[entity]
    return scd2.dimension(history(feed, entity), key, attrs)


def build_fact(staging: DataFrame, card_dim: DataFrame, customer_dim: DataFrame | None,
               now: dt.datetime, closed: bool = False) -> DataFrame:
    """Staging transactions credited to the card holder valid at ``event_ts``.

    Half-open versions of one key never overlap, so the customer hop can match
    at most one version and contributes no column; it is only performed in
    closed mode, where boundary events match two versions and multiply rows.
    A column that staging lacks is left out, and one that it has gained is added.
    """
    new = [c for c in staging.columns if c not in (*FACT_COLUMNS, "_file", "_row")]
    columns = [*[c for c in FACT_COLUMNS if c in (*staging.columns, "customer_id", "processed_at")], *new]
    txns = staging.select(*[c for c in columns if c not in ("customer_id", "processed_at")])
    rows = pit_join(txns, card_dim, "card_id", "event_ts", {"customer_id": "customer_id"},
                    closed=closed)
    if closed and customer_dim is not None:
        rows = pit_join(rows, customer_dim, "customer_id", "event_ts", {}, closed=True)
    return rows.withColumn("processed_at", ts_literal(now)).select(*columns)


def merge_fact(target: DataFrame | None, staging: DataFrame, card_dim: DataFrame,
               customer_dim: DataFrame | None, now: dt.datetime, closed: bool = False) -> DataFrame:
    """One fact run: staging past the fact's high-water mark, resolved, upserted on id.

    The target gains columns that the increment has and it lacks.
    """
    increment = build_fact(high_water_mark_filter(staging, target), card_dim, customer_dim, now, closed)
    return increment if target is None else upsert_append_columns(target, increment, "transaction_id")


# ---------------------------------------------------------------- inputs

def _bronze(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return read_table(spark, data_dir, ENTITIES[entity][0])


def card_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension(_bronze(spark, data_dir, "cards"), "cards")


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension(_bronze(spark, data_dir, "customers"), "customers")


def fact_table(spark: SparkSession, data_dir: str, now: dt.datetime = REPORT_NOW,
               closed: bool = False) -> DataFrame:
    """The published fact, written to the state folder as reports would read it.

    Staging after a full refresh equals curated, so curated feeds the fact
    directly; the dimensions are written first (they are rebuilt in full on
    every run), which also makes the broadcast size check a metadata read.
    """
    staging = curated(_bronze(spark, data_dir, "transactions"), "transaction_id", now)
    cards = materialize(card_dim(spark, data_dir), "dim_cards_scd2")
    customers = materialize(customer_dim(spark, data_dir), "dim_customers_scd2") if closed else None
    fact = merge_fact(None, staging, cards, customers, now, closed)
    return materialize(fact, "fct_transactions_closed" if closed else "fct_transactions")


# ---------------------------------------------------------------- jobs

def _stream_source(data_dir: str, table: str) -> str:
    """A pattern that only this table fits: a stream then reads it as one file or as a folder of part files."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def _curated_stream(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    table, key, _ = ENTITIES[entity]
    root = new_run_folder(spark, f"curated_{entity}")
    return run_curated_stream(spark, _stream_source(data_dir, table), schemas.TABLES[table], key, f"{root}/table",
                              f"{root}/checkpoint", REPORT_NOW)


def curated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze transactions into curated: latest landed row per transaction."""
    return _curated_stream(spark, data_dir, "transactions")


def curated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze customers into curated: latest landed row per customer."""
    return _curated_stream(spark, data_dir, "customers")


def curated_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze cards into curated: latest landed row per card."""
    return _curated_stream(spark, data_dir, "cards")


def card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of card use: transactions of one card, each at most ten minutes after the one before."""
    root = new_run_folder(spark, "card_bursts")
    return run_burst_stream(spark, _stream_source(data_dir, "bronze_txns"), schemas.BRONZE_TXNS, root, f"{root}/checkpoint", REPORT_NOW)


def _staging(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    _, key, _ = ENTITIES[entity]
    feed = _bronze(spark, data_dir, entity)
    run1 = materialize(curated(landed_upto(feed, FIRST_STAGING_RUN), key, FIRST_STAGING_RUN),
                       f"stg_{entity}")
    run2 = incremental_merge(curated(feed, key, REPORT_NOW), run1, key)
    return materialize(run2, f"stg_{entity}")


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging transactions after a full first run and one incremental run."""
    return _staging(spark, data_dir, "transactions")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging customers after a full first run and one incremental run."""
    return _staging(spark, data_dir, "customers")


def stg_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging cards after a full first run and one incremental run."""
    return _staging(spark, data_dir, "cards")


def _kept_history(spark: SparkSession, data_dir: str, entity: str, upto: dt.datetime | None = None) -> DataFrame:
    """The history kept for an entity, after adding the versions that landed since it was last run."""
    _, key, attrs = ENTITIES[entity]
    kept = KeyedTable(spark, kept_folder(spark, data_dir, f"snapshot_{entity}"), key)
    feed, last = _bronze(spark, data_dir, entity), kept.last_batch("landed")
    feed = landed_upto(feed, upto) if upto else feed
    newest = feed.agg(F.max("landed_at").cast("string")).first()[0]
    if last is not None and (newest is None or newest <= last):
        return kept.latest()
    if last is not None:
        feed = feed.where(F.col("landed_at") > F.lit(last).cast("timestamp_ntz"))
    return kept.advance(scd2.history_from_feed(feed, key, attrs), lambda old, new: scd2.extend_history(old, new, key),
                        "landed", newest)


def snapshot_customers(spark: SparkSession, data_dir: str, upto: dt.datetime | None = None) -> DataFrame:
    """Customer history, kept between runs: a version for every landing (up to a time, if given)."""
    return _kept_history(spark, data_dir, "customers", upto)


def snapshot_cards(spark: SparkSession, data_dir: str, upto: dt.datetime | None = None) -> DataFrame:
    """Card history, kept between runs: a version for every landing (up to a time, if given)."""
    return _kept_history(spark, data_dir, "cards", upto)


def snapshot_hard_deletes(spark: SparkSession, data_dir: str, last_run: dt.datetime = LOG_SNAPSHOT_LAST_RUN) -> DataFrame:
    """Card history from the change log, snapshotted daily up to ``last_run``, closing deleted cards.

    Kept between runs: only cards that changed since the last one are replayed.
    """
    log = read_table(spark, data_dir, "card_log").where(F.col("commit_ts") <= ts_literal(last_run))
    kept = KeyedTable(spark, kept_folder(spark, data_dir, "snapshot_hard_deletes"), "card_id")
    last = kept.last_batch("run")
    if last is not None and last >= last_run.isoformat():
        return kept.latest()
    changed = log if last is None else log.where(F.col("commit_ts") > ts_literal(dt.datetime.fromisoformat(last)))

    def replay(history: DataFrame | None, keys: DataFrame) -> DataFrame:
        own = log if history is None else semi_join(log, keys, "card_id")
        again = scd2.history_from_log_runs(own, "card_id", schemas.CARD_ATTRS, "updated_at", LOG_SNAPSHOT_FIRST_RUN, last_run)
        return again if history is None else semi_join(history, keys, "card_id", anti=True).unionByName(again)

    return kept.advance(changed.select("card_id").distinct(), replay, "run", last_run.isoformat())


def dim_customers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer type 2 dimension with validity interval and current flag, written in full from the kept history."""
    history = snapshot_customers(spark, data_dir)
    return materialize(scd2.dimension(history, schemas.CUSTOMER_KEY, schemas.CUSTOMER_ATTRS), "dim_customers_scd2")


def dim_cards_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card type 2 dimension with validity interval and current flag, written in full from the kept history."""
    history = snapshot_cards(spark, data_dir)
    return materialize(scd2.dimension(history, schemas.CARD_KEY, schemas.CARD_ATTRS), "dim_cards_scd2")


def fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction fact crediting each transaction to the card holder at event time."""
    return fact_table(spark, data_dir)


def fct_transactions_closed_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with closed validity intervals, boundary duplicates kept."""
    return fact_table(spark, data_dir, closed=True)


def fct_transactions_incremental(spark: SparkSession, data_dir: str, last_run: dt.datetime = FACT_LAST_RUN) -> DataFrame:
    """The fact maintained by daily runs up to ``last_run``, each resolved against that run's dimensions.

    The fact is kept between runs. All daily runs since the last one are worked
    out in one pass: a row is last written by the run that first sees its
    landing, and is resolved against the card versions visible at that run
    (versions landed later are ignored, later closings are not yet known).
    """
    kept = KeyedTable(spark, kept_folder(spark, data_dir, "fct_transactions_incremental"), "transaction_id",
                      spread=("card_id", "event_ts", "amount", "landed_at"))
    last = kept.last_batch("run")
    if last is not None and last >= last_run.isoformat():
        return kept.latest()
    feed = landed_upto(_bronze(spark, data_dir, "transactions"), last_run)
    if last is not None:
        feed = feed.where(F.col("landed_at") > ts_literal(dt.datetime.fromisoformat(last)))
    _, run_time, _ = scd2.run_bucket("landed_at", FACT_FIRST_RUN, last_run, dt.timedelta(days=1))
    staging = curated(feed, "transaction_id", last_run).withColumn("processed_at", run_time)
    cards = materialize(dimension(landed_upto(_bronze(spark, data_dir, "cards"), last_run), "cards"), "dim_cards_scd2")
    txns = staging.select(*[c for c in FACT_COLUMNS if c != "customer_id"])
    rows = pit_join(txns, cards, "card_id", "event_ts", {"customer_id": "customer_id"}, as_of="processed_at")
    return kept.advance(rows.select(*FACT_COLUMNS),
                        lambda old, new: new if old is None else upsert_append_columns(old, new, "transaction_id"),
                        "run", last_run.isoformat())


def schema_change_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after a second run in which the source has lost ``currency`` and gained ``mcc``.

    Staging takes over the source's columns. The fact keeps its own, gains the new
    one, and is only rewritten where the second run brings rows.
    """
    root, key = new_run_folder(spark, "schema_change"), "transaction_id"
    staging = KeyedTable(spark, f"{root}/stg_transactions", key, spread=("_file", "_row"))
    fact = KeyedTable(spark, f"{root}/fct_transactions", key, spread=("card_id", "event_ts", "amount", "landed_at"))
    feed = _bronze(spark, data_dir, "transactions")
    cards = materialize(card_dim(spark, data_dir), "dim_cards_scd2")
    codes = read_table(spark, data_dir, "merchant_codes").select("merchant", "mcc")
    changed = lookup_join(curated(feed, key, REPORT_NOW), codes, "merchant").drop("currency")
    for run, (source, now) in enumerate([(curated(landed_upto(feed, FIRST_STAGING_RUN), key, FIRST_STAGING_RUN), FIRST_STAGING_RUN),
                                         (changed, REPORT_NOW)], start=1):
        fresh = materialize(high_water_mark_filter(source, staging.latest()), "increments")
        staging.advance(fresh, lambda old, new: new if old is None else upsert_sync_schema(old, new, key), "run", run)
        fact.advance(build_fact(fresh, cards, None, now),
                     lambda old, new: new if old is None else upsert_append_columns(old, new, key), "run", run)
    return fact.latest()


def customer_net_by_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved, charged-back and net amount per card holder at event time."""
    fact = fact_table(spark, data_dir)
    amount = F.col("amount")
    agg = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(F.when(status_is("status", "APPROVED"), amount)).cast("decimal(28,2)").alias("approved_amount"),
        F.sum(F.when(status_is("status", "CHARGEBACK"), amount)).cast("decimal(28,2)").alias("chargeback_amount"))
    net = F.coalesce(F.col("approved_amount") - F.col("chargeback_amount"), F.col("approved_amount"),
                     -F.col("chargeback_amount")).cast("decimal(29,2)")
    return agg.select("customer_id", "txn_count", "approved_amount", "chargeback_amount",
                      net.alias("net_amount"))


def card_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card, each spell of one owner with the times it held the card.

    Collapses the card dimension's versions: consecutive versions with the
    same customer_id form one spell, so an owner who gets the card back starts
    a new spell. Audits which customer the point-in-time fact credits when.
    """
    return scd2.attribute_spells(card_dim(spark, data_dir), "card_id", "customer_id")


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlaps, multiple open versions and empty intervals of both dimensions."""
    return scd2.integrity(customer_dim(spark, data_dir), "customer_id", "customers") \
        .unionByName(scd2.integrity(card_dim(spark, data_dir), "card_id", "cards"))


# Cycle run times of the replayed schedule: each takes the rows landed since the previous one.
CYCLE_RUNS = [dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1), REPORT_NOW]


def warehouse_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bronze feeds as scheduled cycles and return every cycle's check report.

    Each cycle carries the rows landed since the previous cycle through all
    layers; the last one also takes rows with no landing time and anything
    landed later, stamped with its run time.
    """
    from ledgerline.streaming.cycle import WarehouseState, batch_between, run_cycle
    state = WarehouseState(spark, new_run_folder(spark, "warehouse"))
    feeds = {entity: _bronze(spark, data_dir, entity) for entity in ENTITIES}
    reports = []
    previous = None
    for i, run_at in enumerate(CYCLE_RUNS, start=1):
        last = i == len(CYCLE_RUNS)
        batch = {e: batch_between(f, previous, None if last else run_at, include_unknown=last)
                 for e, f in feeds.items()}
        reports.append(run_cycle(spark, state, batch, run_at, i))
        previous = run_at
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
