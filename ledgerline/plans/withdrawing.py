"""Taking landed files out of every stored warehouse layer again, or putting them back.

All layers lie in buckets by key. Only keys that the files hold are worked out
anew, from what is left in bronze, so whatever the files had overwritten comes
back. Transactions are also credited anew where their card's history has changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import scd2
from ledgerline.operators.skew import semi_join
from ledgerline.plans import warehouse as W
from ledgerline.session import new_run_folder
from ledgerline.sources.keyed import KeyedTable, Rows, beside, replace_keys
from ledgerline.sources.store import materialize
from ledgerline.sources.tables import read_table

HISTORIES = ("cards", "customers")
PLACE = ["_file", "_row"]
FACT_KEY, FACT_SPREAD = "transaction_id", ["card_id", "event_ts", "amount", "landed_at"]


def warehouse_layers(spark: SparkSession, root: str) -> dict[str, KeyedTable]:
    """The stored tables under ``root``: bronze, curated and staging of each entity, histories, dimensions and the fact."""
    layers = {f"{layer}_{entity}": KeyedTable(spark, f"{root}/{layer}_{entity}", W.ENTITIES[entity][1], PLACE)
              for layer in ("bronze", "curated", "staging") for entity in W.ENTITIES}
    layers |= {f"{layer}_{entity}": KeyedTable(spark, f"{root}/{layer}_{entity}", W.ENTITIES[entity][1])
               for layer in ("snapshot", "dimension") for entity in HISTORIES}
    return layers | {"fact": KeyedTable(spark, f"{root}/fact", FACT_KEY, FACT_SPREAD)}


def _holding(rows: DataFrame, changed: DataFrame, key: str, anti: bool = False) -> DataFrame:
    """Rows whose key is among the changed ones; rows without key go by their place in the landing."""
    return semi_join(rows.where(F.col(key).isNotNull()), changed, key, anti).unionByName(
        semi_join(rows.where(F.col(key).isNull()), changed, PLACE, anti))


def _rework_entity(layers: Mapping[str, KeyedTable], entity: str, changed: DataFrame, landed: bool) -> None:
    _, key, attrs = W.ENTITIES[entity]
    bronze, curated, staging = (layers[f"{layer}_{entity}"] for layer in ("bronze", "curated", "staging"))
    first = bronze.latest() is None

    own = bronze.advance(changed, lambda old, rows: rows if old is None else replace_keys(
        old, rows, PLACE, rows if landed else None), stored=True)
    if not first:
        own = materialize(_holding(own, changed, key), f"reworked_{entity}")
    latest = W.curated(own, key)
    if not first:
        latest = materialize(latest, f"reworked_{entity}")

    def relaid(old: DataFrame, _: DataFrame) -> Rows:
        return beside(_holding(old, changed, key, anti=True), latest, changed)

    places = changed.select(key, *PLACE)
    curated.advance(places, lambda old, _: latest if old is None else relaid(old, _), stored=True)
    staging.advance(places, lambda old, _: (curated.latest(), None) if old is None else relaid(old, _), stored=True)
    if entity in HISTORIES:
        snapshot, dimension = (layers[f"{layer}_{entity}"] for layer in ("snapshot", "dimension"))
        history = scd2.history_from_feed(own, key, attrs)
        if not first:
            history = materialize(history, f"reworked_{entity}")
        keys = changed.where(F.col(key).isNotNull()).select(key)
        snapshot.advance(keys, lambda old, _: history if old is None else replace_keys(old, keys, key, history), stored=True)
        dimension.advance(keys, lambda old, _: (scd2.dimension(snapshot.latest(), key, attrs), None) if old is None else replace_keys(
            old, keys, key, scd2.dimension(history, key, attrs)), stored=True)


def _credited_anew(rows: DataFrame, changed: Mapping[str, DataFrame], anti: bool = False) -> DataFrame:
    """Transactions of the changed rows or cards (with ``anti``, all others); the few without id are all credited anew."""
    known = rows.where(F.col(FACT_KEY).isNotNull())
    others = semi_join(known, changed["transactions"], FACT_KEY, anti=True)
    if anti:
        return semi_join(others, changed["cards"], "card_id", anti=True)
    return semi_join(known, changed["transactions"], FACT_KEY).unionByName(semi_join(others, changed["cards"], "card_id")) \
        .unionByName(rows.where(F.col(FACT_KEY).isNull()))


def rework(layers: Mapping[str, KeyedTable], changed: Mapping[str, DataFrame], landed: bool) -> None:
    """Add stored bronze rows (by entity) to all layers if they have ``landed``, else take them away.

    Doing the same again changes nothing. A run that stops midway is completed by running it again.
    """
    for entity, rows in changed.items():
        _rework_entity(layers, entity, rows, landed)
    staging, fact = layers["staging_transactions"].latest(), layers["fact"].latest()
    again = staging if fact is None else _credited_anew(staging, changed)
    keys = again if fact is None else again.select(FACT_KEY, *FACT_SPREAD).unionByName(_credited_anew(fact, changed).select(FACT_KEY, *FACT_SPREAD))
    credited = W.build_fact(again, layers["dimension_cards"].latest(), None, W.REPORT_NOW)
    layers["fact"].advance(keys, lambda old, _: credited if old is None else beside(
        _credited_anew(old, changed, anti=True), credited, changed["transactions"], changed["cards"]), stored=True)


def landed_on(layers: Mapping[str, KeyedTable], run_date: str) -> dict[str, DataFrame]:
    """The bronze rows of every entity that files of a run date (yyyyMMdd) brought."""
    return {entity: materialize(layers[f"bronze_{entity}"].latest().where(F.col("_file").contains(f"/dt={run_date}/")), f"landed_{entity}")
            for entity in W.ENTITIES}


def withdraw(layers: Mapping[str, KeyedTable], run_date: str) -> DataFrame:
    """Withdraw a run date's files from all layers; return each transaction whose fact row went or changed."""
    before = layers["fact"].latest()
    changed = landed_on(layers, run_date)
    rework(layers, changed, landed=False)
    old, new = (_credited_anew(rows, changed).where(F.col(FACT_KEY).isNotNull()).alias(side) for side, rows in (("old", before), ("new", layers["fact"].latest())))
    compared = [c for c in W.FACT_COLUMNS if c not in (FACT_KEY, "processed_at")]
    same = F.col(f"new.{FACT_KEY}").isNotNull()
    for c in compared:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    return old.join(new, F.col(f"old.{FACT_KEY}") == F.col(f"new.{FACT_KEY}"), "left").where(~same).select(
        F.col(f"old.{FACT_KEY}"), F.when(F.col(f"new.{FACT_KEY}").isNull(), "removed").otherwise("changed").alias("outcome"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("customer_id", "status", "amount") for side in ("old", "new")])


def withdraw_landing(spark: SparkSession, data_dir: str, run_date: str = "20240420") -> DataFrame:
    """Fact rows that change when the files of a bad landing date are withdrawn from the stored warehouse."""
    layers = warehouse_layers(spark, new_run_folder(spark, "withdrawal"))
    rework(layers, {entity: read_table(spark, data_dir, table) for entity, (table, _, _) in W.ENTITIES.items()}, landed=True)
    return withdraw(layers, run_date)
