"""Point-in-time joins: bounds, owner changes, and the salted path."""

import datetime as dt

from ledgerline.operators.temporal import pit_join
from ledgerline.plans.warehouse import build_fact
from tests.rows import rows_of, ts

DIM = "card_id long, owner long, valid_from timestamp_ntz, valid_to timestamp_ntz"
FACTS = "txn long, card_id long, event_ts timestamp_ntz"


def dims(spark):
    # Card 1 changes owner from 10 to 20 and back; card 2 has one open version.
    return spark.createDataFrame([
        (1, 10, ts("2024-03-01"), ts("2024-03-10")), (1, 20, ts("2024-03-10"), ts("2024-03-20")),
        (1, 10, ts("2024-03-20"), None), (2, 30, ts("2024-03-05"), None)], DIM)


def facts(spark):
    return spark.createDataFrame([
        (1, 1, ts("2024-02-28")),   # before the first version
        (2, 1, ts("2024-03-10")),   # on a boundary
        (3, 1, ts("2024-03-15")), (4, 1, ts("2024-03-25")), (5, 2, ts("2024-03-06")),
        (6, 9, ts("2024-03-06")),   # orphan
        (7, None, ts("2024-03-06")), (8, 2, None)], FACTS)


def test_half_open_matches_one_version(spark):
    got = rows_of(pit_join(facts(spark), dims(spark), "card_id", "event_ts", {"owner": "owner"})
                  .select("txn", "owner"))
    assert got == [(1, None), (2, 20), (3, 20), (4, 10), (5, 30), (6, None), (7, None), (8, None)]


def test_closed_bounds_duplicate_boundary_events(spark):
    got = rows_of(pit_join(facts(spark), dims(spark), "card_id", "event_ts", {"owner": "owner"}, closed=True)
                  .select("txn", "owner"))
    assert (2, 10) in got and (2, 20) in got and len(got) == 9


def test_salted_path_equals_broadcast_path(spark):
    f = facts(spark)
    hot = f.unionByName(spark.createDataFrame([(100 + i, 1, ts("2024-03-15")) for i in range(50)], FACTS))
    fast = pit_join(hot, dims(spark), "card_id", "event_ts", {"owner": "owner"})
    salted = pit_join(hot, dims(spark), "card_id", "event_ts", {"owner": "owner"},
                      broadcast_max_rows=0, hot_share=0.2, salt_buckets=4)
    plan = salted._jdf.queryExecution().optimizedPlan().toString()
    assert "_f_salt" in plan and "BroadcastNestedLoopJoin" not in plan
    assert rows_of(salted) == rows_of(fast)


def test_as_of_ignores_later_versions_and_closings(spark):
    f = spark.createDataFrame([(1, 1, ts("2024-03-15"), ts("2024-03-12")),
                               (2, 1, ts("2024-03-15"), ts("2024-03-25")),
                               (3, 1, ts("2024-03-25"), ts("2024-03-15"))],
                              "txn long, card_id long, event_ts timestamp_ntz, run_at timestamp_ntz")
    got = rows_of(pit_join(f, dims(spark), "card_id", "event_ts", {"owner": "owner"}, as_of="run_at")
                  .select("txn", "owner"))
    assert got == [(1, 20), (2, 20), (3, 20)]


def test_fact_with_closed_bounds_repeats_boundary_events(spark):
    version = "valid_from timestamp_ntz, valid_to timestamp_ntz"
    cards = spark.createDataFrame([(1, 10, ts("2024-03-01"), ts("2024-03-10")), (1, 20, ts("2024-03-10"), None)],
                                  f"card_id long, customer_id long, {version}")
    owners = spark.createDataFrame([(10, ts("2024-03-01"), ts("2024-03-10")), (10, ts("2024-03-10"), None)],
                                   f"customer_id long, {version}")
    txns = spark.createDataFrame(
        [(1, 1, "shop", "BRL", "approved", ts("2024-03-10"), ts("2024-03-11")),   # on a bound of both
         (2, 1, "shop", "BRL", "approved", ts("2024-03-05"), ts("2024-03-11")),
         (3, None, "shop", "BRL", "approved", ts("2024-03-05"), ts("2024-03-11"))],
        "transaction_id long, card_id long, merchant string, currency string, status string, "
        "event_ts timestamp_ntz, landed_at timestamp_ntz").selectExpr("*", "cast(5 AS decimal(18,2)) AS amount")
    now = dt.datetime(2024, 7, 1)
    closed = build_fact(txns, cards, owners, now, closed=True).select("transaction_id", "customer_id")
    assert rows_of(closed) == [(1, 10), (1, 10), (1, 20), (2, 10), (3, None)]
    half_open = build_fact(txns, cards, owners, now).select("transaction_id", "customer_id")
    assert rows_of(half_open) == [(1, 20), (2, 10), (3, None)]


def test_sorted_join_equals_the_interval_join(spark):
    import random

    rng, day = random.Random(6), dt.timedelta(hours=7)
    versions = []
    for card in (1, 2, 3):
        starts = sorted({dt.datetime(2024, 3, 1) + day * rng.randrange(400) for _ in range(300 if card == 1 else 4)})
        ends = [*starts[1:], None]
        versions += [(card, k, a, b) for k, (a, b) in enumerate(zip(starts, ends)) if rng.random() < .8]  # some gaps
    versions += [(None, 7, dt.datetime(2024, 3, 1), None), (2, 8, None, None)]
    events = [(k, rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice([None, *[dt.datetime(2024, 2, 20) + day * rng.randrange(450)] * 9])) for k in range(800)]
    dim, txns = spark.createDataFrame(versions, DIM), spark.createDataFrame(events, FACTS)
    by_interval = pit_join(txns, dim, "card_id", "event_ts", {"held_by": "owner"}, many_versions=10 ** 9)
    by_sorting = pit_join(txns, dim, "card_id", "event_ts", {"held_by": "owner"}, many_versions=0)
    assert by_sorting.columns == by_interval.columns
    assert rows_of(by_sorting) == rows_of(by_interval)
    assert "Join" not in by_sorting._jdf.queryExecution().optimizedPlan().toString()
