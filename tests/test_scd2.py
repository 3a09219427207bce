"""Type 2 history: stepwise snapshots agree with the one-pass replays."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import scd2
from ledgerline.operators.merge import merge_latest
from tests.rows import rows_of, ts

FEED = "k long, v string, landed_at timestamp_ntz, _file string, _row long"


def test_feed_replay_equals_stepwise_snapshots(spark):
    rows = [(1, "a", ts("2024-03-01"), "f1", 0), (1, "a", ts("2024-03-02"), "f2", 0),   # newer, same values
            (1, "b", ts("2024-03-02"), "f2", 1),                                        # same time, later row
            (2, "x", ts("2024-03-01"), "f1", 1), (2, "y", ts("2024-03-03"), "f3", 0),
            (3, "z", ts("2024-03-03"), "f3", 1), (None, "n", ts("2024-03-01"), "f1", 2),
            (4, "w", None, "f0", 0)]
    feed = spark.createDataFrame(rows, FEED)
    replay = scd2.history_from_feed(feed, "k", ["v"])
    history = None
    for t in sorted({r[2] for r in rows if r[2] is not None}):
        source = merge_latest(feed.where(F.col("landed_at") <= t), "k", t)
        history = scd2.snapshot_step(history, source, "k", ["v"], "landed_at", t)
    assert rows_of(history) == rows_of(replay)
    assert rows_of(replay.where("k = 1")) == [
        (1, "a", ts("2024-03-01"), ts("2024-03-01"), ts("2024-03-02")),
        (1, "b", ts("2024-03-02"), ts("2024-03-02"), None)]


def test_equal_time_with_new_values_does_nothing(spark):
    first = spark.createDataFrame([(1, "a", ts("2024-03-01"))], "k long, v string, landed_at timestamp_ntz")
    h = scd2.snapshot_step(None, first, "k", ["v"], "landed_at", dt.datetime(2024, 3, 1))
    changed = spark.createDataFrame([(1, "CHANGED", ts("2024-03-01"))], "k long, v string, landed_at timestamp_ntz")
    h2 = scd2.snapshot_step(h, changed, "k", ["v"], "landed_at", dt.datetime(2024, 3, 2))
    assert rows_of(h2) == [(1, "a", ts("2024-03-01"), ts("2024-03-01"), None)]


LOG = ("start_lsn string, seqval string, operation int, commit_ts timestamp_ntz, k long, v string, "
       "updated_at timestamp_ntz")


def test_log_replay_equals_daily_stepwise_with_hard_deletes(spark):
    rows = [
        ("01", "1", 2, ts("2024-03-01 10:00"), 1, "a", ts("2024-03-01 10:00")),
        ("02", "1", 4, ts("2024-03-01 12:00"), 1, "b", ts("2024-03-01 12:00")),   # same day: only b seen
        ("03", "1", 4, ts("2024-03-02 09:00"), 1, "c", ts("2024-03-01 12:00")),   # not newer: ignored
        ("04", "1", 1, ts("2024-03-03 09:00"), 1, "c", ts("2024-03-01 12:00")),   # deleted: closed at next run
        ("05", "1", 2, ts("2024-03-04 09:00"), 1, "d", ts("2024-03-04 09:00")),   # returns
        ("01", "2", 2, ts("2024-03-01 10:00"), 2, "x", ts("2024-03-01 10:00")),
        ("06", "1", 4, ts("2024-03-05 00:00"), 2, "y", ts("2024-03-05 00:00")),   # exactly at a run
        ("07", "1", 4, ts("2024-03-09 00:00"), 2, "z", ts("2024-03-09 00:00")),   # after the last run
        ("08", "1", 3, ts("2024-03-05 00:00"), 3, "q", ts("2024-03-05 00:00")),   # before-image only
        ("09", "1", 2, ts("2024-03-01 10:00"), 4, "n", None),                     # unknown time: present
        ("10", "1", 4, ts("2024-03-03 10:00"), 4, "m", ts("2024-03-03 10:00")),   # never newer than NULL
        ("09", "2", 2, ts("2024-03-01 10:00"), 5, "p", ts("2024-03-01 10:00")),
        ("11", "1", 4, ts("2024-03-02 10:00"), 5, "p2", None),                    # NULL: not newer, not gone
        ("12", "1", 4, ts("2024-03-04 10:00"), 5, "p3", ts("2024-03-04 10:00")),  # newer than the open one
    ]
    log = spark.createDataFrame(rows, LOG)
    first, last = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 6)
    replay = scd2.history_from_log_runs(log, "k", ["v"], "updated_at", first, last)
    history, t = None, first
    while t <= last:
        seen = log.where(F.col("commit_ts") <= F.lit(t).cast("timestamp_ntz"))
        last_change = seen.where("operation != 3").groupBy("k").agg(
            F.max(F.struct("start_lsn", "seqval", "operation", "v", "updated_at")).alias("c"))
        source = last_change.where("c.operation != 1").select("k", "c.v", "c.updated_at")
        history = scd2.snapshot_step(history, source, "k", ["v"], "updated_at", t)
        t += dt.timedelta(days=1)
    assert rows_of(replay) == rows_of(history)
    assert rows_of(replay.where("k = 1")) == [
        (1, "b", ts("2024-03-01 12:00"), ts("2024-03-01 12:00"), ts("2024-03-04")),
        (1, "d", ts("2024-03-04 09:00"), ts("2024-03-04 09:00"), None)]


def test_integrity_counts_overlaps_without_pairing_rows(spark):
    dim = spark.createDataFrame([
        (1, ts("2024-03-01"), ts("2024-03-05")), (1, ts("2024-03-03"), None), (1, ts("2024-03-04"), None),
        (2, ts("2024-03-01"), ts("2024-03-02")), (2, ts("2024-03-02"), None),     # touching, no overlap
        (3, ts("2024-03-02"), ts("2024-03-02")), (3, ts("2024-03-01"), None)],    # empty interval
        "k long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    row = scd2.integrity(dim, "k", "d").collect()[0]
    assert (row.keys, row.versions, row.overlapping_pairs, row.multi_open_keys, row.bad_intervals,
            row.passed) == (3, 7, 3, 1, 1, False)


def test_owner_spells_split_on_every_change_of_owner(spark):
    dim = spark.createDataFrame([
        (1, 10, ts("2024-03-01"), ts("2024-03-02")),
        (1, 10, ts("2024-03-02"), ts("2024-03-05")),   # same owner: same spell
        (1, 20, ts("2024-03-05"), ts("2024-03-07")),
        (1, 10, ts("2024-03-07"), None),                # owner returns: new spell, still open
        (2, None, ts("2024-03-01"), ts("2024-03-03")),  # unknown owner is a value of its own
        (2, None, ts("2024-03-03"), ts("2024-03-04")),
        (2, 30, ts("2024-03-04"), ts("2024-03-09")),
    ], "card_id long, customer_id long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = rows_of(scd2.attribute_spells(dim, "card_id", "customer_id"))
    assert got == [
        (1, 1, 10, ts("2024-03-01"), ts("2024-03-05"), 2),
        (1, 2, 20, ts("2024-03-05"), ts("2024-03-07"), 1),
        (1, 3, 10, ts("2024-03-07"), None, 1),
        (2, 1, None, ts("2024-03-01"), ts("2024-03-04"), 2),
        (2, 2, 30, ts("2024-03-04"), ts("2024-03-09"), 1),
    ]
