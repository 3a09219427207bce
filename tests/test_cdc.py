"""Change-log operators: net changes, replayed states, diffs and change feeds."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import cdc
from tests.rows import rows_of, ts

LOG_SCHEMA = "start_lsn string, seqval string, operation int, k long, v string, commit_ts timestamp_ntz"


def log(spark, rows):
    return spark.createDataFrame([(lsn, seq, op, k, v, ts("2024-03-01")) for lsn, seq, op, k, v in rows],
                                 LOG_SCHEMA)


def net(spark, rows, lo=None, hi=None):
    return {r[0]: (r[1], r[3]) for r in
            cdc.net_changes(log(spark, rows), "k", ["v"], lo, hi).select("k", "net_op", "last_lsn", "v").collect()}


def test_net_change_table(spark):
    rows = [
        ("01", "1", 2, 1, "a"), ("02", "1", 1, 1, "a"),                          # insert, delete: cancels
        ("01", "2", 1, 2, "b"), ("03", "1", 2, 2, "b2"),                         # delete, insert: update
        ("01", "3", 2, 3, "c"), ("02", "2", 3, 3, "c"), ("02", "2", 4, 3, "c2"),  # insert, update: insert
        ("02", "3", 4, 4, "d"), ("04", "1", 1, 4, "d"),                          # update, delete: delete
        ("05", "1", 4, 5, "e"),                                                  # update: update
    ]
    got = net(spark, rows)
    assert got == {2: (4, "b2"), 3: (2, "c2"), 4: (1, "d"), 5: (4, "e")}


def test_window_bounds_are_inclusive_and_empty_window_is_empty(spark):
    rows = [("01", "1", 2, 1, "a"), ("02", "1", 4, 1, "b"), ("03", "1", 4, 1, "c")]
    assert net(spark, rows, "02", "03") == {1: (4, "c")}
    assert net(spark, rows, "02", "02") == {1: (4, "b")}
    assert net(spark, rows, "09", "10") == {}


def test_seqval_orders_changes_within_one_lsn(spark):
    rows = [("01", "2", 4, 1, "second"), ("01", "1", 2, 1, "first")]
    assert net(spark, rows) == {1: (2, "second")}


def test_applying_net_changes_equals_replaying_the_log(spark):
    rows = [("01", "1", 2, 1, "a"), ("01", "1", 2, 2, "b"), ("02", "1", 4, 1, "a2"),
            ("03", "1", 1, 2, "b"), ("04", "1", 2, 2, "b3"), ("05", "1", 2, 3, "c"),
            ("06", "1", 1, 3, "c"), ("07", "1", 2, 4, None)]
    lg = log(spark, rows)
    for mid in ["01", "02", "03", "04", "05", "06"]:
        before = cdc.state_as_of(lg, "k", ["v"], mid)
        changes = cdc.net_changes(cdc.lsn_window(lg, mid, None, exclusive_from=True), "k", ["v"])
        applied = cdc.apply_changes(before, changes, "k")
        assert rows_of(applied) == rows_of(cdc.state_as_of(lg, "k", ["v"]))


def test_state_as_of_keeps_reinserted_key_and_nulls(spark):
    rows = [("01", "1", 2, 1, "a"), ("02", "1", 1, 1, "a"), ("03", "1", 2, 1, None)]
    assert rows_of(cdc.state_as_of(log(spark, rows), "k", ["v"])) == [(1, None)]
    assert rows_of(cdc.state_as_of(log(spark, rows), "k", ["v"], "02")) == []


def test_capture_diff_turns_a_into_b(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, None), (4, "same")], "k long, v string")
    b = spark.createDataFrame([(1, "X"), (3, None), (4, "same"), (5, "new")], "k long, v string")
    diff = cdc.capture_diff(a, b, "k", ["v"])
    assert rows_of(diff) == [(1, 4, "X"), (2, 1, "y"), (5, 2, "new")]
    applied = cdc.apply_changes(a, diff.withColumnRenamed("op", "net_op"), "k")
    assert rows_of(applied) == rows_of(b)
    assert cdc.capture_diff(a, a, "k", ["v"]).count() == 0


def test_change_rows_flag_updates_as_pairs(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    new = spark.createDataFrame([(1, "a2"), (3, "c")], "k long, v string")
    got = rows_of(cdc.change_rows(old, new, "k", ["v"]))
    assert got == [(1, "a", "DELETE", True), (1, "a2", "INSERT", True), (2, "b", "DELETE", False),
                   (3, "c", "INSERT", False)]


def test_lower_median_of_distinct_values(spark):
    df = spark.createDataFrame([(v,) for v in ["05", "01", "03", "03", "07"]], "x string")
    assert cdc.lower_median_distinct(df, "x") == "03"
    df2 = spark.createDataFrame([(v,) for v in ["05", "01", "03"]], "x string")
    assert cdc.lower_median_distinct(df2, "x") == "03"


def test_nth_smallest_distinct_matches_sorting(spark):
    import random
    rng = random.Random(7)
    fixed = [f"{rng.randrange(16 ** 6):06x}" for _ in range(300)]
    fixed += fixed[:40]   # repeated values count once
    mixed = ["", "a", "ab", "abc", "abd", "b", "ba", "é", "zz", "a"] + [None]
    for values in (fixed, mixed):
        df = spark.createDataFrame([(v,) for v in values], "x string")
        ordered = sorted({v for v in values if v is not None}, key=lambda v: v.encode("utf-8"))
        for n in (0, 1, len(ordered) // 2, len(ordered) - 1):
            assert cdc.nth_smallest_distinct(df, "x", n, step=2) == ordered[n]
        assert cdc.nth_smallest_distinct(df, "x", len(ordered)) is None


def _change(lsn, operation, key, *values):
    return (f"{lsn:020x}", f"{0:020x}", operation, "ff", dt.datetime(2024, 3, 1) + dt.timedelta(hours=lsn), key, *values)


CHANGE_SCHEMA = "start_lsn string, seqval string, operation int, update_mask string, commit_ts timestamp_ntz, id long, a string, b long"


def test_audit_trail_lists_altered_columns_only(spark):
    log = [_change(1, 2, 7, "x", None), _change(2, 3, 7, "x", None), _change(2, 4, 7, "X", None), _change(3, 3, 7, "X", None),
           _change(3, 4, 7, "X", None), _change(4, 1, 7, "X", 5)]
    found = cdc.attribute_changes(spark.createDataFrame(log, CHANGE_SCHEMA), "id", ["a", "b"], {"b": lambda v: F.concat(F.lit("#"), v)})
    assert sorted(tuple(r)[1:2] + tuple(r)[4:] for r in found.collect()) == [
        (f"{1:020x}", "insert", "a", None, "x"), (f"{2:020x}", "update", "a", "x", "X"),
        (f"{4:020x}", "delete", "a", "X", None), (f"{4:020x}", "delete", "b", "#5", None)]


def test_lost_changes_are_named_by_what_follows(spark):
    log = [_change(1, 2, 1, "x", None), _change(3, 2, 1, "y", None),                                # its delete is lost
           _change(4, 3, 2, "x", 1), _change(4, 4, 2, "x", 2),                                      # its insert is lost
           _change(5, 2, 3, "x", None), _change(7, 3, 3, "x", 1), _change(7, 4, 3, "x", 2),         # an update is lost
           _change(9, 1, 3, "x", 2), _change(10, 1, 3, "x", 2),                                     # inserted again unseen
           _change(11, 2, 4, None, 1), _change(12, 3, 4, None, 1), _change(12, 4, 4, "x", 1), _change(13, 1, 4, "x", 1), _change(14, 2, 4, "z", 1)]
    found = cdc.lost_changes(spark.createDataFrame(log, CHANGE_SCHEMA), "id", ["a", "b"])
    assert sorted((r.row_id, int(r.start_lsn, 16), r.lost, r.previous_lsn and int(r.previous_lsn, 16)) for r in found.collect()) == [
        (1, 3, "delete", 1), (2, 4, "insert", None), (3, 7, "update", 5), (3, 10, "insert", 9)]
