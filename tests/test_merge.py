"""Latest-row merges, upserts, high-water marks and schema-evolving upserts."""

import datetime as dt

import pytest

from ledgerline.operators.merge import (
    high_water_mark_filter,
    incremental_merge,
    merge_latest,
    merge_newest,
    upsert,
    upsert_append_columns,
    upsert_sync_schema,
)
from tests.rows import rows_of, ts

FEED = "k long, v string, landed_at timestamp_ntz, _file string, _row long"
NOW = dt.datetime(2024, 7, 1)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED)


def test_latest_landed_row_wins_whole_and_null_keys_stay(spark):
    rows = [(1, "old", ts("2024-03-01"), "f1", 0), (1, None, ts("2024-03-02"), "f2", 0),
            (2, "a", ts("2024-03-01"), "f1", 1), (2, "b", ts("2024-03-01"), "f1", 2),
            (None, "n1", ts("2024-03-01"), "f1", 3), (None, "n1", ts("2024-03-01"), "f1", 3),
            (None, "n2", ts("2024-03-01"), "f1", 4), (3, "late", None, "f0", 0)]
    got = rows_of(merge_latest(feed(spark, rows), "k", NOW))
    assert got == [(1, None, ts("2024-03-02"), "f2", 0), (2, "b", ts("2024-03-01"), "f1", 2),
                   (3, "late", NOW, "f0", 0),
                   (None, "n1", ts("2024-03-01"), "f1", 3), (None, "n2", ts("2024-03-01"), "f1", 4)]


def test_merge_newest_is_independent_of_batch_split_and_idempotent(spark):
    rows = [(1, "a", ts("2024-03-01"), "f1", 0), (1, "b", ts("2024-03-03"), "f3", 0),
            (1, "c", ts("2024-03-02"), "f2", 0), (None, "n", ts("2024-03-01"), "f1", 1),
            (2, "x", ts("2024-03-02"), "f2", 1)]
    whole = merge_latest(feed(spark, rows), "k", NOW)
    state = None
    for part in ([rows[1]], [rows[0], rows[3]], [rows[2], rows[4]]):
        state = merge_newest(state, feed(spark, part), "k")
    assert rows_of(state) == rows_of(whole)
    again = merge_newest(state, feed(spark, rows), "k")
    assert rows_of(again) == rows_of(whole)


def test_merge_newest_shuffles_the_target_once_when_keys_are_too_many_to_broadcast(spark):
    old = [(1, "a", ts("2024-03-01"), "f1", 0), (2, "b", ts("2024-03-05"), "f1", 1), (3, "c", ts("2024-03-01"), "f1", 2), (None, "n", ts("2024-03-01"), "f1", 3)]
    new = [(1, "d", ts("2024-03-02"), "f2", 0), (2, "e", ts("2024-03-02"), "f2", 1), (4, "f", ts("2024-03-02"), "f2", 2),
           (None, "n", ts("2024-03-01"), "f1", 3), (None, "m", ts("2024-03-02"), "f2", 3)]
    merged = merge_newest(feed(spark, old), feed(spark, new), "k", max_rows=0)
    assert rows_of(merged) == rows_of(merge_newest(feed(spark, old), feed(spark, new), "k"))
    assert rows_of(merged) == [new[0], old[1], old[2], new[2], new[4], old[3]]


def test_upsert_source_wins_whole_without_recency_guard(spark):
    target = spark.createDataFrame([(1, "new", 5), (2, "keep", 1), (None, "t", 0)], "k long, v string, n int")
    source = spark.createDataFrame([(1, None, 0), (3, "ins", 2), (None, "s", 9)], "k long, v string, n int")
    assert rows_of(upsert(target, source, "k")) == [(1, None, 0), (2, "keep", 1), (3, "ins", 2),
                                                    (None, "s", 9), (None, "t", 0)]
    empty = source.limit(0)
    assert rows_of(upsert(target, empty, "k")) == rows_of(target)
    assert rows_of(upsert(target.limit(0), source, "k")) == rows_of(source)


def test_high_water_mark_cases(spark):
    src = feed(spark, [(1, "a", ts("2024-03-01"), "f", 0), (2, "b", ts("2024-03-02"), "f", 1),
                       (3, "c", ts("2024-02-01"), "f", 2)])
    assert high_water_mark_filter(src, None).count() == 3
    assert high_water_mark_filter(src, src.limit(0)).count() == 3
    target = feed(spark, [(9, "z", ts("2024-03-01"), "f", 9)])
    assert rows_of(high_water_mark_filter(src, target).select("k")) == [(2,)]


def test_incremental_merge_replay_changes_nothing(spark):
    src = feed(spark, [(1, "a", ts("2024-03-01"), "f", 0), (None, "n", ts("2024-03-02"), "f", 1)])
    first = incremental_merge(src, None, "k")
    second = incremental_merge(src, first, "k")
    assert rows_of(second) == rows_of(first)


def test_schema_sync_takes_increment_schema(spark):
    target = spark.createDataFrame([(1, "a", "SP"), (2, "b", "RJ"), (None, "n", "MG")], "k long, v string, st string")
    inc = spark.createDataFrame([(1, "a2", 10), (3, "c", 30), (None, "m", 0)], "k long, v string, seg int")
    out = upsert_sync_schema(target, inc, "k")
    assert out.columns == ["k", "v", "seg"]
    assert rows_of(out) == [(1, "a2", 10), (2, "b", None), (3, "c", 30), (None, "m", 0), (None, "n", None)]


def test_schema_append_keeps_target_columns(spark):
    target = spark.createDataFrame([(1, "a", "SP"), (2, "b", "RJ"), (None, "n", "MG")], "k long, v string, st string")
    inc = spark.createDataFrame([(1, "a2", 10), (3, "c", 30), (None, "m", 0)], "k long, v string, seg int")
    out = upsert_append_columns(target, inc, "k")
    assert out.columns == ["k", "v", "st", "seg"]
    assert rows_of(out) == [(1, "a2", "SP", 10), (2, "b", "RJ", None), (3, "c", None, 30),
                            (None, "m", None, 0), (None, "n", "MG", None)]


def test_merges_keep_columns_that_appear_later(spark):
    target = feed(spark, [(1, "a", ts("2024-03-01"), "f", 0), (2, "b", ts("2024-03-01"), "f", 1)])
    more = spark.createDataFrame([(1, "c", ts("2024-03-02"), "g", 0, 7)], FEED + ", extra int")
    for merged in (merge_newest(target, more, "k"), incremental_merge(more, target, "k"), upsert_append_columns(target, more, "k")):
        assert rows_of(merged.select("k", "v", "extra")) == [(1, "c", 7), (2, "b", None)]
    with pytest.raises(ValueError, match="extra"):
        upsert(target, more, "k")
