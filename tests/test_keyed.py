"""State split by key: only touched buckets are rewritten, and retried batches change nothing."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.merge import upsert
from ledgerline.session import new_run_folder
from ledgerline.sources import keyed
from ledgerline.sources.keyed import KeyedTable, replace_keys
from ledgerline.sources.store import write_new_text
from tests.rows import rows_of


def _upsert(old, new):
    return new if old is None else upsert(old, new, "id")


def test_a_one_key_batch_leaves_other_files(spark):
    table = KeyedTable(spark, new_run_folder(spark, "keyed"), "id", spread=["v"], buckets=8)
    assert table.latest() is None
    table.advance(spark.range(100).select("id", F.lit("a").alias("v")), _upsert, "s", 1)
    before = table.state()["folders"]
    table.advance(spark.createDataFrame([(7, "b")], "id long, v string"), _upsert, "s", 2)
    after = table.state()["folders"]
    assert sum(before[b] != after[b] for b in before) == 1 and len(before) == 8
    assert rows_of(table.latest()) == [(i, "b" if i == 7 else "a") for i in range(100)]


def test_batches_of_two_sources_and_retries(spark):
    table = KeyedTable(spark, new_run_folder(spark, "keyed"), "id", spread=["v"], buckets=4)
    rows = {k: spark.createDataFrame([(k, "x"), (None, f"n{k}")], "id long, v string") for k in (1, 2, 3)}
    for source, batch, k in (("a", 0, 1), ("b", 0, 2), ("a", 0, 3), ("b", 0, 3), ("a", 1, 3)):
        table.advance(rows[k], _upsert, source, batch)
    assert rows_of(table.latest()) == [(1, "x"), (2, "x"), (3, "x"), (None, "n1"), (None, "n2"), (None, "n3")]
    assert table.last_batch("a") == 1 and table.last_batch("c") is None


def test_columns_are_added_in_place_and_dropped_everywhere(spark):
    table = KeyedTable(spark, new_run_folder(spark, "keyed"), "id", buckets=4)
    table.advance(spark.range(20).select("id", F.lit("a").alias("v")), _upsert)
    one = spark.createDataFrame([(3, "b", 1.5)], "id long, v string, w double")
    table.advance(one, lambda old, new: old.where("id <> 3").withColumn("w", F.lit(None).cast("double")).unionByName(new))
    assert rows_of(table.latest()) == [(i, "b", 1.5) if i == 3 else (i, "a", None) for i in range(20)]
    table.advance(one, lambda old, new: old.drop("v"))
    assert table.latest().columns == ["id", "w"] and table.latest().count() == 20
    table.advance(one, lambda old, new: old.where("false"))
    assert 0 < table.latest().count() < 20


def test_a_version_is_never_overwritten(spark):
    path = f"{new_run_folder(spark, 'text')}/1.json"
    write_new_text(spark, path, "é")
    with pytest.raises(FileExistsError):
        write_new_text(spark, path, "other")


def test_rows_that_stay_are_copied_without_a_shuffle_until_files_are_small(spark, monkeypatch):
    table = KeyedTable(spark, new_run_folder(spark, "keyed"), "id", buckets=2)
    table.advance(spark.range(100).select("id", F.lit("a").alias("v")), _upsert)
    new = spark.createDataFrame([(7, "b"), (200, "b")], "id long, v string")

    def replaced(old, keys):
        rows = replace_keys(old, keys, "id", keys)
        plans.append(table._laid_out((rows[0], None))._jdf.queryExecution().executedPlan().toString())
        return rows

    for size, files in ((0, 4), (1 << 20, 2)):
        plans = []
        monkeypatch.setattr(keyed, "SMALL_FILE", size)
        assert rows_of(table.advance(new, replaced)) == [(i, "b" if i == 7 else "a") for i in range(100)] + [(200, "b")]
        assert ("REBALANCE" in plans[0]) == (size > 0)
        assert len(table.latest().inputFiles()) <= files
