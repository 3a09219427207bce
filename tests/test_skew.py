"""Size-checked lookups and semi joins: the salted path equals the broadcast path."""

from ledgerline.operators.skew import hot_keys, lookup_join, semi_join
from tests.rows import rows_of

FACTS = "id long, merchant string, amount long"
CODES = "merchant string, mcc string"


def facts(spark):
    # One merchant holds most rows; NULL and unknown merchants find no code.
    rows = [(i, "hot", i) for i in range(60)]
    rows += [(100, "cold", 1), (101, None, 2), (102, "unknown", 3), (103, "cold", None)]
    return spark.createDataFrame(rows, FACTS)


def codes(spark):
    return spark.createDataFrame([("hot", "5411"), ("cold", "5812"), ("idle", "5999")], CODES)


def test_hot_keys_are_bounded_by_share(spark):
    assert hot_keys(facts(spark), "merchant", 0.5) == ["hot"]
    assert hot_keys(facts(spark), "merchant", 0.99) == []


def test_salted_lookup_equals_broadcast_lookup(spark):
    fast = lookup_join(facts(spark), codes(spark), "merchant")
    salted = lookup_join(facts(spark), codes(spark), "merchant", max_rows=0, buckets=4, share=0.2)
    assert "_salt" in salted._jdf.queryExecution().analyzed().toString()
    assert salted.columns == fast.columns
    assert rows_of(salted) == rows_of(fast)
    assert len(rows_of(salted)) == 64


def test_semi_and_anti_join_keep_column_order_and_ignore_null_keys(spark):
    keys = spark.createDataFrame([("hot",), (None,), ("hot",)], "merchant string")
    kept = semi_join(facts(spark), keys, "merchant")
    dropped = semi_join(facts(spark), keys, "merchant", anti=True)
    assert kept.columns == ["id", "merchant", "amount"] == dropped.columns
    assert kept.count() == 60
    assert sorted(r["id"] for r in dropped.collect()) == [100, 101, 102, 103]


def test_copies_of_one_hot_row_spread_over_salt_buckets(spark):
    from pyspark.sql import functions as F

    from ledgerline.operators.skew import salt_probe
    copies = spark.createDataFrame([(1, "hot", 5)] * 200, FACTS)   # one row repeated
    salted = salt_probe(copies, "merchant", ["hot"], buckets=8)
    assert salted.select(F.countDistinct("_salt")).first()[0] > 1
    assert lookup_join(copies, codes(spark), "merchant", max_rows=0, buckets=8, share=0.2).count() == 200

