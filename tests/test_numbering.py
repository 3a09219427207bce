from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_held, number_sorted


def test_sorted_rows_are_numbered_without_gaps(spark):
    rows = spark.range(1000, numPartitions=7).select((F.col("id") * 37 % 500).alias("x"), "id")
    out = number_sorted(rows, ["x", "id"], "n", start=5).collect()
    assert [(r.x, r.id) for r in sorted(out, key=lambda r: r.n)] == sorted((i * 37 % 500, i) for i in range(1000))
    assert sorted(r.n for r in out) == list(range(5, 1005))
    assert number_sorted(rows.limit(0), ["x"], "n").collect() == []


def test_each_group_is_numbered_by_itself(spark):
    rows = spark.range(300, numPartitions=5).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), "id")
    out = number_held(rows.sortWithinPartitions("g", "id"), "n", within="g").collect()
    for g in (None, 1, 2):
        own = sorted((r.n, r.id) for r in out if r.g == g)
        assert [n for n, _ in own] == list(range(100)) and [i for _, i in own] == sorted(i for _, i in own)
