"""Sharding by a weighted hash tree: shares follow the weights, and growth moves rows only where weights change."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.sharding import Shard, assign_shards, even_shards, number_in_shard, with_new_shard


def _moves(spark, before, after, n=20000):
    docs = assign_shards(assign_shards(spark.range(n).withColumnRenamed("id", "doc_id"), before), after, shard="then")
    return Counter((r.shard, r.then) for r in docs.collect())


def test_a_new_shard_takes_rows_only_into_itself(spark):
    eight = even_shards(8)
    moves = _moves(spark, eight, with_new_shard(eight))
    before, after = Counter(), Counter()
    for (a, b), n in moves.items():
        assert a == b or b == 8
        before[a] += n
        after[b] += n
    assert all(abs(before[k] - 20000 / 8) < 250 for k in range(8)) and all(abs(after[k] - 20000 / 9) < 250 for k in range(9))


def test_a_changed_weight_moves_rows_only_on_its_way(spark):
    shards = even_shards(8)
    heavier = tuple(Shard(s.shard, s.region, s.rack, 3.0 if s.shard == 1 else 1.0) for s in shards)
    moves = _moves(spark, shards, heavier)
    region = {s.shard: s.region for s in shards}
    for a, b in moves:
        assert a == b or region[b] == region[1]
    assert abs(sum(n for (_, b), n in moves.items() if b == 1) - 20000 * 3 / 10) < 400
    assert sum(n for (_, b), n in _moves(spark, shards, (*shards[:7], Shard(7, shards[7].region, shards[7].rack, 0.0))).items() if b == 7) == 0


def test_slots_are_gapless_with_odd_rows(spark):
    ids = [None, None, 5, 5, *range(100)]
    docs = spark.createDataFrame([(i, "clash") for i in ids], "doc_id long, name string").repartition(4)
    out = number_in_shard(assign_shards(docs, even_shards(8))).collect()
    assert len(out) == len(ids) and out[0].name == "clash"
    for shard in {r.shard for r in out}:
        own = sorted(r.slot for r in out if r.shard == shard)
        assert own == list(range(len(own)))
    assert len({r.shard for r in out if r.doc_id is None}) == 1
    assert number_in_shard(assign_shards(docs.limit(0), even_shards(8))).collect() == []
    with pytest.raises(ValueError):
        docs.select(F.lit(1)).transform(lambda d: assign_shards(d, ()))
