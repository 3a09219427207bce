"""Scores by rank against counting smaller values, with ties and few rows."""

import random

import pytest

from ledgerline.operators.ranking import rank_score


@pytest.mark.parametrize("count", [1, 2, 4, 5, 137])
def test_score_counts_smaller_values(spark, count):
    rng = random.Random(count)
    values = [rng.choice([1, 1, 1, rng.randrange(50)]) for _ in range(count)]
    rows = spark.createDataFrame(list(enumerate(values)), "k long, v long")
    found = {r.k: r.s for r in rows.select("k", rank_score(rows, "v", "k").alias("s")).collect()}
    assert found == {k: 1 + 5 * sum(x < v for x in values) // count for k, v in enumerate(values)}


def test_no_rows(spark):
    rows = spark.createDataFrame([], "k long, v long")
    assert rows.select(rank_score(rows, "v", "k")).collect() == []
