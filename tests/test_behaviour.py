"""Behaviour before each event against a plain loop, with ties, edges of the look-back times and NULLs."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerline.operators.behaviour import event_features
from tests.rows import money

START = dt.datetime(2024, 3, 1)
SCHEMA = "id long, card long, at timestamp_ntz, amount decimal(18,2), shop string"


def _expected(rows):
    out = {}
    for i, card, at, amount, shop in rows:
        if i is None or card is None or at is None:
            continue
        past = [r for r in rows if r[0] is not None and r[1] == card and r[2] is not None and r[2] < at]
        recent = [r for r in past if at - r[2] <= dt.timedelta(hours=24)]
        usual = [r[3] for r in past if at - r[2] <= dt.timedelta(days=30) and r[3] is not None]
        spent = [r[3] for r in recent if r[3] is not None]
        mean = float(sum(usual)) / len(usual) if usual else None
        out[i] = (len(recent), sum(spent, Decimal(0)) if spent else None, mean,
                  float(amount) / mean if mean and amount is not None else None,
                  (at - max(r[2] for r in past)).total_seconds() if past else None,
                  None if shop is None else all(r[4] != shop for r in past))
    return out


def test_features_match_a_plain_loop(spark):
    rng = random.Random(3)
    rows = []
    for k in range(500):
        hours = rng.choice([rng.randrange(1500), 24 * rng.randrange(60), 720])
        at = START + dt.timedelta(hours=hours, microseconds=rng.choice([0, 0, 1]))
        rows.append((None if k % 97 == 0 else k, rng.choice([1, 1, 1, 2, None]), None if k % 89 == 0 else at,
                     money(rng.choice([None, 0, 1.25, 900])), rng.choice([None, "", "a", "A", "b", f"shop {k % 40}"])))
    found = event_features(spark.createDataFrame(rows, SCHEMA), "id", "card", "at", "amount", "shop").collect()
    expected = _expected(rows)
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r[3:]) == pytest.approx(expected[r["id"]]), r


def test_no_events(spark):
    assert event_features(spark.createDataFrame([], SCHEMA), "id", "card", "at", "amount", "shop").collect() == []
