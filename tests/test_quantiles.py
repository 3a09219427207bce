"""Exact percentiles per group against sorting every group in Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import exact_percentile


def brute(values, p, interpolate):
    v = sorted(values)
    pos = p * (len(v) - 1)
    k = math.floor(pos)
    if not interpolate:
        return v[k]
    hi = v[min(k + 1, len(v) - 1)]
    return v[k] + (pos - k) * (hi - v[k])


@pytest.mark.parametrize("accuracy", [1, 20, 10_000])
@pytest.mark.parametrize("interpolate", [True, False])
def test_exact_percentile_matches_sorting(spark, accuracy, interpolate):
    rng = random.Random(11)
    rows = [("hot", float(rng.randrange(500))) for _ in range(3000)]      # one group holds most rows
    rows += [("small", float(x)) for x in (5, 1, 3, 3, 9)]
    rows += [("one", 42.0), ("nulls", None), ("nulls", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for p in (0.0, 0.5, 0.95, 1.0):
        got = {r["g"]: r["_p"] for r in
               exact_percentile(df, ["g"], "v", p, accuracy, interpolate,
                                extra={"n": F.count("v")})
               .collect()}
        groups = {}
        for g, v in rows:
            if v is not None:
                groups.setdefault(g, []).append(v)
        assert set(got) == set(groups)
        for g, values in groups.items():
            assert got[g] == pytest.approx(brute(values, p, interpolate)), (g, p)


def test_exact_percentile_of_whole_frame(spark):
    values = [float(x) for x in range(1, 101)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_percentile(df, [], "v", 0.95, accuracy=5).collect()
    assert len(got) == 1 and got[0]["_p"] == pytest.approx(brute(values, 0.95, True))


def test_sketch_quantiles_stay_within_their_rank_error(spark):
    import datetime as dt

    from ledgerline.operators.health import lag_quantiles_approx
    rng = random.Random(5)
    base = dt.datetime(2024, 3, 1, 12)
    rows = [(base - dt.timedelta(seconds=rng.randrange(1, 5000)), base) for _ in range(2000)]
    rows += [(base + dt.timedelta(seconds=30), base), (None, base), (base, None)]   # negative lag, unknown times
    df = spark.createDataFrame(rows, "event_ts timestamp_ntz, landed_at timestamp_ntz")
    accuracy = 100
    got = lag_quantiles_approx(df, (0.5, 0.95, 0.99), accuracy).collect()
    lags = sorted((t - e).total_seconds() for e, t in rows if e is not None and t is not None)
    n = len(lags)
    assert len(got) == 1 and got[0]["row_count"] == n
    for q, name in ((0.5, "p50_lag_s"), (0.95, "p95_lag_s"), (0.99, "p99_lag_s")):
        value = got[0][name]
        below = sum(v < value for v in lags)
        upto = sum(v <= value for v in lags)
        target = q * n
        assert below - n / accuracy - 1 <= target <= upto + n / accuracy + 1, (name, value)
