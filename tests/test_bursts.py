"""Bursts on built rows: any split of the feed into batches ends alike, with late, moved and replaced transactions."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerline import schemas
from ledgerline.streaming.burst_stream import run_burst_stream
from tests.rows import money, rows_of

START, NOW = dt.datetime(2024, 3, 1), dt.datetime(2024, 6, 1)


def _feed():
    rng = random.Random(8)
    rows = []
    for k in range(400):
        minutes = rng.choice([rng.randrange(2000), 350 + rng.randrange(30), 360])  # a slot ends at minute 360
        card = rng.choice([1, 1, 1, 2, 3, None])
        event = None if rng.random() < .03 else START + dt.timedelta(minutes=minutes, seconds=rng.choice([0, 0, 30]))
        rows.append((rng.choice([None, *range(250)]), card, "m", money(rng.choice([None, 1, 2.5])), "BRL", "approved", event,
                     START + dt.timedelta(days=40, minutes=k // 3), "f", k))
    return rows


def _expected(rows):
    latest, keyless = {}, []
    for r in rows:
        if r[0] is None:
            keyless.append(r)
        elif r[0] not in latest or r[7:] > latest[r[0]][7:]:
            latest[r[0]] = r
    cards, out = defaultdict(list), []
    for r in [*latest.values(), *keyless]:
        if r[1] is not None and r[6] is not None:
            cards[r[1]].append((r[6], r[3]))
    for card, events in cards.items():
        run = []
        for event in [*sorted(events, key=lambda e: e[0]), (dt.datetime.max, None)]:
            if run and event[0] - run[-1][0] > dt.timedelta(minutes=10):
                if len(run) > 1:
                    known = [a for _, a in run if a is not None]
                    out.append((card, run[0][0], run[-1][0], len(run), sum(known) if known else None))
                run = []
            run.append(event)
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("batches", [1, 4])
def test_any_split_gives_the_same_bursts(spark, tmp_path, batches):
    rows = _feed()
    source = str(tmp_path / "feed")
    found = None
    for k in range(batches):
        part = rows[k::batches] if batches > 1 else rows
        spark.createDataFrame(part, schemas.BRONZE_TXNS).coalesce(1).write.mode("append").parquet(source)
        found = run_burst_stream(spark, source, schemas.BRONZE_TXNS, str(tmp_path / "state"), str(tmp_path / "checkpoint"), NOW)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == _expected(rows)
    again = run_burst_stream(spark, source, schemas.BRONZE_TXNS, str(tmp_path / "state"), str(tmp_path / "checkpoint"), NOW)
    assert rows_of(again) == rows_of(found)
