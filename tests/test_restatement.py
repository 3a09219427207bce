"""Restated totals on built rows."""

import datetime as dt

from ledgerline import schemas
from ledgerline.operators.restatement import restated_totals
from tests.rows import money, rows_of, ts

MARCH = dt.date(2024, 3, 1)


def _row(key, amount, status, event, landed, row):
    return (key, 1, "m", money(amount), "BRL", status, event and ts(event), landed and ts(landed), "f", row)


def test_later_landings_restate_and_move_a_day(spark):
    rows = [
        _row(1, 10, "approved", "2024-03-01 10:00", "2024-03-01 23:59", 0),
        _row(1, 12, "approved", "2024-03-01 10:00", "2024-03-05 00:00", 1),    # restated
        _row(2, None, "Approved", "2024-03-01 11:00", "2024-03-05 08:00", 2),  # adds to the count alone
        _row(1, 12, "approved", "2024-03-01 10:00", "2024-03-06 00:00", 3),    # changes nothing
        _row(1, 12, "approved", "2024-03-02 10:00", "2024-03-07 00:00", 4),    # moves to another day
        _row(2, None, None, None, "2024-03-08 00:00", 5),                      # leaves its day empty
        _row(None, 99, "approved", "2024-03-01 10:00", "2024-03-01 12:00", 6),
        _row(3, 99, "approved", "2024-03-01 10:00", None, 7),
    ]
    found = rows_of(restated_totals(spark.createDataFrame(rows, schemas.BRONZE_TXNS)))
    day = dt.timedelta(days=1)
    assert found == [
        (MARCH, MARCH, 1, money(10), money(10), money(10)),
        (MARCH, MARCH + 4 * day, 2, money(12), money(12), money(2)),
        (MARCH, MARCH + 6 * day, 1, None, None, money(-12)),
        (MARCH, MARCH + 7 * day, 0, None, None, money(0)),
        (MARCH + day, MARCH + 6 * day, 1, money(12), money(12), money(12)),
    ]
