"""Withdrawing a run date's files and putting them back, on built rows."""

import datetime as dt

from ledgerline import schemas
from ledgerline.plans import withdrawing as D
from tests.rows import money, rows_of, ts

EARLY, BAD, LATE = (f"landing/t/dt={day}/data_1.parquet" for day in ("20240401", "20240420", "20240501"))
LANDED = {EARLY: ts("2024-04-01"), BAD: ts("2024-04-20"), LATE: ts("2024-05-01")}


def _feeds(spark):
    def txn(key, card, amount, day, file, row):
        return (key, card, "m", money(amount), "BRL", "approved", dt.datetime(2024, 4, day), LANDED[file], file, row)

    txns = [txn(1, 1, 5, 2, EARLY, 0), txn(1, 1, 6, 2, BAD, 0), txn(2, 1, 7, 25, EARLY, 1), txn(3, 2, 8, 19, BAD, 1),
            txn(None, 1, 9, 25, EARLY, 2), txn(None, 1, 9, 26, BAD, 2), txn(4, 2, 1, 3, EARLY, 3)]
    cards = [(1, owner, "4111", "active", money(10), money(10), LANDED[file], file, 0) for owner, file in ((1, EARLY), (2, BAD))]
    people = [(k, f"name {k}", None, None, None, None, None, LANDED[file], file, k) for k, file in ((1, EARLY), (1, BAD), (2, LATE))]
    return {"transactions": spark.createDataFrame(txns, schemas.BRONZE_TXNS), "cards": spark.createDataFrame(cards, schemas.BRONZE_CARDS),
            "customers": spark.createDataFrame(people, schemas.BRONZE_CUSTOMERS)}


def test_withdrawn_files_leave_no_trace_and_can_be_put_back(spark, tmp_path):
    layers = D.warehouse_layers(spark, str(tmp_path))
    D.rework(layers, _feeds(spark), landed=True)
    before = {name: rows_of(table.latest()) for name, table in layers.items()}
    bad = D.landed_on(layers, "20240420")

    changed = rows_of(D.withdraw(layers, "20240420"))
    assert changed == [
        (1, "changed", 1, 1, "approved", "approved", money(6), money(5)),   # back to what had been overwritten
        (2, "changed", 2, 1, "approved", "approved", money(7), money(7)),   # its card has the former owner again
        (3, "removed", None, None, "approved", None, money(8), None)]
    for name, table in layers.items():
        if "_file" in table.latest().columns:
            assert table.latest().where(f"_file = '{BAD}'").count() == 0, name
    assert {r.transaction_id for r in layers["fact"].latest().collect()} == {1, 2, 4, None}
    assert D.withdraw(layers, "20240420").collect() == []

    D.rework(layers, bad, landed=True)
    assert {name: rows_of(table.latest()) for name, table in layers.items()} == before
