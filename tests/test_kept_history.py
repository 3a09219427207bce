"""Histories and the daily fact end alike whether they were kept up in steps or built at once."""

import datetime as dt
import os
import shutil

import pytest

from ledgerline.plans import warehouse as W
from tests.rows import rows_of


@pytest.mark.parametrize("job,steps", [
    (W.snapshot_customers, [dt.datetime(2024, 3, 20), dt.datetime(2024, 4, 10)]),
    (W.snapshot_cards, [dt.datetime(2024, 4, 1)]),
    (W.snapshot_hard_deletes, [dt.datetime(2024, 3, 12), dt.datetime(2024, 4, 10)]),
    (W.fct_transactions_incremental, [dt.datetime(2024, 3, 15), dt.datetime(2024, 4, 20)]),
])
def test_steps_end_where_one_run_does(spark, data_root, tmp_path, job, steps):
    at_once = os.path.join(data_root, "odd")
    in_steps = str(tmp_path / "same-tables")
    shutil.copytree(at_once, in_steps)
    sizes = [job(spark, in_steps, step).count() for step in steps]
    assert rows_of(job(spark, in_steps)) == rows_of(job(spark, at_once))
    assert 0 < sizes[0] < job(spark, in_steps).count()
