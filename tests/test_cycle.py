"""The scheduled cycle: layers end where a one-shot build ends, and retries change nothing."""

import os

from ledgerline.plans import warehouse as W
from ledgerline.session import new_run_folder
from ledgerline.sources.tables import read_table
from ledgerline.streaming.cycle import WarehouseState, batch_between, run_cycle
from tests.rows import rows_of


def test_cycles_match_one_shot_build_and_retries_are_no_ops(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    feeds = {e: read_table(spark, data_dir, W.ENTITIES[e][0]) for e in W.ENTITIES}
    state = WarehouseState(spark, new_run_folder(spark, "cycle-test"))
    previous, reports = None, []
    for i, run_at in enumerate(W.CYCLE_RUNS, start=1):
        last = i == len(W.CYCLE_RUNS)
        batch = {e: batch_between(f, previous, None if last else run_at, include_unknown=last)
                 for e, f in feeds.items()}
        reports.append(run_cycle(spark, state, batch, run_at, i))
        previous = run_at

    for entity, (_, key, _) in W.ENTITIES.items():
        expected = rows_of(W.curated(feeds[entity], key, W.REPORT_NOW))
        assert rows_of(state.table(f"curated_{entity}").latest()) == expected, entity
        assert rows_of(state.table(f"stg_{entity}").latest()) == expected, entity

    assert all(r.count() == 21 for r in reports)
    fact_before = rows_of(state.table("fct_transactions").latest())
    again = run_cycle(spark, state, batch, W.CYCLE_RUNS[-1], len(W.CYCLE_RUNS))
    assert rows_of(again) == rows_of(reports[-1])
    assert rows_of(state.table("fct_transactions").latest()) == fact_before
