"""Reference SQL (DuckDB dialect) stating what a job returns, for tests.

Each ``sql/<job>.sql`` file reads the input tables by their names and
returns the rows the job of the same name must produce. A report built on
other jobs' outputs reads them by job name (``fct_transactions``,
``dim_cards_scd2``, ...); its SQL is returned with those jobs' own reference
SQL bound to the names.
"""

from __future__ import annotations

from importlib import resources

FACT, CARDS, CUSTOMERS = "fct_transactions", "dim_cards_scd2", "dim_customers_scd2"
CURATED = ("curated_customers", "curated_cards", "curated_transactions")

# Jobs whose reference SQL reads other jobs' outputs, and which ones.
READS_JOBS = {
    FACT: ("curated_transactions", CARDS),
    "customer_net_by_holder": (FACT,),
    **{job: (FACT,) for job in (
        "total_amount", "transaction_count", "average_ticket", "approved_amount", "approval_rate",
        "chargeback_amount", "net_amount", "reversal_rate", "daily_volume", "mcc_concentration",
        "landing_latency_min", "kpi_scorecard", "v_transactions_daily", "calendar_dim",
        "high_value_failed_rows")},
    **{job: (CUSTOMERS,) for job in ("active_customers", "email_format_failures", "rls_customer_state")},
    **{job: (CARDS,) for job in ("active_cards", "v_risk_exposure", "masked_card_count", "mask_card_number",
                                 "card_owner_history")},
    "duplicate_keys": ("curated_transactions", CARDS, CUSTOMERS),
    "orphan_rows": CURATED,
    "column_contract_check": CURATED,
    "reconciled_pct": ("curated_transactions", FACT),
    "fact_restatement_audit": ("fct_transactions_incremental", FACT),
    "rls_region_manager": (FACT, CUSTOMERS),
    "bi_dim_customers": (CUSTOMERS,),
    "bi_dim_cards": (CARDS, CUSTOMERS),
    "bi_fct_transactions": (FACT, CARDS, CUSTOMERS),
    "v_customers_portfolio": (CUSTOMERS, CARDS),
    "hash_diff_changes": ("snapshot_customers",),
    "dq_suite": ("stg_transactions", "stg_customers", "stg_cards", CUSTOMERS, CARDS, FACT),
    "utilized_credit": (FACT, CARDS),
    "avg_utilization_per_customer": (FACT, CUSTOMERS),
    "geo_rollup": (FACT, CUSTOMERS),
    "exposure_history": (CARDS,),
    "portfolio_scorecard": (FACT, CARDS, CUSTOMERS),
    "schema_change_rollout": ("curated_transactions", CARDS),
    "erase_customers": (CUSTOMERS,),
    "card_bursts": ("curated_transactions",),
    "merchant_matches": ("curated_transactions",),
    "transaction_features": ("curated_transactions",),
    "customer_rfm": (FACT,),
    "withdraw_landing": (FACT,),
    "linked_customers": (CARDS, CUSTOMERS),
    "star_report": ("bi_fct_transactions", "bi_dim_customers", "bi_dim_cards"),
}


def _read(job: str) -> str | None:
    path = resources.files("ledgerline.plans").joinpath("sql", f"{job}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def _needed(job: str) -> list[str]:
    """The jobs whose outputs ``job`` reads, each after those it reads itself."""
    return list(dict.fromkeys(n for name in READS_JOBS.get(job, ()) for n in (*_needed(name), name)))


def reference_sql(job: str) -> str | None:
    """The reference SQL of ``job``, or None when the job has none."""
    sql = _read(job)
    if sql is None or job not in READS_JOBS:
        return sql
    bound = ",\n".join(f"{name} AS (\n{_read(name)}\n)" for name in _needed(job))
    return f"WITH {bound}\nSELECT * FROM (\n{sql}\n)"


def reference_jobs() -> list[str]:
    """Names of all jobs that carry reference SQL."""
    folder = resources.files("ledgerline.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
