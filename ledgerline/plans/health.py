"""Pipeline health jobs over the bronze feeds and the workflow's task-attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import health
from ledgerline.plans.warehouse import REPORT_NOW
from ledgerline.sources.tables import read_table


def cdc_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lag per landing date: rows, mean, exact 95th percentile, maximum."""
    out = health.lag_by_landing_date(read_table(spark, data_dir, "bronze_txns"), 0.95)
    return out.select("landed_date", "row_count", "avg_lag_s",
                      out["p_lag_s"].alias("p95_lag_s"), "max_lag_s")


def cdc_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median, 95th and 99th percentile of landing lag per landing date."""
    return health.lag_quantiles_approx(read_table(spark, data_dir, "bronze_txns"))


def freshness_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, newest landing, its age and an alert flag per bronze table."""
    names = ["bronze_txns", "bronze_cards", "bronze_customers"]
    return health.table_freshness({n: read_table(spark, data_dir, n) for n in names}, REPORT_NOW)


def queue_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait between queueing and start per workflow and task."""
    return health.queue_time(read_table(spark, data_dir, "run_log"))


def merge_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of finished merge attempts that failed, per workflow."""
    return health.merge_error_rate(read_table(spark, data_dir, "run_log"))


def compute_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run seconds per layer and day."""
    return health.compute_consumption(read_table(spark, data_dir, "run_log"))


def failures_by_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts per workflow."""
    return health.failures_by_workflow(read_table(spark, data_dir, "run_log"))


def workflow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome, retries, duration and overlaps of every workflow run."""
    return health.workflow_runs(read_table(spark, data_dir, "run_log"))
