"""Pipeline health metrics: landing lag, freshness, and task-attempt statistics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timeexpr import seconds_between, ts_literal
from ledgerline.operators.quantiles import SKETCH_ACCURACY, exact_percentile


def landing_lag(bronze: DataFrame, event_ts: str = "event_ts", landed_at: str = "landed_at") -> DataFrame:
    """Rows with both times known, with ``lag_s`` and the landing date."""
    return (bronze.where(F.col(event_ts).isNotNull() & F.col(landed_at).isNotNull())
            .select(F.to_date(landed_at).alias("landed_date"),
                    seconds_between(event_ts, landed_at).alias("lag_s")))


def lag_by_landing_date(bronze: DataFrame, p: float = 0.95) -> DataFrame:
    """Row count, mean, exact continuous percentile and maximum of landing lag per date."""
    lags = landing_lag(bronze)
    out = exact_percentile(lags, ["landed_date"], "lag_s", p, extra={
        "row_count": F.count(F.lit(1)).cast("bigint"), "avg_lag_s": F.avg("lag_s"),
        "max_lag_s": F.max("lag_s")})
    return out.select("landed_date", "row_count", "avg_lag_s", "max_lag_s", F.col("_p").alias("p_lag_s"))


def lag_quantiles_approx(bronze: DataFrame, qs: Sequence[float] = (0.5, 0.95, 0.99),
                         accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Row count and sketch-based lag quantiles per landing date (rank error 1 / accuracy)."""
    lags = landing_lag(bronze)
    agg = lags.groupBy("landed_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.percentile_approx("lag_s", list(qs), accuracy).alias("_q"))
    return agg.select("landed_date", "row_count",
                      *[F.col("_q")[i].alias(f"p{round(q * 100):d}_lag_s") for i, q in enumerate(qs)])


def table_freshness(tables: dict[str, DataFrame], now: dt.datetime, max_age_minutes: int = 60,
                    col: str = "landed_at") -> DataFrame:
    """Rows, newest landing and its age per table; alert when older than the limit or unknown."""
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                     F.max(col).alias("newest_landed_at")).select(F.lit(name).alias("table_name"), "*")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("newest_landed_at"), ts_literal(now))
                  / F.lit(60_000_000)).cast("bigint")
    return out.select("table_name", "row_count", "newest_landed_at", age.alias("age_minutes"),
                      (F.col("newest_landed_at").isNull() | (age > max_age_minutes)).alias("alert"))


def queue_time(run_log: DataFrame, by: Sequence[str] = ("dag_id", "task_id")) -> DataFrame:
    """Attempts, mean and maximum wait between queueing and start."""
    started = run_log.where(F.col("started_at").isNotNull()) \
        .withColumn("_wait", seconds_between("queued_at", "started_at"))
    return started.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("attempts"),
                                    F.avg("_wait").alias("avg_wait_s"), F.max("_wait").alias("max_wait_s"))


def merge_error_rate(run_log: DataFrame, task: str = "merge_tables") -> DataFrame:
    """Finished merge attempts, failures and their share per workflow."""
    finished = run_log.where((F.col("task_id") == task) & F.col("state").isin("success", "failed"))
    agg = finished.groupBy("dag_id").agg(F.count(F.lit(1)).cast("bigint").alias("attempts"),
                                         F.count_if(F.col("state") == "failed").cast("bigint").alias("failed"))
    return agg.withColumn("error_rate", F.col("failed").cast("double") / F.col("attempts").cast("double"))


def compute_consumption(run_log: DataFrame) -> DataFrame:
    """Attempts and run seconds per layer and start day, from attempts that started and ended."""
    done = run_log.where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    return done.groupBy("layer", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.sum(seconds_between("started_at", "ended_at")).alias("run_seconds"))


def failures_by_workflow(run_log: DataFrame) -> DataFrame:
    """Attempts, failures, upstream-failed skips and runs with any failure per workflow."""
    failed = F.col("state") == "failed"
    return run_log.groupBy("dag_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(failed).cast("bigint").alias("failed"),
        F.count_if(F.col("state") == "upstream_failed").cast("bigint").alias("upstream_failed"),
        F.count_distinct(F.when(failed, F.col("run_id"))).cast("bigint").alias("failed_runs"))


def workflow_runs(run_log: DataFrame, max_seconds: int = 1800) -> DataFrame:
    """One row per workflow run: outcome, retries, duration, and whether it ran late or into another run.

    Runs of a workflow are sorted by when they were queued; a run overlaps another
    exactly when the next one, or one queued at the same moment, was queued before it ended.
    """
    tasks = run_log.groupBy("dag_id", "run_id", "task_id").agg(
        F.max_by("state", F.struct("try_number", "attempt_id")).alias("state"), F.count_if(F.col("try_number") > 1).alias("retries"),
        F.min("queued_at").alias("queued_at"), F.max("ended_at").alias("ended_at"))
    runs = tasks.groupBy("dag_id", "run_id").agg(
        F.count("*").alias("tasks"), F.sum("retries").alias("retries"),
        F.when(F.bool_or(F.col("state") == "running"), "running").when(F.bool_and(F.col("state") == "success"), "success")
        .otherwise("failed").alias("outcome"), F.min("queued_at").alias("queued_at"), F.max("ended_at").alias("_ended"))
    runs = runs.withColumn("ended_at", F.when(F.col("outcome") != "running", F.col("_ended"))).drop("_ended")
    order = Window.partitionBy("dag_id").orderBy("queued_at")
    following, tied = F.lead("queued_at").over(order), F.lag("queued_at").over(order) == F.col("queued_at")
    meets = F.coalesce(following < F.col("ended_at"), F.lit(False)) | (F.coalesce(tied, F.lit(False)) & (F.col("queued_at") < F.col("ended_at")))
    duration = seconds_between("queued_at", "ended_at")
    return runs.withColumns({"duration_s": duration, "late": duration > max_seconds,
                             "overlaps": F.when(F.col("ended_at").isNotNull(), meets)})
