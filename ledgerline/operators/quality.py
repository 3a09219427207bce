"""Data-quality checks returning one result row per check.

Checks on one table are folded into a single aggregation (one scan), then
unpivoted into ``(table_name, check_name, column_name, observed, passed)``.
Uniqueness needs its own keyed aggregation. A NULL predicate is not a
failure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import email_is_valid
from ledgerline.functions.timeexpr import ts_literal

# Roles allowed to see high-value transactions.
HIGH_VALUE_ROLES = ("PCI_READER", "ACCOUNTADMIN")
HIGH_VALUE_LIMIT = 10000
RESULT_COLUMNS = ["table_name", "check_name", "column_name", "observed", "passed"]


@dataclass(frozen=True)
class Check:
    """One scalar check: ``observed`` is an aggregate; ``passes`` judges it."""
    check_name: str
    column_name: str | None
    observed: Column
    passes: Column | None = None  # expression over column "observed"; default observed == 0


def not_null(col: str) -> Check:
    return Check("not_null", col, F.count_if(F.col(col).isNull()))


def missing_count(col: str) -> Check:
    return Check("missing_count", col, F.count_if(F.col(col).isNull()))


def accepted_values(col: str, values: Sequence) -> Check:
    return Check("accepted_values", col,
                 F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(list(values))))


def row_count() -> Check:
    return Check("row_count", None, F.count(F.lit(1)), F.col("observed") > 0)


def freshness(col: str, now: dt.datetime, max_age_s: int = 86400) -> Check:
    age = F.timestamp_diff("SECOND", F.max(col), ts_literal(now))
    return Check("freshness", col, age, F.col("observed") < max_age_s)


def high_value_requires_pci_role(col: str, role: str, limit: int = HIGH_VALUE_LIMIT) -> Check:
    failing = F.count_if(F.col(col) > F.lit(limit)) if role not in HIGH_VALUE_ROLES else F.lit(0)
    return Check("high_value_requires_pci_role", col, failing)


def valid_email_format(col: str) -> Check:
    return Check("valid_email_format", col,
                 F.count_if(F.col(col).isNotNull() & ~email_is_valid(col)))


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate scalar checks over one table in a single aggregation."""
    agg = df.agg(*[c.observed.cast("bigint").alias(f"_c{i}") for i, c in enumerate(checks)])
    rows = [F.struct(F.lit(i).alias("_i"), F.lit(table_name).alias("table_name"),
                     F.lit(c.check_name).alias("check_name"),
                     F.lit(c.column_name).cast("string").alias("column_name"),
                     F.col(f"_c{i}").alias("observed")) for i, c in enumerate(checks)]
    exploded = agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    verdict = F.lit(False)
    for i, c in enumerate(checks):
        passes = c.passes if c.passes is not None else (F.col("observed") == 0)
        verdict = F.when(F.col("_i") == i, F.coalesce(passes, F.lit(False))).otherwise(verdict)
    return exploded.select("table_name", "check_name", "column_name", "observed",
                           verdict.alias("passed"))


def duplicated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys occurring more than once, with their number of rows."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def unique_check(df: DataFrame, table_name: str, key: str, check_name: str = "unique") -> DataFrame:
    """Number of distinct non-NULL keys that repeat; passes at 0."""
    dup = duplicated_keys(df, key).agg(F.count(F.lit(1)).cast("bigint").alias("observed"))
    return dup.select(F.lit(table_name).alias("table_name"), F.lit(check_name).alias("check_name"),
                      F.lit(key).alias("column_name"), "observed",
                      (F.col("observed") == 0).alias("passed"))


def foreign_key_orphans(child: DataFrame, parent: DataFrame, child_key: str, ref: str,
                        parent_key: str, child_table: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key.

    The distinct references are anti-joined to the distinct parent keys
    (both small after reduction), then the orphan references are semi-joined
    back onto the child, so a reference shared by many children is never
    shuffled as a group.
    """
    from ledgerline.operators.skew import semi_join
    refs = child.where(F.col(ref).isNotNull()).select(F.col(ref).alias("_ref")).distinct()
    parents = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_ref")).distinct()
    orphan_refs = refs.join(parents, "_ref", "left_anti").withColumnRenamed("_ref", ref)
    orphans = semi_join(child.where(F.col(ref).isNotNull()), orphan_refs, ref)
    return orphans.select(F.lit(child_table).alias("child_table"),
                          F.col(child_key).cast("bigint").alias("child_id"),
                          F.col(ref).cast("bigint").alias("parent_id"))


@dataclass(frozen=True)
class ColumnRule:
    column: str
    rule: str           # "not_null" or "max_length"
    max_length: int | None = None


def column_contract(df: DataFrame, table_name: str, rules: Sequence[ColumnRule]) -> DataFrame:
    """Required columns and maximum text lengths (in characters), in one scan."""
    def failing(r: ColumnRule) -> Column:
        if r.rule == "not_null":
            return F.count_if(F.col(r.column).isNull())
        return F.count_if(F.col(r.column).isNotNull() & (F.length(r.column) > F.lit(r.max_length)))

    agg = df.agg(*[failing(r).cast("bigint").alias(f"_r{i}") for i, r in enumerate(rules)])
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(r.column).alias("column_name"),
                     F.lit(r.rule).alias("rule"), F.lit(r.max_length).cast("int").alias("max_length"),
                     F.col(f"_r{i}").alias("failing_rows")) for i, r in enumerate(rules)]
    return (agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .withColumn("passed", F.col("failing_rows") == 0))
