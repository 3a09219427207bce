"""Keyed upserts, high-water-mark increments and schema evolution on merge.

Plain Parquet has no row-level MERGE, so an upsert is a keyed anti join of
the target against the increment's keys plus a union of the increment. The
increment's keys are reduced to distinct values and broadcast when small, so
the (large) target is only scanned, never shuffled, in the common case.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.timeexpr import ts_literal
from ledgerline.operators.dedup import latest_per_key
from ledgerline.operators.skew import BROADCAST_MAX_ROWS, fits_broadcast, semi_join

# Mark used when the target exists but holds no rows.
EMPTY_TARGET_MARK = dt.datetime(1900, 1, 1)


def stamp_missing_time(df: DataFrame, col: str, now: dt.datetime) -> DataFrame:
    """Replace NULL ``col`` with the merge time ``now``."""
    return df.withColumn(col, F.coalesce(F.col(col), ts_literal(now)))


def merge_latest(feed: DataFrame, key: str, now: dt.datetime,
                 order: Sequence[str] = ("landed_at", "_file", "_row")) -> DataFrame:
    """Current-state table of a landed feed: the latest landed row per key.

    NULL ``landed_at`` becomes ``now``; per non-NULL key the greatest
    ``(landed_at, _file, _row)`` wins whole; NULL-key rows are all kept.
    Because the winner is a maximum, merging batches in any split gives the
    same state, and merging the same rows again changes nothing.
    """
    stamped = stamp_missing_time(feed, order[0], now)
    return latest_per_key(stamped, key, list(order))


def upsert(target: DataFrame, increment: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in ``increment``; insert the rest.

    The increment row wins whole (no per-column coalesce, no recency guard).
    NULL keys never match, so NULL-key increment rows are always inserted and
    NULL-key target rows always stay. ``increment`` must hold at most one row
    per non-NULL key (reduce it with ``latest_per_key`` first). Columns that the
    target lacks are an error; the two schema-evolving upserts take them.
    """
    unknown = [c for c in increment.columns if c not in target.columns]
    if unknown:
        raise ValueError(f"the target has no column {', '.join(unknown)}")
    increment = increment.select(*target.columns)
    kept = semi_join(target, increment, key, anti=True)
    return kept.unionByName(increment)


def high_water_mark(target: DataFrame | None, col: str = "landed_at"):
    """Largest ``col`` of the target; the 1900 mark when it is empty; None without target."""
    if target is None:
        return None
    value = target.agg(F.max(col)).first()[0]
    return EMPTY_TARGET_MARK if value is None else value


def high_water_mark_filter(source: DataFrame, target: DataFrame | None,
                           col: str = "landed_at") -> DataFrame:
    """Rows of ``source`` strictly newer than the target's high-water mark.

    No target means a first (full) build, so nothing is filtered. The mark is a
    single scalar, so the filter is pushed into the source scan.
    """
    mark = high_water_mark(target, col)
    if mark is None:
        return source
    return source.where(F.col(col) > ts_literal(mark))


def incremental_merge(source: DataFrame, target: DataFrame | None, key: str,
                      col: str = "landed_at") -> DataFrame:
    """First run: the whole source. Later runs: upsert the rows past the high-water mark.

    The target follows the source's schema (see ``upsert_sync_schema``).
    """
    if target is None:
        return source
    return upsert_sync_schema(target, high_water_mark_filter(source, target, col), key)


def sync_parts(target: DataFrame, increment: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """What ``upsert_sync_schema`` puts together: the target's rows that stay, and the increment."""
    inc_types = dict(increment.dtypes)
    projected = target.select(*[
        (F.col(c).cast(inc_types[c]) if c in target.columns else F.lit(None).cast(inc_types[c])).alias(c)
        for c in increment.columns])
    return semi_join(projected, increment, key, anti=True), increment


def upsert_sync_schema(target: DataFrame, increment: DataFrame, key: str) -> DataFrame:
    """Upsert where the target takes the increment's schema.

    Columns the increment lacks are dropped, new ones are added (NULL on
    untouched target rows), and shared columns take the increment's type.
    """
    return DataFrame.unionByName(*sync_parts(target, increment, key))


def append_parts(target: DataFrame, increment: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """What ``upsert_append_columns`` puts together: the target's rows that stay, and the increment's with all columns."""
    types = dict(target.dtypes)
    new = [c for c in increment.columns if c not in types]
    source = increment.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in increment.columns])
    own = [c for c in target.columns if c not in increment.columns]
    if own:
        # Only matched rows need the target's own columns; NULL keys match nothing and stay out of the join.
        kept = target.where(F.col(key).isNotNull()).select(key, *own)
        source = source.where(F.col(key).isNotNull()).join(kept, key, "left").unionByName(
            source.where(F.col(key).isNull()), allowMissingColumns=True)
    untouched = semi_join(target, increment, key, anti=True)
    untouched = untouched.select("*", *[F.lit(None).cast(increment.schema[c].dataType).alias(c) for c in new])
    missing = [c for c in own if c not in source.columns]
    return untouched, source.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in missing]).select(*untouched.columns)


def upsert_append_columns(target: DataFrame, increment: DataFrame, key: str) -> DataFrame:
    """Upsert where the target gains the increment's new columns and never drops any.

    A matched row takes the increment's values for the increment's columns and
    keeps its own values for target-only columns. Inserted rows have NULL in
    target-only columns; untouched rows have NULL in the new columns.
    """
    return DataFrame.unionByName(*append_parts(target, increment, key))


def newest_parts(target: DataFrame, increment: DataFrame, key: str, order: Sequence[str] = ("landed_at", "_file", "_row"),
                 max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, DataFrame]:
    """What ``merge_newest`` puts together: the target's rows that stay, and those of the increment's keys.

    With more keys than can be broadcast, target and increment are reduced together in one shuffle.
    """
    if set(increment.columns) != set(target.columns):
        target = target.unionByName(increment.limit(0), allowMissingColumns=True)
        increment = target.limit(0).unionByName(increment, allowMissingColumns=True)
    increment = increment.select(*target.columns)
    keyed, known = increment.where(F.col(key).isNotNull()), target.where(F.col(key).isNotNull())
    without_key = target.where(F.col(key).isNull())
    if fits_broadcast(keyed.select(key), max_rows):
        untouched, known = semi_join(target, keyed, key, anti=True), semi_join(known, keyed, key)
    else:
        untouched = without_key
    contenders = latest_per_key(known.unionByName(keyed), key, list(order), keep_null_keys=False)
    return untouched, contenders.unionByName(increment.where(F.col(key).isNull()).subtract(without_key))


def merge_newest(target: DataFrame | None, increment: DataFrame, key: str,
                 order: Sequence[str] = ("landed_at", "_file", "_row"), max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Upsert with a recency guard: a key keeps whichever row is greatest by ``order``.

    The target holds one row per key, as earlier merges left it. Where the
    increment's keys can be broadcast, only target rows with one of them are read
    back into the contest; all others pass through. NULL-key increment rows are
    inserted unless an identical row is already there, which makes replaying
    a batch harmless. The result does not depend on how the feed was split
    into increments. Columns that only one side has are kept, NULL on the other.
    """
    if target is None:
        return latest_per_key(increment, key, list(order))
    return DataFrame.unionByName(*newest_parts(target, increment, key, order, max_rows))
