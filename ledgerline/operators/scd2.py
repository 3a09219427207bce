"""Type 2 history: snapshot steps, whole-feed replays and dimension projection.

Three ways to the same history:

* ``snapshot_step`` advances a kept history by one run against the whole
  current source (timestamp strategy, optional hard-delete handling). This is
  what a scheduled cycle calls.
* ``history_from_feed`` replays a landed feed in one pass: one version per key
  and distinct landing time, closed by the key's next landing. It equals
  running ``snapshot_step`` at every landing time, without the loop.
* ``history_from_log_runs`` replays a change log observed at a series of run
  times, including the closing of deleted keys, also in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timeexpr import epoch_micros, ts_literal
from ledgerline.operators.cdc import OP_BEFORE, OP_DELETE
from ledgerline.operators.skew import semi_join


def history_from_feed(feed: DataFrame, key: str, attrs: Sequence[str], ts: str = "landed_at",
                      tiebreak: Sequence[str] = ("_file", "_row")) -> DataFrame:
    """Versions of every key from a landed feed (timestamp strategy on ``ts``).

    One version per key and distinct non-NULL ``ts``, holding the attributes of
    the row that wins at that time (greatest ``tiebreak``); ``valid_from`` is
    ``ts`` and ``valid_to`` the key's next distinct ``ts`` (NULL when open).
    The per-(key, time) reduction is a partial aggregation; the window then
    only sees one row per version.
    """
    rows = feed.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    winner = F.max(F.struct(*[F.col(c) for c in tiebreak], *[F.col(c) for c in attrs])).alias("_w")
    versions = rows.groupBy(key, ts).agg(winner)
    by_key = Window.partitionBy(key).orderBy(ts)
    return versions.select(
        key, *[F.col(f"_w.{c}").alias(c) for c in attrs], ts,
        F.col(ts).alias("valid_from"), F.lead(ts).over(by_key).alias("valid_to"))


def extend_history(history: DataFrame | None, newer: DataFrame, key: str) -> DataFrame:
    """Add versions that all begin after those of ``history``; a key's open version closes where its next one begins."""
    if history is None:
        return newer
    by_key = Window.partitionBy(key).orderBy("valid_from")
    return history.unionByName(newer).withColumn("valid_to", F.coalesce("valid_to", F.lead("valid_from").over(by_key)))


def snapshot_changed(history: DataFrame | None, keys: DataFrame, source: DataFrame, key: str, attrs: Sequence[str],
                     ts: str, now: dt.datetime) -> DataFrame:
    """``snapshot_step`` for the keys that may have changed since the last run; all others keep their versions."""
    source = semi_join(source, keys, key)
    if history is None:
        return snapshot_step(None, source, key, attrs, ts, now)
    stepped = snapshot_step(semi_join(history, keys, key), source, key, attrs, ts, now)
    return semi_join(history, keys, key, anti=True).unionByName(stepped)


def snapshot_step(history: DataFrame | None, source: DataFrame, key: str,
                  attrs: Sequence[str], ts: str, now: dt.datetime,
                  invalidate_hard_deletes: bool = True) -> DataFrame:
    """Advance a type 2 history by one run of the timestamp strategy.

    ``source`` is the whole current table (one row per key), never an
    increment. A key without an open version opens one at its ``ts``; a newer
    ``ts`` closes the open version at that time and opens another, even if no
    attribute changed; an equal or older one does nothing. With
    ``invalidate_hard_deletes`` an open version whose key left the source is
    closed at ``now``. Closed versions are never touched. A NULL ``ts`` is
    never newer than anything: the key counts as present, keeps its open
    version, and opens one with NULL ``valid_from`` if it has none.
    """
    columns = [key, *attrs, ts, "valid_from", "valid_to"]
    src = source.where(F.col(key).isNotNull()).select(key, *attrs, ts)
    if history is None:
        return src.select(*[F.col(c) for c in (key, *attrs, ts)], F.col(ts).alias("valid_from"),
                          F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    closed = history.where(F.col("valid_to").isNotNull()).select(*columns)
    o = history.where(F.col("valid_to").isNull()).select(*columns).alias("o")
    s = src.alias("s")
    joined = o.join(s, F.col(f"o.{key}") == F.col(f"s.{key}"), "full_outer")
    has_o, has_s = F.col(f"o.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    newer = has_o & has_s & (F.col(f"s.{ts}") > F.col(f"o.{ts}"))

    def version(side: str, valid_from, valid_to):
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in (key, *attrs, ts)],
                        valid_from.alias("valid_from"), valid_to.alias("valid_to"))

    null_ts = F.lit(None).cast("timestamp_ntz")
    open_kept = version("o", F.col("o.valid_from"), F.col("o.valid_to"))
    opened = version("s", F.col(f"s.{ts}"), null_ts)
    gone = ts_literal(now) if invalidate_hard_deletes else F.col("o.valid_to")
    out = (F.when(newer, F.array(version("o", F.col("o.valid_from"), F.col(f"s.{ts}")), opened))
           .when(has_o & ~has_s, F.array(version("o", F.col("o.valid_from"), gone)))
           .when(has_o, F.array(open_kept))
           .otherwise(F.array(opened)))
    stepped = joined.select(F.explode(out).alias("v")).select(*[F.col(f"v.{c}").alias(c) for c in columns])
    return closed.unionByName(stepped)


def run_bucket(col: str, first_run: dt.datetime, last_run: dt.datetime,
               every: dt.timedelta) -> tuple:
    """The first run time at or after ``col`` for runs ``first_run, first_run + every, ...``.

    Returns ``(bucket_index, run_time, seen)``: ``seen`` is false for values
    after the last run. Values before the first run fall in the first run.
    """
    step = int(every.total_seconds() * 1_000_000)
    offset = epoch_micros(col) - F.lit(int((first_run - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000))
    idx = F.greatest(F.lit(0), F.ceil(offset / F.lit(step))).cast("bigint")
    n_runs = int((last_run - first_run) / every)
    run_time = F.timestamp_add("MICROSECOND", idx * F.lit(step), ts_literal(first_run))
    return idx, run_time, idx <= F.lit(n_runs)


def history_from_log_runs(log: DataFrame, key: str, attrs: Sequence[str], ts: str,
                          first_run: dt.datetime, last_run: dt.datetime,
                          every: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """History kept by running ``snapshot_step`` (with hard deletes) at each run time.

    At run ``T`` the source is the log replayed up to ``commit_ts <= T`` (last
    non-before-image change per key by LSN; a delete removes the key). The
    replay needs no loop over runs: each change is assigned to the first run
    that sees it, the source state per key and run is a running maximum of the
    changes, and versions open where the key (re)appears or ``ts`` passes the
    segment's running maximum; they close at the next version's ``ts`` or at the
    run where the key disappears. Equal to the stepwise result.
    """
    idx, run_time, seen = run_bucket("commit_ts", first_run, last_run, every)
    change = F.struct(F.col("start_lsn"), F.col("seqval"), F.col("operation"),
                      *[F.col(c) for c in attrs], F.col(ts).alias("_ts"))
    per_run = (log.where(F.col("operation") != OP_BEFORE)
               .withColumn("_run", idx).withColumn("_run_time", run_time).where(seen)
               .groupBy(key, "_run", "_run_time").agg(F.max(change).alias("_c")))
    by_run = Window.partitionBy(key).orderBy("_run")
    upto = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_run.withColumn("_s", F.max("_c").over(upto))
    present = F.col("_s.operation") != OP_DELETE
    obs = (state.withColumn("_present", present)
           .withColumn("_prev_present", F.lag("_present").over(by_run))
           .withColumn("_seg_start", F.col("_present") & ~F.coalesce(F.col("_prev_present"), F.lit(False)))
           .withColumn("_seg", F.sum(F.col("_seg_start").cast("int")).over(upto))
           .withColumn("_next_absent", F.min(F.when(~F.col("_present"), F.col("_run_time")))
                       .over(by_run.rowsBetween(1, Window.unboundedFollowing))))
    seg = Window.partitionBy(key, "_seg").orderBy("_run")
    prior = seg.rowsBetween(Window.unboundedPreceding, -1)
    live = (obs.where(F.col("_present"))
            .withColumn("_first_ts", F.first("_s._ts").over(seg))
            .withColumn("_prior_max", F.max("_s._ts").over(prior)))
    opens = F.col("_seg_start") | (F.col("_first_ts").isNotNull() & (F.col("_s._ts") > F.col("_prior_max")))
    versions = live.where(opens)
    return versions.select(
        key, *[F.col(f"_s.{c}").alias(c) for c in attrs], F.col("_s._ts").alias(ts),
        F.col("_s._ts").alias("valid_from"),
        F.coalesce(F.lead("_s._ts").over(seg), F.col("_next_absent")).alias("valid_to"))


def dimension(history: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Publish a history as a dimension: key, attributes, validity and ``is_current``."""
    return history.select(key, *attrs, "valid_from", "valid_to",
                          F.col("valid_to").isNull().alias("is_current"))


def attribute_spells(dim: DataFrame, key: str, attr: str) -> DataFrame:
    """Collapse a key's consecutive versions with the same ``attr`` into spells.

    A spell starts at a key's first version and wherever ``attr`` differs
    from the previous version's (NULL equal to NULL), so a value that returns
    after another one starts a new spell. Each spell has ``held_from`` (its
    first version's ``valid_from``), ``held_to`` (its last version's
    ``valid_to``, NULL while open) and the number of versions. The window
    sees one row per version, never the facts.
    """
    by_key = Window.partitionBy(key).orderBy("valid_from")
    first = F.lag("valid_from").over(by_key).isNull()
    starts = first | ~F.col(attr).eqNullSafe(F.lag(attr).over(by_key))
    marked = (dim.where(F.col(key).isNotNull())
              .select(key, attr, "valid_from", "valid_to")
              .withColumn("_start", starts.cast("int"))
              .withColumn("_spell", F.sum("_start").over(
                  by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    last = F.max_by(F.struct(F.col("valid_to").alias("v")), F.col("valid_from"))
    return (marked.groupBy(key, "_spell")
            .agg(F.first(attr).alias(attr), F.min("valid_from").alias("held_from"),
                 last.alias("_last"), F.count(F.lit(1)).cast("bigint").alias("versions"))
            .select(key, F.col("_spell").cast("int").alias("spell"), attr, "held_from",
                    F.col("_last.v").alias("held_to"), "versions"))


def current_rows(dim: DataFrame) -> DataFrame:
    """Only the current (open) version of each key."""
    return dim.where(F.col("is_current"))


def integrity(dim: DataFrame, key: str, name: str) -> DataFrame:
    """Overlaps, several open versions and empty intervals of a dimension, as one row.

    Overlapping pairs are counted with a sweep over interval start and end
    events per key (ends before starts at equal times), never by pairing rows.
    """
    rows = dim.select(key, "valid_from", "valid_to")
    non_empty = rows.where(F.col("valid_from").isNotNull() &
                           (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    events = non_empty.select(key, F.explode(F.array(
        F.struct(F.col("valid_from").alias("t"), F.lit(1).alias("kind"), F.lit(1).alias("delta")),
        F.struct(F.col("valid_to").alias("t"), F.lit(0).alias("kind"), F.lit(-1).alias("delta")),
    )).alias("e")).where(F.col("e.t").isNotNull()).select(key, "e.*")
    sweep = Window.partitionBy(key).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    pairs = (events.withColumn("_open_before", F.coalesce(F.sum("delta").over(sweep), F.lit(0)))
             .where(F.col("kind") == 1).agg(F.sum("_open_before").alias("p")))
    per_key = (rows.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count_if(F.col("valid_to").isNull()).alias("open_versions")))
    base = rows.agg(
        F.count_distinct(F.col(key)).alias("keys"), F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("valid_to") <= F.col("valid_from")).alias("bad_intervals"))
    multi = per_key.agg(F.count_if(F.col("open_versions") > 1).alias("multi_open_keys"))
    metrics = ["keys", "versions", "overlapping_pairs", "multi_open_keys", "bad_intervals"]

    def widen(df: DataFrame, present: dict) -> DataFrame:
        return df.select(*[(present[m] if m in present else F.lit(None)).cast("bigint").alias(m)
                           for m in metrics])

    # Three one-row aggregates stacked and folded into one row (no join needed).
    stacked = (widen(base, {"keys": F.col("keys"), "versions": F.col("versions"),
                            "bad_intervals": F.col("bad_intervals")})
               .unionByName(widen(multi, {"multi_open_keys": F.col("multi_open_keys")}))
               .unionByName(widen(pairs, {"overlapping_pairs": F.coalesce(F.col("p"), F.lit(0))})))
    folded = stacked.agg(*[F.max(m).alias(m) for m in metrics])
    return folded.select(
        F.lit(name).alias("dimension"), *metrics,
        ((F.col("overlapping_pairs") == 0) & (F.col("multi_open_keys") == 0)
         & (F.col("bad_intervals") == 0)).alias("passed"))
