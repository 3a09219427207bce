"""Change-log operators: LSN windows, net changes, replayed states, diffs.

A change log has one row per captured change with ``start_lsn`` (fixed-width
hex, so text order is log order), ``seqval`` (order within a transaction)
and ``operation`` (1 delete, 2 insert, 3 update before-image, 4 update
after-image). Every operator here is a keyed aggregation with map-side
combining, so a long history of one key never sits in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import status_is

OP_DELETE, OP_INSERT, OP_BEFORE, OP_UPDATE = 1, 2, 3, 4
ORDER = ("start_lsn", "seqval")


def lsn_window(log: DataFrame, from_lsn: str | None = None, to_lsn: str | None = None,
               lsn_col: str = "start_lsn", exclusive_from: bool = False) -> DataFrame:
    """Changes whose LSN lies in ``[from_lsn, to_lsn]`` (text order); ends optional.

    Plain comparisons on the bare column are pushed into the Parquet scan.
    """
    if from_lsn is not None:
        log = log.where(F.col(lsn_col) > from_lsn if exclusive_from else F.col(lsn_col) >= from_lsn)
    if to_lsn is not None:
        log = log.where(F.col(lsn_col) <= to_lsn)
    return log


def _changes(log: DataFrame) -> DataFrame:
    return log.where(F.col("operation") != OP_BEFORE)


def last_change(log: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """Per key, the last non-before-image change (by LSN, then seqval) as columns."""
    last = F.max(F.struct(*[F.col(c) for c in ORDER], F.col("operation"),
                          *[F.col(c) for c in payload])).alias("_last")
    return (_changes(log).groupBy(key).agg(last)
            .select(key, *[F.col(f"_last.{c}").alias(c) for c in (*ORDER, "operation", *payload)]))


def net_changes(log: DataFrame, key: str, payload: Sequence[str],
                from_lsn: str | None = None, to_lsn: str | None = None) -> DataFrame:
    """Collapse a window of the log to at most one net change per key.

    From a key's first and last change: insert..insert/update is an insert
    (2); insert..delete cancels out; update/delete..insert/update is an update
    (4); update/delete..delete is a delete (1). The payload is the last
    change's, a delete carrying the deleted row.
    """
    changes = _changes(lsn_window(log, from_lsn, to_lsn))
    first = F.min(F.struct(*[F.col(c) for c in ORDER], F.col("operation"))).alias("_first")
    last = F.max(F.struct(*[F.col(c) for c in ORDER], F.col("operation"),
                          *[F.col(c) for c in payload])).alias("_last")
    agg = changes.groupBy(key).agg(first, last)
    first_op, last_op = F.col("_first.operation"), F.col("_last.operation")
    last_live = last_op.isin(OP_INSERT, OP_UPDATE)
    net_op = (F.when((first_op == OP_INSERT) & last_live, F.lit(OP_INSERT))
              .when(first_op == OP_INSERT, F.lit(None))
              .when(last_live, F.lit(OP_UPDATE))
              .otherwise(F.lit(OP_DELETE))).cast("int")
    return (agg.select(key, net_op.alias("net_op"), F.col("_last.start_lsn").alias("last_lsn"),
                       *[F.col(f"_last.{c}").alias(c) for c in payload])
            .where(F.col("net_op").isNotNull()))


def landed_against_source(log: DataFrame, key: str, payload: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Keys (``row_id``) on which an upsert-only copy of the log's table disagrees with the table, and the ``issue``.

    The copy is what daily extracts leave behind: each day's net changes land without
    their operation, so a delete is stored like any other row, and a key that only
    lived within one day never lands. One aggregation gives each key's last change per
    day and whether it landed, a second one both end states; there is no loop over days.
    """
    last = F.struct(*ORDER, "operation", *payload)
    daily = _changes(log).groupBy(key, F.to_date("commit_ts").alias("_day")).agg(
        F.min(F.struct(*ORDER, "operation")).alias("_first"), F.max(last).alias("_last"))
    cancelled = (F.col("_first.operation") == OP_INSERT) & (F.col("_last.operation") == OP_DELETE)
    ends = daily.groupBy(key).agg(F.max(F.when(~cancelled, F.struct("_day", "_last"))).alias("_copy"), F.max("_last").alias("_source"))
    held, live = F.col("_copy").isNotNull(), F.col("_source.operation") != OP_DELETE
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_copy._last.{c}").eqNullSafe(F.col(f"_source.{c}"))
    issue = F.when(held & ~live, "deleted_at_source").when(~held & live, "missing").when(held & live & ~same, "stale")
    return ends.select(F.col(key).alias("row_id"), issue.alias("issue")).where("issue IS NOT NULL")


def first_event_losses(log: DataFrame, status: str) -> DataFrame:
    """Losses by purchase month and whole days from purchase to the first change that carries ``status``.

    The log is read once: each transaction keeps its last amount and event time and
    the time of that first change. Everything after works on a row per month and age.
    """
    order, at = F.struct(*ORDER), F.struct(*ORDER, "commit_ts")
    each = _changes(log).groupBy("transaction_id").agg(
        F.max_by(F.struct("amount", "event_ts"), order).alias("_t"), F.min(F.when(status_is("status", status), at)).alias("_hit"))
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("_t.event_ts"), F.col("_hit.commit_ts")) / F.lit(86_400_000_000)).cast("int")
    ages = each.groupBy(F.trunc(F.to_date("_t.event_ts"), "month").alias("purchase_month"), age.alias("age_days")).agg(
        F.count("*").alias("chargebacks"), F.sum("_t.amount").alias("_amount"))
    month = Window.partitionBy("purchase_month")
    hit = F.when(F.col("age_days").isNotNull(), F.col("_amount"))
    losses = ages.withColumns({"_all": F.sum("_amount").over(month), "_upto": F.sum(hit).over(month.orderBy("age_days"))})
    return losses.where("age_days IS NOT NULL").select(
        "purchase_month", "age_days", "chargebacks", F.col("_amount").cast("decimal(28,2)").alias("amount"),
        F.col("_upto").cast("decimal(28,2)").alias("cumulative_amount"),
        F.when(F.col("_all") != 0, F.col("_upto").cast("double") / F.col("_all").cast("double")).alias("loss_rate"))


def state_as_of(log: DataFrame, key: str, payload: Sequence[str],
                lsn: str | None = None) -> DataFrame:
    """The source table as it stood at ``lsn`` (default: the whole log).

    Per key the last change up to the LSN decides: a delete means the key is
    absent, anything else gives one row with that change's payload.
    """
    last = last_change(lsn_window(log, to_lsn=lsn), key, payload)
    return last.where(F.col("operation") != OP_DELETE).select(key, *payload)


def capture_diff(before: DataFrame, after: DataFrame, key: str,
                 columns: Sequence[str]) -> DataFrame:
    """One change row (``op`` 2, 1 or 4) per key whose row differs between two states.

    NULL equals NULL; text differs on any case or space difference. Inserts
    and updates carry the new row, deletes the old one.
    """
    a, b = before.alias("a"), after.alias("b")
    joined = a.join(b, F.col(f"a.{key}") == F.col(f"b.{key}"), "full_outer")
    in_a, in_b = F.col(f"a.{key}").isNotNull(), F.col(f"b.{key}").isNotNull()
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    op = (F.when(~in_a, F.lit(OP_INSERT)).when(~in_b, F.lit(OP_DELETE))
          .when(differs, F.lit(OP_UPDATE))).cast("int")
    def image(c: str):
        return F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c)

    return (joined.select(image(key), op.alias("op"), *[image(c) for c in columns])
            .where(F.col("op").isNotNull()))


def apply_changes(state: DataFrame, changes: DataFrame, key: str,
                  op_col: str = "net_op") -> DataFrame:
    """Apply net changes to a state: deletes remove keys, inserts and updates replace rows whole."""
    columns = state.columns
    kept = state.join(changes.select(key), key, "left_anti")
    live = changes.where(F.col(op_col) != OP_DELETE).select(*columns)
    return kept.unionByName(live)


def change_rows(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Change feed between two reads of a keyed table.

    A key only in ``new`` gives an INSERT, only in ``old`` a DELETE; a key in
    both whose row differs gives a DELETE of the old image and an INSERT of the
    new one, both flagged ``is_update``.
    """
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    in_o, in_n = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    fields = [key, *columns]

    def image(side: str, action: str, is_update):
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in fields],
                        F.lit(action).alias("action"), F.lit(is_update).alias("is_update"))

    events = (F.when(in_o & in_n & differs,
                     F.array(image("o", "DELETE", True), image("n", "INSERT", True)))
              .when(in_n & ~in_o, F.array(image("n", "INSERT", False)))
              .when(in_o & ~in_n, F.array(image("o", "DELETE", False))))
    return (joined.select(F.explode(events).alias("e"))
            .select(*[F.col(f"e.{c}").alias(c) for c in (*fields, "action", "is_update")]))


def nth_smallest_distinct(df: DataFrame, col: str, n: int, step: int = 4):
    """The ``n``-th (0-based) smallest distinct text value of ``col``, or None.

    A radix select over prefixes: each pass counts the distinct values under
    each next ``step`` characters of the prefix chosen so far (a partial
    aggregation whose output is at most one row per bucket), and keeps the
    bucket that holds rank ``n``. The prefix filter is pushed into the scan.
    Meant for fixed-width codes such as hex LSNs, where a pass yields at most
    ``16 ** step`` buckets.
    """
    values = df.select(col).where(F.col(col).isNotNull())
    prefix, rank = "", n
    while True:
        scope = values.where(F.col(col).startswith(prefix)) if prefix else values
        width = len(prefix) + step
        buckets = (scope.groupBy(F.substring(col, 1, width).alias("_b"))
                   .agg(F.count_distinct(col).alias("_c")).orderBy("_b").collect())
        for b, c in buckets:
            if rank < c:
                break
            rank -= c
        else:
            return None
        if c == 1 or len(b) < width:
            return scope.where(F.col(col).startswith(b)).agg(F.min(col)).first()[0]
        prefix = b


def lower_median_distinct(df: DataFrame, col: str):
    """Median of the distinct values of ``col``, the lower middle when their count is even."""
    count = df.select(col).where(F.col(col).isNotNull()).distinct().count()
    if count == 0:
        return None
    return nth_smallest_distinct(df, col, (count - 1) // 2)


def attribute_changes(log: DataFrame, key: str, columns: Sequence[str],
                      shown: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Every value that a change altered: row_id, start_lsn, seqval, changed_at, action, column_name, old_value, new_value.

    Whether a column was altered is seen from its values before and after, not from the
    log's mask. Values are given as text. ``shown`` maps a column to how its values are
    served; they are compared before that.
    """
    shown = shown or {}
    after, image = F.col("operation").isin(OP_INSERT, OP_UPDATE), F.struct(*columns)
    changes = log.groupBy(F.col(key).alias("row_id"), *ORDER).agg(
        F.max("operation").alias("_op"), F.max("commit_ts").alias("changed_at"),
        F.max(F.when(~after, image)).alias("_old"), F.max(F.when(after, image)).alias("_new"))

    def altered(c: str) -> Column:
        old, new = (F.col(f"{side}.{c}") for side in ("_old", "_new"))
        values = [shown.get(c, lambda v: v)(v.cast("string")).alias(name) for v, name in ((old, "old_value"), (new, "new_value"))]
        return F.when(~old.eqNullSafe(new), F.struct(F.lit(c).alias("column_name"), *values))

    action = F.when(F.col("_op") == OP_INSERT, "insert").when(F.col("_op") == OP_DELETE, "delete").otherwise("update")
    return changes.select("row_id", *ORDER, "changed_at", action.alias("action"), F.explode(F.array(*map(altered, columns))).alias("_c")) \
        .where("_c IS NOT NULL").select("row_id", *ORDER, "changed_at", "action", "_c.*")


def lost_changes(log: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """Changes that don't follow from the one before, so that one in between is missing from the log.

    Gives row_id, start_lsn, seqval, what was ``lost`` (insert, update or delete) and
    ``previous_lsn``, the key's last known change. Capture must have begun on an empty table.

    In log order, an update's before-image stands right after the row that the key's
    previous change left, so comparing neighbours in one sorted pass is enough.
    """
    order = Window.partitionBy(key).orderBy(*ORDER, "operation")
    row = F.struct(*payload)
    seen = log.select(F.col(key).alias("row_id"), *ORDER, "operation", row.alias("_row"),
                      F.lag(F.struct("start_lsn", "operation", row.alias("row"))).over(order).alias("_last"))
    absent = F.col("_last").isNull() | (F.col("_last.operation") == OP_DELETE)
    lost = (F.when(F.col("operation") == OP_INSERT, F.when(~absent, "delete"))
            .when(absent, "insert").when(~F.col("_row").eqNullSafe(F.col("_last.row")), "update"))
    return seen.where(F.col("operation") != OP_UPDATE).select(
        "row_id", *ORDER, lost.alias("lost"), F.col("_last.start_lsn").alias("previous_lsn")).where("lost IS NOT NULL")
