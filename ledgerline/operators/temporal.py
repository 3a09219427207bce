"""Point-in-time joins of facts to dimension versions.

A fact row matches the version of its key whose validity interval contains
the fact's time: ``valid_from <= ts < coalesce(valid_to, 2999-12-31)`` in the
default half-open mode, or ``<=`` at both ends in closed mode, where an event
exactly on a version boundary matches two versions.

The join is an equi-join on the key with the interval test as a residual, so
it plans as a hash or sort-merge join, never a nested loop. When the
dimension passes the broadcast size check it is broadcast and the facts are
not shuffled at all. Otherwise keys holding a large share of the facts are
salted: their facts are spread over salt buckets and their (few) versions are
copied to every bucket.

Where a key has many versions, comparing each of its facts with all of them would
cost their product. Facts and versions are then merged in one sorted pass instead
(``asof_join``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timeexpr import epoch_micros, ts_literal
from ledgerline.operators import skew

# Stand-in end of an open version in the fact's validity test (2999-12-31).
OPEN_END = dt.datetime(2999, 12, 31)
# Versions of one key beyond which comparing each fact with all of them costs more than sorting.
MANY_VERSIONS = 200
# Time that one task of the sorted join covers of a key.
SPAN = dt.timedelta(days=1)
_EPOCH = dt.datetime(1970, 1, 1)


def _carried(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Each row with the last ``value`` at or before it in its group; versions come before facts of the same time."""
    order = Window.partitionBy(*by).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_last", F.last(value, ignorenulls=True).over(order))


def asof_join(facts: DataFrame, dim: DataFrame, fact_key: str, fact_ts: str, take: Mapping[str, str], *,
              dim_key: str | None = None, valid_from: str = "valid_from", valid_to: str = "valid_to",
              span: dt.timedelta = SPAN) -> DataFrame:
    """Left join of each fact to the version valid at ``fact_ts``, in one sorted pass over both.

    Facts and versions are merged in order of time and each fact takes the last
    version before it, so a key costs its facts plus its versions, however many
    versions it has. Versions of a key must not overlap.

    The pass runs by key and span of time, so a key that holds much of the facts is
    spread over tasks. Each span in which a key has facts starts with the version
    carried over from earlier spans, worked out from the versions alone. Facts
    without key or time can match nothing and go around the join.
    """
    width = span // dt.timedelta(microseconds=1)

    def span_of(time: str) -> Column:
        return F.floor(epoch_micros(time) / F.lit(width))

    version = F.struct(F.col(valid_to).alias("_to"), *[F.col(src).alias(out) for out, src in take.items()]).alias("_v")
    versions = dim.select(F.col(dim_key or fact_key).alias("_k"), F.col(valid_from).alias("_t"), version) \
        .where("_k IS NOT NULL AND _t IS NOT NULL").withColumn("_span", span_of("_t"))
    known = F.col(fact_key).isNotNull() & F.col(fact_ts).isNotNull()
    rows = facts.where(known).select(F.col(fact_key).alias("_k"), F.col(fact_ts).alias("_t"), F.struct("*").alias("_f")).withColumn("_span", span_of("_t"))

    starts = rows.select("_k", "_span").distinct().withColumn("_t", F.timestamp_add("MICROSECOND", F.col("_span") * width, ts_literal(_EPOCH)))
    opening = _carried(starts.withColumn("_kind", F.lit(1)).unionByName(versions.withColumn("_kind", F.lit(0)), allowMissingColumns=True), ["_k"], "_v") \
        .where("_kind = 1 AND _last IS NOT NULL").select("_k", "_t", "_span", F.col("_last").alias("_v"), F.lit(-1).alias("_kind"))
    merged = opening.unionByName(versions.withColumn("_kind", F.lit(0))).unionByName(rows.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    found = _carried(merged, ["_k", "_span"], "_v").where("_kind = 1")
    open_then = F.col("_t") < F.coalesce("_last._to", ts_literal(OPEN_END))
    matched = found.select("_f.*", *[F.when(open_then, F.col(f"_last.{out}")).alias(out) for out in take])
    return matched.unionByName(facts.where(~known), allowMissingColumns=True)


def longest_history(dim: DataFrame, key: str) -> int:
    """The most versions that one key has."""
    return dim.where(F.col(key).isNotNull()).groupBy(key).count().agg(F.max("count")).first()[0] or 0


def pit_join(facts: DataFrame, dim: DataFrame, fact_key: str, fact_ts: str,
             take: Mapping[str, str], *, dim_key: str | None = None,
             valid_from: str = "valid_from", valid_to: str = "valid_to",
             closed: bool = False, how: str = "left", as_of: str | None = None,
             broadcast_max_rows: int = skew.BROADCAST_MAX_ROWS,
             salt_buckets: int = skew.SALT_BUCKETS,
             hot_share: float = skew.HOT_KEY_SHARE, many_versions: int = MANY_VERSIONS) -> DataFrame:
    """Join each fact to the dimension version valid at ``fact_ts``.

    ``take`` maps output column names to dimension columns. With
    ``how='left'`` a fact without a matching version keeps one row with NULLs
    in the taken columns; in closed mode a boundary fact yields one row per
    matching version.

    ``as_of`` names a fact column holding the time the dimension is read at:
    versions starting after it are invisible, and a version closed after it
    still counts as open.
    """
    dim_key = dim_key or fact_key
    d = dim.select(F.col(dim_key).alias("_d_key"), F.col(valid_from).alias("_d_from"),
                   F.col(valid_to).alias("_d_to"),
                   *[F.col(src).alias(out) for out, src in take.items()])
    ts = F.col(fact_ts)
    to = F.col("_d_to")
    if as_of is not None:
        to = F.when(to <= F.col(as_of), to)
    end = F.coalesce(to, ts_literal(OPEN_END))
    in_range = (F.col("_d_from") <= ts) & ((ts <= end) if closed else (ts < end))
    if as_of is not None:
        in_range = in_range & (F.col("_d_from") <= F.col(as_of))
    keep = [*facts.columns, *take.keys()]

    if how == "left" and not closed and as_of is None and longest_history(d, "_d_key") > many_versions:
        return asof_join(facts, dim, fact_key, fact_ts, take, dim_key=dim_key, valid_from=valid_from, valid_to=valid_to).select(*keep)

    if skew.fits_broadcast(d, broadcast_max_rows):
        cond = (F.col(fact_key) == F.col("_d_key")) & in_range
        return facts.join(F.broadcast(d), cond, how).select(*keep)

    hot = skew.hot_keys(facts, fact_key, hot_share)
    f = skew.salt_probe(facts, fact_key, hot, salt_buckets, "_f_salt")
    d = skew.salt_build(d, "_d_key", hot, salt_buckets, "_d_salt")
    cond = ((F.col(fact_key) == F.col("_d_key")) & (F.col("_f_salt") == F.col("_d_salt")) & in_range)
    return f.join(d, cond, how).select(*keep)
