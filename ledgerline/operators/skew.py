"""Join strategy helpers: size-checked broadcast and hot-key salting.

A broadcast is only chosen after counting at most ``max_rows + 1`` rows of the
small side; beyond that the join shuffles. Keys that hold a large share of the
probe side (one card can carry a tenth of all transactions) are split into
salt buckets so no single task receives the whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a side that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
# A side whose optimizer size estimate is below this many bytes is broadcast
# without counting; the margin under Spark's own limits allows for Parquet
# data growing when decompressed.
BROADCAST_ESTIMATE_BYTES = 8 * 1024 * 1024
# A key holding at least this share of the probe side counts as hot.
HOT_KEY_SHARE = 0.02
# Salt buckets a hot key is spread over.
SALT_BUCKETS = 16


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` in bytes (no job runs), or None if unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` is small enough to broadcast.

    ``max_rows <= 0`` turns broadcasting off. Otherwise a small optimizer
    estimate settles it without a job, else at most ``max_rows + 1`` rows are
    counted.
    """
    if max_rows <= 0:
        return False
    estimate = estimated_bytes(df)
    if estimate is not None and estimate <= BROADCAST_ESTIMATE_BYTES:
        return True
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the size check passes; else leave the choice to Spark."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Non-NULL keys holding at least ``share`` of the rows of ``df``.

    At most ``1 / share`` keys can qualify, so the returned list is bounded
    whatever the size of ``df``. Counting is a partial (map-side) aggregation.
    """
    total = df.count()
    if total == 0:
        return []
    threshold = max(1, int(total * share))
    rows = (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") >= threshold).select(key).collect())
    return [r[0] for r in rows]


def salt_probe(df: DataFrame, key: str, hot: list, buckets: int = SALT_BUCKETS,
               salt_col: str = "_salt", seed: int = 17) -> DataFrame:
    """Give rows of hot keys a salt in [0, buckets); others get 0.

    The salt is a seeded random number, not a hash of the row, so a hot key
    whose rows are many identical copies is spread over the buckets as well.
    Any salt is correct (the build side holds every bucket); Spark treats the
    shuffle as indeterminate and re-runs it whole if a map output is lost.
    """
    if not hot:
        return df.withColumn(salt_col, F.lit(0))
    salt = (F.rand(seed) * F.lit(buckets)).cast("int")
    return df.withColumn(salt_col, F.when(F.col(key).isin(hot), salt).otherwise(F.lit(0)))


def salt_build(df: DataFrame, key: str, hot: list, buckets: int = SALT_BUCKETS,
               salt_col: str = "_salt") -> DataFrame:
    """Replicate build-side rows of hot keys once per salt bucket; others get salt 0."""
    if not hot:
        return df.withColumn(salt_col, F.lit(0))
    salts: Column = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))) \
        .otherwise(F.array(F.lit(0)))
    return df.withColumn(salt_col, F.explode(salts))


def semi_join(df: DataFrame, keys: DataFrame, on: str | list[str], anti: bool = False,
              max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``df`` whose key is (or with ``anti``, is not) among ``keys``.

    ``keys`` is reduced to distinct values first, and broadcast when the size
    check allows, so a hot key on ``df`` never lands in a single task. The
    result keeps the columns of ``df`` in their order.
    """
    on_cols = [on] if isinstance(on, str) else list(on)
    distinct_keys = keys.select(*on_cols).where(
        F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in on_cols))).distinct()
    return df.join(broadcast_if_small(distinct_keys, max_rows), on_cols,
                   "left_anti" if anti else "left_semi").select(*df.columns)


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS, buckets: int = SALT_BUCKETS,
                share: float = HOT_KEY_SHARE) -> DataFrame:
    """Enrich ``facts`` with ``lookup`` columns on ``key`` (lookup unique per key).

    Broadcast when the lookup passes the size check; otherwise salt the hot
    keys of ``facts`` so a key holding a large share of the rows is spread
    over several tasks.
    """
    if fits_broadcast(lookup, max_rows):
        return facts.join(F.broadcast(lookup), key, how)
    hot = hot_keys(facts, key, share)
    f = salt_probe(facts, key, hot, buckets)
    lk = salt_build(lookup, key, hot, buckets)
    return f.join(lk, [key, "_salt"], how).drop("_salt")
