"""Exact quantiles per group with bounded per-task memory.

Spark's exact percentile aggregate buffers every value of a group in one
task; these helpers use the mergeable quantile sketch to bracket the answer
and rank only the values inside the bracket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.skew import broadcast_if_small
from ledgerline.sources.store import materialize

# Relative rank error of the approximate quantile sketch (1 / accuracy).
SKETCH_ACCURACY = 10_000


def _join(left: DataFrame, right: DataFrame, by: list[str], how: str) -> DataFrame:
    """Join on the group columns; with no group columns every row pairs with the one-row side."""
    return left.join(right, by, how) if by else left.join(right, how=how)


def exact_percentile(df: DataFrame, by: Sequence[str], value: str, p: float,
                     accuracy: int = SKETCH_ACCURACY, interpolate: bool = True,
                     extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Continuous percentile ``p`` of ``value`` per group, exact, without gathering a group.

    Position ``p * (n - 1)`` of the sorted values, interpolating linearly
    between its neighbours; with ``interpolate=False`` the value at the lower
    neighbour (the 0-based rank ``floor(p * (n - 1))``) is returned instead.
    An empty ``by`` treats the whole frame as one group. Returns ``by``,
    ``_p`` and the ``extra`` aggregates (output name to aggregate), which are
    computed in the same first pass over the non-NULL values.

    A quantile sketch (bounded memory, mergeable) first brackets the two
    neighbours; the per-group result of that pass (one row per group) is
    written out, so the data is read once for it. One more pass counts the
    values below the bracket and reduces the values inside it to (value,
    count) pairs, a slice of about ``6 n / accuracy`` values, which is ranked
    exactly. Groups whose bracket misses the neighbours (the sketch's bound
    makes this not happen) are recomputed over their whole range; that pass
    only runs when such a group exists.
    """
    by = list(by)
    extra = dict(extra or {})
    extra_names = list(extra)
    margin = 3.0 / accuracy
    rows = df.where(F.col(value).isNotNull()).select(*by, value)
    stats = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, p - margin), min(1.0, p + margin)], accuracy).alias("_b"),
        F.min(value).alias("_min"), F.max(value).alias("_max"),
        *[agg.alias(name) for name, agg in extra.items()])
    k0 = F.floor(F.lit(p) * (F.col("_n") - 1)).cast("bigint")
    stats = materialize(stats.select(
        *by, "_n", k0.alias("_k0"), (F.lit(p) * (F.col("_n") - 1) - k0).alias("_frac"),
        F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"), "_min", "_max", *extra_names),
        "quantile_brackets")

    def select_in(bracket: DataFrame, lo: str, hi: str) -> DataFrame:
        joined = _join(rows, broadcast_if_small(bracket.select(*by, lo, hi)), by, "inner")
        below = joined.groupBy(*by).agg(F.count_if(F.col(value) < F.col(lo)).alias("_below"))
        inside = (joined.where((F.col(value) >= F.col(lo)) & (F.col(value) <= F.col(hi)))
                  .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c")))
        ranked = _join(_join(inside, below, by, "inner"), bracket.select(*by, "_n", "_k0", "_frac"),
                       by, "inner")
        order = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = ranked.withColumn("_upto", F.col("_below") + F.sum("_c").over(order))
        # Value at 0-based rank r: smallest value whose cumulative count exceeds r.
        k1 = F.least(F.col("_k0") + 1, F.col("_n") - 1)
        picked = ranked.groupBy(*by, "_n", "_k0", "_frac", "_below").agg(
            F.min(F.when(F.col("_upto") > F.col("_k0"), F.col(value))).alias("_v0"),
            F.min(F.when(F.col("_upto") > k1, F.col(value))).alias("_v1"),
            F.max("_upto").alias("_top"))
        ok = (F.col("_below") <= F.col("_k0")) & (F.col("_top") > k1)
        result = (F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))) if interpolate \
            else F.col("_v0")
        return picked.select(*by, result.alias("_p"), ok.alias("_ok"))

    first = materialize(select_in(stats, "_lo", "_hi"), "quantile_picks")
    found = first.where(F.col("_ok")).select(*by, "_p")
    missed = _join(stats, found.select(*by), by, "left_anti")
    if not missed.take(1):
        picks = found
    else:
        picks = found.unionByName(select_in(missed, "_min", "_max").select(*by, "_p"))
    if not by:
        return stats.select(*extra_names).crossJoin(picks) if extra_names else picks
    return stats.select(*by, *extra_names).join(picks, by, "left") \
        .select(*by, "_p", *extra_names)
