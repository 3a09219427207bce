"""Shards for documents by descending a weighted hash tree, with Spark expressions only.

Shards stand in racks and racks in regions. At each level every child draws a
number from the hash of the document's key and the child's name, scaled by the
child's weight (the sum of what stands below it), and the smallest draw wins.
A child thus gets rows in proportion to its weight, and draws of different
children do not depend on each other. When a weight changes, rows move only
into or out of the subtrees whose weight changed; everything else stays. A shard
added in a region of its own takes rows only into itself.

Odd input: rows without a key share one shard, as rows with equal keys do; a
null text counts as empty; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_held


@dataclass(frozen=True)
class Shard:
    """A shard, the rack and region it stands in, and its share of the rows relative to others."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0


def even_shards(count: int, per_rack: int = 2, racks_per_region: int = 2) -> tuple[Shard, ...]:
    """Shards 0 to ``count - 1`` of equal weight, racks and regions filled one after the other."""
    return tuple(Shard(k, f"region {k // (per_rack * racks_per_region)}", f"rack {k // per_rack}") for k in range(count))


def with_new_shard(shards: tuple[Shard, ...], weight: float = 1.0) -> tuple[Shard, ...]:
    """One more shard, in a region of its own, so that no other subtree changes its weight."""
    number = max((s.shard for s in shards), default=-1) + 1
    return *shards, Shard(number, f"region of shard {number}", f"rack of shard {number}", weight)


def _draw(key: Column, children: Column) -> Column:
    """The child (name, weight, at) with the smallest draw: exponential in its weight, from its name's hash with the key."""
    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["at"].alias("at"))

    return F.array_min(F.transform(children, draw))["at"]


def _nodes(names: list[tuple[str, float, int]]) -> Column:
    return F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), F.lit(at).alias("at"))
                     for name, weight, at in names])


def shard_of(key: Column, shards: tuple[Shard, ...]) -> Column:
    """The shard of a key. Shards without weight get nothing."""
    live = [s for s in shards if s.weight > 0]
    if not live:
        raise ValueError("no shard has any weight")
    regions = list(dict.fromkeys(s.region for s in live))
    racks = list(dict.fromkeys((s.region, s.rack) for s in live))

    def weight(*place: str) -> float:
        return sum(s.weight for s in live if (s.region, s.rack)[:len(place)] == place)

    top = _nodes([(r, weight(r), k) for k, r in enumerate(regions)])
    in_region = F.array(*[_nodes([(f"{r}/{k}", weight(r, k), at) for at, (own, k) in enumerate(racks) if own == r]) for r in regions])
    in_rack = F.array(*[_nodes([(f"{r}/{k}/{s.shard}", s.weight, s.shard) for s in live if (s.region, s.rack) == (r, k)]) for r, k in racks])
    return _draw(key, F.get(in_rack, _draw(key, F.get(in_region, _draw(key, top)))))


def assign_shards(docs: DataFrame, shards: tuple[Shard, ...], key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """The documents with all their columns and the shard of each. No row is shuffled."""
    return docs.withColumn(shard, shard_of(F.col(key), shards))


def number_in_shard(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add ``slot``, gapless from 0 in every shard. Rows stay in their partitions; only counts are shuffled."""
    return number_held(rows.sortWithinPartitions(shard), slot, within=shard)
