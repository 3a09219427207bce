"""Groups of members that share values, directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.skew import lookup_join
from ledgerline.sources.store import materialize


def components(links: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = materialize) -> DataFrame:
    """(node, root) for every node of the links (a, b); nodes that are reachable from each other share a root.

    Every round moves each node to the neighbour that comes first in an order drawn anew
    for the round, and contracts the links accordingly. With an order that the nodes
    bring along, a chain of ascending ids would lose one node a round; so it loses a share of them.
    ``keep`` writes what a round leaves, so lost executors cost no earlier round.
    """
    nodes, turn = None, 0
    while not links.isEmpty():
        def drawn(c: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.col(c), F.lit(turn)), F.col(c).alias("to"))

        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = keep(both.groupBy("a").agg(F.min(drawn("b")).alias("_first")).select("a", F.least(drawn("a"), "_first")["to"].alias("to")), "steps")
        if nodes is None:
            nodes = step.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            nodes = keep(lookup_join(nodes, step.withColumnRenamed("a", "root"), "root").select("node", F.coalesce("to", "root").alias("root")), "roots")
        moved = lookup_join(lookup_join(links, step.withColumnRenamed("to", "x"), "a"), step.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
        links = keep(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        turn += 1
    return nodes if nodes is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def linked_groups(members: DataFrame, holds: DataFrame, member: str) -> DataFrame:
    """(member, group_id, group_size) for all ``members``, grouped by the values they share.

    ``holds`` has a row (member, value) for everything a member holds; NULL links nobody.
    Holders of a value are all linked to the smallest of them, not to each other, so a
    value that very many share costs one link for each. ``group_id`` is the group's smallest member.
    """
    members = members.select(member).where(F.col(member).isNotNull()).distinct()
    held = materialize(holds.where("value IS NOT NULL").select(member, "value").distinct().join(members, member, "left_semi"), "held")
    shared = held.groupBy("value").agg(F.min(member).alias("b"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    links = materialize(lookup_join(held, shared, "value", "inner").select(F.col(member).alias("a"), "b").where("a <> b").distinct(), "links")
    roots = materialize(components(links), "roots")
    groups = roots.groupBy("root").agg(F.min("node").alias("group_id"), F.count("*").alias("group_size"))
    found = lookup_join(roots, groups, "root").select(F.col("node").alias(member), "group_id", "group_size")
    return members.join(found, member, "left").select(
        member, F.coalesce("group_id", member).alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))
