"""Near duplicates by an exact similarity join on word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold; documents reachable by links form a group. No linked pair
of different sets is missed, and no group is expanded into all of its pairs.

How the join works:

* Documents with the same set form one class; only classes are joined.
* Shingles get one order for the whole corpus, rare ones first. Two sets that
  reach the threshold share a shingle within the first few of each, so only
  those are indexed. How common a shingle is comes from a table of counts by
  hash bucket, of fixed size, over all documents.
* A shingle met only once links nothing and is dropped. Only rare shingles need
  that check; common ones are kept as they are, so no long list meets in a task.
* Every set has a small sketch: the parity of its shingles by hash bucket. The
  buckets in which two sketches differ are at most as many as the shingles in
  which the sets differ, so pairs that differ in too many are left out unread.
* Index lists are cut into blocks by set size and position. Size and position
  bound how much two sets can share, so whole blocks are skipped.
* Sets share answers. Every set is first compared with the leader of its lists,
  the earliest document, which is the likeliest original of the copies.
  What a verified leader links to, the set reaches through it, so its own
  answer is completed only by the list members outside of the leader's group.

A large group of copies thus costs about one comparison a member. Sets are
held as 64-bit hashes (see ``words``).

Odd input: texts without words are linked with nothing and form groups of
their own; rows that repeat an id and a text belong together; a null id never
names a group unless no member has an id; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import set_apart
from ledgerline.llm.scratch import Scratch
from ledgerline.llm.words import batch_words, small_batches, window_hashes
from ledgerline.operators.skew import broadcast_if_small

WORDS = 5
PERCENT = 80

#: Buckets of the table of shingle counts, and the slices in which tasks add them up.
BUCKETS = 1 << 20
SLICES = 256
#: A shingle is common when its bucket holds so many times the mean, and so many more.
COMMON_TIMES, COMMON_MORE = 4, 1000
#: 64-bit parts of a set's sketch.
SKETCH = 4
#: Most sketches that are sent to every executor; beyond that the join shuffles.
BROADCAST_SKETCHES = 100_000
#: Most keys (one 64-bit number each) that are sent to every executor; beyond that the join shuffles.
BROADCAST_KEYS = 1_000_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, last, hashes, bounds in batch_words(texts):
        windows = window_hashes(hashes, words) if len(hashes) >= words else hashes[:0]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(windows[a:b - words + 1] if b - a >= words else window_hashes(hashes[a:b], words))


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of how many shingles fall into each of 64 * SKETCH buckets."""
    odd = np.bincount((shingles & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of the corpus fall into each bucket; the table's size is fixed."""
    width = BUCKETS // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, _, hashes, _ in batch_words(batch.column("text")):
                if len(hashes) >= words:
                    table += np.bincount(_bucket(window_hashes(hashes, words)), minlength=BUCKETS)
        parts = np.minimum(table, 0xFFFFFFFF).astype("<u4").reshape(SLICES, width)
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())],
                                         names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                sums[k] = np.minimum(sums.get(k, 0) + np.frombuffer(counts, "<u4").astype(np.int64), 0xFFFFFFFF)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.astype("<u4").tobytes() for x in sums.values()], pa.binary())],
                                         names=["slice", "counts"])

    schema = "slice int, counts binary"
    table = np.zeros((SLICES, width), dtype=np.uint32)
    for row in docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        table[row["slice"]] = np.frombuffer(row.counts, "<u4")
    return table.reshape(-1)


def signatures(docs: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per document: row_key, doc_id, n_shingles, set_id, sketch, the indexed shingles, rarest first, and how many of those are not common."""
    common = int(counts.mean() * COMMON_TIMES) + COMMON_MORE
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, ids, sketches, lengths, indexed, rare = [], [], [], [], [], []
            for found in shingle_sets(batch.column("text"), words):
                n = len(found)
                sizes.append(n)
                ids.append(int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True) if n else None)
                sketches.append(_sketch(found))
                often = shared.value[_bucket(found)]
                order = np.argsort(often, kind="stable")[:n + (-percent * n) // 100 + 1 if n else 0]
                first = found[order]
                rare.append(int(np.searchsorted(often[order], common)))
                lengths.append(len(first))
                indexed.append(first.view(np.int64))
            offsets = np.concatenate(([0], np.cumsum(np.array(lengths, np.int64)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(sketches, pa.list_(pa.int64())),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(indexed) if indexed else [], pa.int64())),
                 pa.array(rare, pa.int64())],
                names=["row_key", "doc_id", "n_shingles", "set_id", "sketch", "indexed", "rare"])

    return docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text").mapInArrow(
        run, "row_key long, doc_id long, n_shingles long, set_id long, sketch array<long>, indexed array<long>, rare long")


def _can_link(percent: int, n: str, at: str, m: str, there: str) -> Column:
    """Whether sets of n and m shingles whose first common one stands at these positions can reach the threshold."""
    return F.expr(f"100 * least({n}, {m}) >= {percent} * greatest({n}, {m}) AND "
                  f"{100 + percent} * least({n} - {at}, {m} - {there}) >= {percent} * ({n} + {m})")


def _alike(percent: int, n: str, sketch: str, m: str, other: str) -> Column:
    """Whether sets of n and m shingles with these sketches can reach the threshold."""
    differ = " + ".join(f"bit_count({sketch}[{k}] ^ {other}[{k}])" for k in range(SKETCH))
    return F.expr(f"{100 + percent} * ({differ}) <= {100 - percent} * ({n} + {m})")


def _plausible(percent: int, pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose sketches are alike."""
    sketches = broadcast_if_small(classes.select("set_id", "n", "sketch"), BROADCAST_SKETCHES)
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs.where(_alike(percent, "n_a", "sketch_a", "n_b", "sketch_b")).select("a", "b")


def _verified(scratch: Scratch, pairs: DataFrame, docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of classes whose full sets reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [x.view(np.int64) for x in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(sets, pa.list_(pa.int64()))], names=["set_id", "shingles"])

    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    keys = scratch.keep(classes.join(broadcast_if_small(needed, BROADCAST_KEYS), "set_id").select("set_id", "row_key"), "needed")
    sets = scratch.keep(docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
                       .join(broadcast_if_small(keys, BROADCAST_KEYS), "row_key").select("set_id", "text")
                       .mapInArrow(run, "set_id long, shingles array<long>"), "sets")
    once = sets.dropDuplicates(["set_id"])
    both = (pairs.join(once.select(F.col("set_id").alias("a"), F.col("shingles").alias("_of_a")), "a")
            .join(once.select(F.col("set_id").alias("b"), F.col("shingles").alias("_of_b")), "b")
            .select("a", "b", F.size("_of_a").alias("n"), F.size("_of_b").alias("m"),
                    F.size(F.array_intersect("_of_a", "_of_b")).alias("common")))
    links = scratch.keep(both.where(f"100 * common >= {percent} * (n + m - common)").select("a", "b"), "links")
    scratch.release(keys, sets)
    return links


def _position_block(at: Column) -> Column:
    return F.floor(F.log2(at + 1) / 3)


def _blocks(percent: int, index: DataFrame) -> DataFrame:
    """Adds the block of each index entry: a band of set sizes and a range of positions, each eight times the last."""
    return index.withColumn("band", F.floor(F.log("n") / math.log(100 / percent))).withColumn("block", _position_block(F.col("at")))


def _probes(percent: int, entries: DataFrame) -> DataFrame:
    """Each entry once for every block that may hold a partner; all other blocks of its list are skipped.

    The further on an entry stands in its own set, the smaller its partners must be, and the smaller they
    are, the earlier in them the shared shingle must stand. The ones added and taken off cover rounding.
    """
    near = entries.withColumn("band", F.explode(F.expr("sequence(band - 1, band + 1)")))
    edge = math.log(100 / percent)
    largest = F.least(F.exp((F.col("band") + 1) * edge) + 1, F.col("n") * 100 / percent,
                      (F.col("n") - F.col("at")) * (100 + percent) / percent - F.col("n") + 1)
    furthest = F.floor((F.col("_largest") * 100 - F.col("n") * percent) / (100 + percent))
    return (near.withColumn("_largest", largest).where(F.col("_largest") >= F.exp(F.col("band") * edge) - 1)
            .withColumn("_furthest", furthest).where("_furthest >= 0")
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), _position_block(F.col("_furthest"))))).drop("_furthest", "_largest"))


def connected(scratch: Scratch, links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); nodes reachable from each other share a root.

    Every round points each node at its smallest neighbour and contracts the links accordingly, which at
    least halves the nodes that still have a link.
    """
    nodes = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = scratch.keep(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "steps")
        moved = step.withColumnRenamed("a", "root")
        nodes = step.select(F.col("a").alias("node"), F.col("to").alias("root")) if nodes is None else scratch.keep(
            nodes.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        links = scratch.keep(links.join(step.withColumnRenamed("to", "x"), "a").join(
            step.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return nodes if nodes is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: row_key, doc_id, n_shingles, component_id (smallest id of its group)."""
    scratch = Scratch(docs.sparkSession)
    signed = scratch.keep(signatures(docs, shingle_counts(docs, words), words, percent), "signatures")
    rows = scratch.keep(signed.select("row_key", "doc_id", "n_shingles", "set_id"), "members")
    indexed = scratch.keep(signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.first("row_key").alias("row_key"), F.first("n_shingles").alias("n"),
        F.first("sketch").alias("sketch"), F.first("indexed").alias("indexed"), F.first("rare").alias("rare")), "indexed")
    scratch.release(signed)
    classes = scratch.keep(indexed.drop("indexed", "rare"), "classes")
    entries = indexed.select("set_id", "first_doc", "n", "rare", F.posexplode("indexed").alias("at", "shingle"))
    rare = entries.where("at < rare").withColumn("_met", F.count("*").over(Window.partitionBy("shingle"))).where("_met > 1")
    index = scratch.keep(entries.where("at >= rare").unionByName(rare.drop("_met")).drop("rare"), "index")
    scratch.release(indexed)

    leaders = index.groupBy("shingle").agg(F.min(F.struct("first_doc", "set_id", "n", "at")).alias("l"))
    led_by = (index.join(leaders, "shingle").where("set_id <> l.set_id")
              .where(_can_link(percent, "n", "at", "l.n", "l.at"))
              .select(F.col("l.set_id").alias("a"), F.col("set_id").alias("b")).distinct())
    first = scratch.keep(_plausible(percent, led_by, classes), "pairs")
    links = _verified(scratch, first, docs, classes, words, percent)

    led = connected(scratch, links).select(F.col("node").alias("set_id"), F.col("root").alias("group"))
    known = _blocks(percent, index.join(broadcast_if_small(led, BROADCAST_KEYS), "set_id", "left")
                    .withColumn("group", F.coalesce("group", "set_id")))
    main = (known.groupBy("shingle", "group").count().groupBy("shingle")
            .agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("groups"))
            .where("groups > 1").select("shingle", "main"))
    sketches = broadcast_if_small(classes.select("set_id", "sketch"), BROADCAST_SKETCHES)
    open_lists = scratch.keep(known.drop("first_doc").join(broadcast_if_small(scratch.keep(main, "main"), BROADCAST_KEYS), "shingle")
                              .join(sketches, "set_id"), "open")
    scratch.release(index)
    probes = _probes(percent, open_lists.where("group <> main")).select(
        "shingle", "band", "block", *[F.col(c).alias(f"p_{c}") for c in ("set_id", "n", "at", "group", "sketch")])
    rest = (open_lists.join(probes, ["shingle", "band", "block"]).where("group <> p_group")
            .where(_can_link(percent, "n", "at", "p_n", "p_at")).where(_alike(percent, "n", "sketch", "p_n", "p_sketch"))
            .select(F.least("set_id", "p_set_id").alias("a"), F.greatest("set_id", "p_set_id").alias("b")).distinct())
    links = links.unionByName(_verified(scratch, scratch.keep(rest.join(first, ["a", "b"], "left_anti"), "pairs"), docs, classes, words, percent))

    roots = connected(scratch, links)
    members = roots.join(classes.select(F.col("set_id").alias("node"), "first_doc"), "node")
    named = members.join(members.groupBy("root").agg(F.min("first_doc").alias("_named")), "root").select(F.col("node").alias("set_id"), "_named")
    groups = classes.select("set_id", "first_doc").join(named, "set_id", "left") \
        .select("set_id", F.coalesce("_named", "first_doc").alias("component_id"))
    return scratch.finish(rows.join(groups, "set_id", "left").select(
        "row_key", "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id")), "near_duplicate_groups")


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents with the smallest id of each group, with all their columns."""
    gone = near_duplicate_groups(docs, words, percent).where(
        "doc_id <> component_id OR doc_id IS NULL AND component_id IS NOT NULL").select("row_key").distinct()
    rows, own = set_apart(docs, ("doc_id", "text"))
    return rows.withColumn("row_key", F.xxhash64("doc_id", "text")).join(broadcast_if_small(gone, BROADCAST_KEYS), "row_key", "left_anti").select(*own)
