"""Tables kept between runs in buckets by key, of which a run rewrites only those it touches.

Each version is a small file that names the folder of every bucket. A run writes
new folders for the buckets that hold a key of its increment, then commits by
putting the next version file in place; all other buckets keep their files. The
version file also tells which batch of which source came last, so a batch that
is retried changes nothing, whatever other sources have written since.

Rows that a run leaves as they are lie in their buckets already, so they are
copied without a shuffle; only new ones are sorted into buckets. Each such copy
can add a file to a bucket, so once files are small, all rows are laid out anew.

A new column is added without touching old files, where it reads as NULL. A
column that is dropped or changes its type rewrites every bucket.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.skew import estimated_bytes, fits_broadcast, semi_join
from ledgerline.sources.store import list_dirs, list_files, read_text, remove_written, write_new_text, write_parquet

BUCKETS = 32
#: Rows lying in files of fewer bytes than this on average are put together again.
SMALL_FILE = 1 << 20

#: The rows of some buckets: either all of them, or first those that lie in their buckets already and then the new ones, if any.
Rows = DataFrame | tuple[DataFrame, DataFrame | None]


def beside(kept: DataFrame, new: DataFrame | None, *keys: DataFrame) -> Rows:
    """Rows of a table without some ``keys``, and the new ones.

    Taking out more keys than can be broadcast shuffles the rows, so all must be put into buckets again.
    """
    return (kept, new) if all(map(fits_broadcast, keys)) else kept if new is None else kept.unionByName(new)


def replace_keys(old: DataFrame, keys: DataFrame, key: str | list[str], new: DataFrame | None) -> Rows:
    """``old`` with ``new`` in place of all rows that have one of ``keys``."""
    keys = keys.select(key)
    return beside(semi_join(old, keys, key, anti=True), new, keys)


class KeyedTable:
    """A table under ``root`` whose rows lie in buckets by the hash of ``key``.

    Rows without a key are spread by the ``spread`` columns, which must never
    change for a row.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, spread: Sequence[str] = (), buckets: int = BUCKETS):
        self.spark, self.root, self.key, self.spread, self.buckets = spark, root.rstrip("/"), key, tuple(spread), buckets

    def _bucket(self, columns: Sequence[str]) -> Column:
        # NULL leaves a hash as it is, so an increment that holds only keys may lack the spreading columns.
        spread = [F.when(F.col(self.key).isNull(), F.col(c).cast("string")) for c in self.spread if c in columns]
        return F.pmod(F.xxhash64(F.col(self.key), *spread), F.lit(self.buckets)).cast("int")

    def state(self, version: int | None = None) -> dict:
        """A version (the newest by default): its number, the folders of the buckets, the schema, and the last batch of each source."""
        if version is None:
            numbers = [int(name[:-5]) for name in list_files(self.spark, f"{self.root}/versions") if name.endswith(".json")]
            version = max(numbers, default=0)
        if not version:
            return {"version": 0, "buckets": self.buckets, "folders": {}, "schema": None, "batches": {}}
        return json.loads(read_text(self.spark, f"{self.root}/versions/{version:012d}.json"))

    def _read(self, state: dict, buckets: Sequence[int] | None = None) -> DataFrame | None:
        if state["schema"] is None:
            return None
        schema = StructType.fromJson(state["schema"])
        folders = [f"{self.root}/{folder}" for bucket, folder in state["folders"].items() if buckets is None or int(bucket) in buckets]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def latest(self) -> DataFrame | None:
        """The whole table, or None if nothing was ever written."""
        return self._read(self.state())

    def changes(self, after: int) -> tuple[int, DataFrame | None]:
        """The newest version's number, and all rows that it or version ``after`` has and the other lacks.

        Only buckets that were rewritten in between are read.
        """
        old, new = self.state(after), self.state()
        moved = [int(b) for b in old["folders"].keys() | new["folders"].keys() if old["folders"].get(b) != new["folders"].get(b)]
        now = self._read(new, moved)
        before = self._read(old | {"schema": new["schema"]}, moved)
        return new["version"], None if now is None else before.exceptAll(now).unionByName(now.exceptAll(before))

    def last_batch(self, source: str):
        """What was last noted for ``source``."""
        return self.state()["batches"].get(source)

    def _laid_out(self, rows: Rows) -> DataFrame:
        """The rows with their bucket, together by bucket as far as they don't lie there already."""
        kept, new = rows if isinstance(rows, tuple) else (None, rows)
        if kept is not None and (estimated_bytes(kept) or 0) < SMALL_FILE * len(kept.inputFiles()):
            kept, new = None, kept if new is None else kept.unionByName(new)
        parts = [] if kept is None else [kept.withColumn("_bucket", self._bucket(kept.columns))]
        if new is not None:
            parts.append(new.withColumn("_bucket", self._bucket(new.columns)).hint("rebalance", "_bucket"))
        return reduce(DataFrame.unionByName, parts)

    def advance(self, increment: DataFrame, change: Callable[[DataFrame | None, DataFrame], Rows],
                source: str = "", batch=None, stored: bool = False) -> DataFrame:
        """Replace the buckets that hold a key of ``increment`` by ``change(their rows, increment)``.

        ``change`` gets None in place of the rows when the table is new. The increment is
        written first, unless it only reads ``stored`` files. Nothing happens when
        ``batch`` is what was last noted for ``source``.
        """
        state = self.state()
        self.buckets = state["buckets"]
        if batch is not None and state["batches"].get(source) == batch:
            return self._read(state)
        noted = f"{self.root}/increments/{uuid.uuid4().hex[:16]}"
        if not stored:
            write_parquet(increment, noted)
            increment = self.spark.read.parquet(noted)
        touched = [r[0] for r in increment.select(self._bucket(increment.columns)).distinct().collect()]
        new = self._laid_out(change(self._read(state, touched), increment))
        if state["schema"] is not None and touched:
            types = dict(new.dtypes)
            if any(types.get(name) != kind for name, kind in self._read(state, []).dtypes):
                touched = list(range(self.buckets))
                new = self._laid_out(change(self._read(state), increment))
        folder = f"data/{uuid.uuid4().hex[:16]}"
        folders = {b: f for b, f in state["folders"].items() if int(b) not in touched}
        if touched:
            write_parquet(new, f"{self.root}/{folder}", ["_bucket"])
            folders |= {name.split("=")[1]: f"{folder}/{name}" for name in list_dirs(self.spark, f"{self.root}/{folder}") if name.startswith("_bucket=")}
        number = state["version"] + 1
        schema = new.drop("_bucket").schema.jsonValue()
        for field in schema["fields"]:
            field["nullable"] = True
        write_new_text(self.spark, f"{self.root}/versions/{number:012d}.json", json.dumps({
            "version": number, "buckets": self.buckets, "folders": folders, "schema": schema,
            "batches": state["batches"] | ({source: batch} if batch is not None else {})}))
        if not stored:
            remove_written(self.spark, noted)
        return self.latest()

    def forget_older(self) -> list[str]:
        """Remove all content that the newest version doesn't use; return the folders left, which other runs wrote."""
        used, left = set(self.state()["folders"].values()), []
        for run in list_dirs(self.spark, f"{self.root}/data"):
            for name in list_dirs(self.spark, f"{self.root}/data/{run}"):
                if f"data/{run}/{name}" not in used:
                    try:
                        remove_written(self.spark, f"{self.root}/data/{run}/{name}")
                    except PermissionError:
                        left.append(f"{self.root}/data/{run}/{name}")
        return left
