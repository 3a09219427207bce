"""Persisted tables on plain Parquet: written snapshots and versioned state.

Overwriting a path that the same plan reads destroys it, so stateful jobs
never overwrite: each run writes a new version folder from the last committed
one. A version is committed once Spark's ``_SUCCESS`` marker exists; a retried
run finds its version committed and does nothing, and a half-written version
is simply written again. Paths go through the Hadoop file-system API, so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import new_run_folder

#: Settings while a table is written: Spark removes the query's shuffle files as soon as it ends, and hands
#: rows to Python workers about 4 MB at a time, since thousands of long texts at once would fill an executor.
WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
           "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all, and never in place of another."""
    fs, p = _fs_path(spark, path)
    draft = _fs_path(spark, f"{path}.{uuid.uuid4().hex[:12]}.draft")[1]
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if fs.exists(p) or not fs.rename(draft, p):
        fs.delete(draft, False)
        raise FileExistsError(path)


@contextmanager
def _writing(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in WRITING}
    for name, value in WRITING.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


#: Folders that this process wrote; nothing else is ever removed.
_WRITTEN: set[str] = set()


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder of this run, or one inside of it. Any other is refused."""
    if not any(path == own or path.startswith(f"{own}/") for own in _WRITTEN):
        raise PermissionError(f"{path} was not written by this run")
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df``. Its shuffle files go right after: later steps read the written table, not the plan."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _writing(df.sparkSession):
        if not path_exists(df.sparkSession, path):
            _WRITTEN.add(path)
        writer.parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the state root and read it back.

    Cuts the lineage (a lost executor recomputes from the written files, not
    from the whole plan) and lets later size checks read file metadata.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    write_parquet(df, path)
    return spark.read.parquet(path)


class VersionedTable:
    """A table kept between runs as numbered, immutable version folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def committed(self) -> list[int]:
        versions = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("v=") and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                versions.append(int(name[2:]))
        return sorted(versions)

    def is_committed(self, version: int) -> bool:
        return path_exists(self.spark, f"{self._dir(version)}/_SUCCESS")

    def read(self, *versions: int) -> DataFrame:
        """The rows of one version, or of several that each hold a part of the table."""
        return self.spark.read.parquet(*map(self._dir, versions))

    def latest(self, before: int | None = None) -> DataFrame | None:
        versions = [v for v in self.committed() if before is None or v < before]
        return self.read(versions[-1]) if versions else None

    def latest_version(self) -> int | None:
        versions = self.committed()
        return versions[-1] if versions else None

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` unless that version is already committed."""
        if not self.is_committed(version):
            write_parquet(df, self._dir(version))
        return self.read(version)

    def create_if_absent(self, empty: DataFrame) -> None:
        """Commit an empty version 0 with the given schema when the table has none."""
        if not self.committed():
            self.commit(empty.limit(0), 0)
