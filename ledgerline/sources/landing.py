"""Extract net changes to a Parquet landing zone and load landed files into bronze.

Landing layout: ``<root>/<table>/dt=<yyyyMMdd>/window=<first>_<last LSN>/`` by
**run date**; a retried run finds its window landed and writes only what is
missing. Beside it lies an
append-only manifest at ``<root>/_manifest`` with one row per table and run
(row counts and the LSN bounds of the window). A later run resumes strictly
after the largest LSN the manifest records for the table; an empty window
lands no file and records NULL bounds, which keeps the previous last LSN.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.timeexpr import ts_literal
from ledgerline.operators.skew import broadcast_if_small
from ledgerline.operators.cdc import OP_DELETE, OP_INSERT, OP_UPDATE, lsn_window, net_changes
from ledgerline.sources.store import VersionedTable, list_dirs, path_exists

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("run_dt", T.StringType()),
    T.StructField("rows_landed", T.LongType()), T.StructField("deletes", T.LongType()),
    T.StructField("inserts", T.LongType()), T.StructField("updates", T.LongType()),
    T.StructField("min_lsn", T.StringType()), T.StructField("max_lsn", T.StringType()),
])


@dataclass(frozen=True)
class ChangeSource:
    """A change log and how to collapse it: its key and payload columns."""
    log: DataFrame
    key: str
    payload: Sequence[str]


def last_landed_lsn(spark: SparkSession, root: str, table: str) -> str | None:
    """Largest LSN the manifest records for ``table`` (None before the first landing)."""
    path = f"{root}/_manifest"
    if not path_exists(spark, path):
        return None
    return (spark.read.schema(MANIFEST_SCHEMA).parquet(path).where(F.col("table_name") == table)
            .agg(F.max("max_lsn")).first()[0])


def extract_land(spark: SparkSession, sources: Mapping[str, ChangeSource], root: str, now: dt.datetime,
                 windows: Mapping[str, tuple[str | None, str | None]] | None = None) -> DataFrame:
    """Land each table's net changes for one run and return this run's manifest rows.

    Without an explicit ``from_lsn`` a table resumes strictly after its last
    landed LSN. Each table costs one aggregation over its window (bounds and
    counts of the net changes) and one write.
    """
    windows = windows or {}
    run_dt = now.strftime("%Y%m%d")
    manifest = []
    for table, src in sources.items():
        from_lsn, to_lsn = windows.get(table, (None, None))
        exclusive = False
        if from_lsn is None:
            from_lsn, exclusive = last_landed_lsn(spark, root, table), True
        window = lsn_window(src.log, from_lsn, to_lsn, exclusive_from=exclusive)
        bounds = window.agg(F.min("start_lsn").alias("lo"), F.max("start_lsn").alias("hi")).first()
        counts = {"rows": 0, OP_DELETE: 0, OP_INSERT: 0, OP_UPDATE: 0}
        if bounds["lo"] is not None:
            net = net_changes(window, src.key, src.payload)
            tally = net.agg(F.count(F.lit(1)).alias("rows"),
                            *[F.count_if(F.col("net_op") == op).alias(str(op))
                              for op in (OP_DELETE, OP_INSERT, OP_UPDATE)]).first()
            counts = {"rows": tally["rows"], **{op: tally[str(op)] for op in (OP_DELETE, OP_INSERT, OP_UPDATE)}}
            if counts["rows"]:
                # A retry finds its window landed, also when the first attempt ran on another date.
                name = f"window={bounds['lo']}_{bounds['hi']}"
                if not any(path_exists(spark, f"{root}/{table}/{date}/{name}/_SUCCESS") for date in list_dirs(spark, f"{root}/{table}")):
                    net.write.mode("append").parquet(f"{root}/{table}/dt={run_dt}/{name}")
        manifest.append((table, run_dt, counts["rows"], counts[OP_DELETE], counts[OP_INSERT],
                         counts[OP_UPDATE], bounds["lo"], bounds["hi"]))
    rows = spark.createDataFrame(manifest, MANIFEST_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{root}/_manifest")
    return rows


def landed_schema(src_schema: T.StructType, key: str, payload: Sequence[str]) -> T.StructType:
    """Schema of landed net-change files: key, net_op, last_lsn, payload."""
    types = {f.name: f.dataType for f in src_schema}
    return T.StructType([T.StructField(key, types[key]), T.StructField("net_op", T.IntegerType()),
                         T.StructField("last_lsn", T.StringType()),
                         *[T.StructField(c, types[c]) for c in payload]])


def load_bronze(spark: SparkSession, landing_dir: str, schema: T.StructType, bronze_columns: Sequence[str],
                bronze_root: str, now: dt.datetime) -> DataFrame:
    """Append landed files not loaded before to bronze, stamping load time, file and row.

    Reads with the declared schema (partition folders add ``dt``, which bronze
    drops); ``_file`` is the file's full path and ``_row`` its 0-based
    position, both from the scan's file metadata. Files already present in
    bronze are skipped, so loading the same files again adds nothing. Every
    load writes only its own rows, as one more part of the bronze table.
    Before the first landing, bronze is empty.
    """
    table = VersionedTable(spark, bronze_root)
    if not path_exists(spark, landing_dir):
        columns = [f for f in schema if f.name in bronze_columns]
        lineage = [T.StructField("landed_at", T.TimestampNTZType()), T.StructField("_file", T.StringType()),
                   T.StructField("_row", T.LongType())]
        empty = spark.createDataFrame([], T.StructType(columns + lineage))
        return empty.select(*bronze_columns, "landed_at", "_file", "_row")
    landed = spark.read.schema(schema).parquet(landing_dir).select(
        *bronze_columns, ts_literal(now).alias("landed_at"),
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").cast("bigint").alias("_row"))
    loads = table.committed()
    if loads:
        loaded_files = table.read(*loads).select("_file").distinct()
        landed = landed.join(broadcast_if_small(loaded_files), "_file", "left_anti").select(*landed.columns)
    if not loads or not landed.isEmpty():
        loads.append(max(loads, default=0) + 1)
        table.commit(landed, loads[-1])
    return table.read(*loads)
