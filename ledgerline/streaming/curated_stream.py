"""Merge a bronze feed, read as a stream, into its curated table.

The stream reads the bronze Parquet folder with the declared schema and a
checkpoint, so every micro-batch holds only rows not consumed before, and a
restart resumes after the last committed offset. Each micro-batch is reduced to
one row per key and merged into the buckets of the curated table that hold its
keys. The table notes the last batch of every checkpoint, so a retried batch
changes nothing, and several streams can feed one table. No watermark is used:
late landings are ordinary rows, and the merge keeps the latest landed row per key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.operators.merge import merge_latest, newest_parts
from ledgerline.sources.keyed import KeyedTable, beside


def start_curated_stream(spark: SparkSession, source_dir: str, schema: StructType, key: str,
                         table_root: str, checkpoint: str, now: dt.datetime, *,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None,
                         order: Sequence[str] = ("landed_at", "_file", "_row"),
                         available_now: bool = True, processing_time: str | None = None,
                         after_batch: Callable[[], None] | None = None):
    """Start the streaming merge; returns the running ``StreamingQuery``.

    ``available_now`` drains what is there and stops (a scheduled run);
    ``processing_time`` (for example ``'20 minutes'``) keeps polling instead.
    ``after_batch`` is called once each batch is merged, also when it is retried.
    """
    table = KeyedTable(spark, table_root, key, spread=order[1:])

    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.advance(merge_latest(batch, key, now, order), lambda old, new: new if old is None else beside(
            *newest_parts(old, new, key, order), new), checkpoint, batch_id)
        if after_batch:
            after_batch()

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now and not processing_time \
        else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_curated_stream(spark: SparkSession, source_dir: str, schema: StructType, key: str,
                       table_root: str, checkpoint: str, now: dt.datetime, **options) -> DataFrame:
    """Drain the feed once (available-now trigger) and return the curated table."""
    query = start_curated_stream(spark, source_dir, schema, key, table_root, checkpoint, now,
                                 available_now=True, **options)
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"curated stream failed: {exc}")
    merged = KeyedTable(spark, table_root, key).latest()
    return spark.createDataFrame([], schema) if merged is None else merged
