"""Writing tables."""

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.sources.store import materialize


def test_long_texts_reach_python_a_few_megabytes_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("x"), 5000).alias("text"))
    found = [r.size for r in materialize(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) > 20_000_000 and max(found) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
