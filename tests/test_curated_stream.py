"""The curated stream over tables of several files, restarts and new checkpoints."""

import datetime as dt

from ledgerline.functions.timeexpr import ts_literal
from ledgerline.streaming.curated_stream import run_curated_stream

NOW = dt.datetime(2024, 6, 1)


def _land(spark, folder, ids):
    rows = spark.range(1).selectExpr(f"explode(array({', '.join(map(str, ids))})) AS id").selectExpr(
        "CAST(id AS long) AS id", "TIMESTAMP_NTZ'2024-05-01 00:00:00' AS landed_at", "'f' AS _file", "CAST(id AS long) AS _row")
    rows.repartition(3).write.mode("append").parquet(folder)
    return rows.schema


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_folder_restart_and_new_checkpoint(spark, tmp_path):
    source, table = str(tmp_path / "feed.parquet"), str(tmp_path / "table")
    schema = _land(spark, source, [1, 2, 3, 4])
    pattern = str(tmp_path / "feed.parque[t]")

    def run(checkpoint):
        return _ids(run_curated_stream(spark, pattern, schema, "id", table, str(tmp_path / checkpoint), NOW))

    assert run("a") == [1, 2, 3, 4]
    _land(spark, source, [5, 6])
    assert run("a") == [1, 2, 3, 4, 5, 6]
    _land(spark, source, [7])
    assert run("b") == [1, 2, 3, 4, 5, 6, 7]


def test_time_literals_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.range(1).select(ts_literal(NOW).cast("string")).first()[0] == "2024-06-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_two_streams_take_turns_on_one_table(spark, tmp_path):
    table = str(tmp_path / "table")
    schema = _land(spark, str(tmp_path / "one"), [1])
    _land(spark, str(tmp_path / "two"), [10])

    def run(name):
        return _ids(run_curated_stream(spark, str(tmp_path / name), schema, "id", table, str(tmp_path / f"c-{name}"), NOW))

    assert run("one") == [1] and run("two") == [1, 10]
    _land(spark, str(tmp_path / "one"), [2])
    assert run("one") == [1, 2, 10]
    _land(spark, str(tmp_path / "two"), [11])
    assert run("two") == [1, 2, 10, 11]
