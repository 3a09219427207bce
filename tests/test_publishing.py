"""Published tables: found by name from another process, swapped as a whole; star filters on built rows."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from ledgerline.operators.star import Dimension, star_rows
from ledgerline.plans.publishing import publish_warehouse
from ledgerline.session import new_run_folder
from ledgerline.sources.published import Published
from tests.rows import rows_of

OTHER_SESSION = """
import sys
from ledgerline.session import build_session
from ledgerline.sources.published import Published
spark = build_session("local[2]")
for schema, table in Published(spark, sys.argv[1]).attach():
    found = spark.table(f"{schema}.{table}")
    print("FOUND", schema, table, found.count(), len(found.columns))
"""


def test_another_session_finds_all_tables_and_a_second_run_changes_nothing(spark, data_root):
    root = new_run_folder(spark, "published")
    first = rows_of(publish_warehouse(spark, os.path.join(data_root, "odd"), root))
    content = {name: rows_of(spark.table(name).select(F.xxhash64("*"))) for name in ("dw.fct_transactions", "certified.dim_cards")}
    assert len(first) == 17
    out = subprocess.run([sys.executable, "-c", OTHER_SESSION, root], capture_output=True, text=True, check=True).stdout
    seen = [line.split()[1:] for line in out.splitlines() if line.startswith("FOUND")]
    assert sorted((s, t, int(n), int(c)) for s, t, n, c in seen) == first
    assert rows_of(publish_warehouse(spark, os.path.join(data_root, "odd"), root)) == first
    assert {name: rows_of(spark.table(name).select(F.xxhash64("*"))) for name in content} == content
    for table in ("certified.dim_cards", "certified.v_customers_portfolio"):
        assert spark.table(table).where(F.regexp_count("masked_pan", F.lit("[0-9]")) > 4).count() == 0


def test_content_and_columns_are_swapped(spark):
    published = Published(spark, new_run_folder(spark, "published"))
    published.publish("swap", "t", spark.range(3))
    again = published.publish("swap", "t", spark.createDataFrame([("x", 1)], "a string, b int"))
    assert rows_of(again) == [("x", 1)] and rows_of(spark.table("swap.t")) == [("x", 1)]
    assert published.publish("swap", "t", spark.range(0)).columns == ["id"]


def test_filters_restrict_and_unfiltered_dimensions_do_not(spark):
    fact = spark.createDataFrame([("a", "k", 1.0), ("b", "k", 2.0), (None, None, 4.0), ("gone", "m", 8.0)], "c string, d string, x double")
    people = spark.createDataFrame([("a", "north", True), ("b", "south", False)], "c string, region string, is_current boolean")
    cards = spark.createDataFrame([("k", "gold")], "d string, product string")

    def total(*dims):
        return star_rows(fact, *dims).agg(F.sum("x")).first()[0]

    assert total(Dimension(people, "c"), Dimension(cards, "d", take=["product"])) == 15
    assert total(Dimension(people, "c", F.lit(True))) == 3
    assert total(Dimension(people, "c", F.col("is_current"), ["region"]), Dimension(cards, "d")) == 1
    assert total(Dimension(people, "c", F.col("region") == "south"), Dimension(cards, "d", F.lit(True), ["product"])) == 2
    assert total(Dimension(cards, "d", F.col("product") == "none")) is None
