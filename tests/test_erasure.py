"""Erasure leaves no stored file with an erased value, keeps all rows, and changes nothing the second time."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.erasure import erase
from ledgerline.plans.erasing import PERSONAL, customer_layers, erase_customers
from ledgerline.session import new_run_folder
from ledgerline.sources.store import remove_written
from tests.rows import rows_of


def _stored(root):
    """Every personal value in any file under ``root``, with its customer."""
    out = set()
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        for row in pq.ParquetFile(path).read().to_pylist():
            out |= {(row["customer_id"], c) for c in PERSONAL if row.get(c) is not None}
    return out


def test_no_stored_file_holds_an_erased_value(spark, tmp_path, data_root):
    root = str(tmp_path / "layers")
    tables = customer_layers(spark, os.path.join(data_root, "odd"), root)
    before = {name: rows_of(t.latest().drop(*PERSONAL)) for name, t in tables.items()}
    some = [r[0] for r in tables["bronze"].latest().where("customer_id IS NOT NULL").select("customer_id").distinct().orderBy("customer_id").limit(3).collect()]
    assert {i for i, _ in _stored(root)} >= set(some)
    keys = spark.createDataFrame([(i,) for i in (*some, -5, None)], "customer_id long")
    for _ in range(2):
        assert not any(erase(list(tables.values()), keys, PERSONAL).values())
        held = {i for i, _ in _stored(root)}
        assert held and not held & set(some)
        assert {name: rows_of(t.latest().drop(*PERSONAL)) for name, t in tables.items()} == before


def test_rows_of_the_dimension_stay(spark, data_root):
    root = new_run_folder(spark, "erasure")
    found = erase_customers(spark, os.path.join(data_root, "sf0.001"), root)
    assert found.where(F.coalesce(*PERSONAL).isNull()).count() > 0
    assert found.columns[:2] == ["customer_id", "full_name"]


def test_folders_of_others_are_never_removed(spark, tmp_path):
    folder = tmp_path / "theirs"
    folder.mkdir()
    with pytest.raises(PermissionError):
        remove_written(spark, str(folder))
    assert folder.exists()
