"""Tables published under stable names, found by any session without a metastore database.

A published table is a folder ``<root>/<schema>/<table>``. New content is written
beside the old, then a version file that names it is put in place, so the content
changes as a whole. A session that attaches the root finds every table by schema
and name in its catalogue, as a view of the newest content.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.store import list_dirs, list_files, read_text, write_new_text, write_parquet


def _quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


class Published:
    """The published tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self, schema: str, table: str) -> list[int]:
        files = list_files(self.spark, f"{self.root}/{schema}/{table}/versions")
        return sorted(int(name[:-5]) for name in files if name.endswith(".json"))

    def _register(self, schema: str, table: str) -> None:
        folder = f"{self.root}/{schema}/{table}"
        newest = json.loads(read_text(self.spark, f"{folder}/versions/{self._versions(schema, table)[-1]:012d}.json"))
        location = f"{self.root}/{schema}".replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(schema)} LOCATION '{location}'")
        content = f"{folder}/{newest['folder']}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {_quoted(schema, table)} AS SELECT * FROM parquet.{_quoted(content)}")

    def publish(self, schema: str, table: str, content: DataFrame) -> DataFrame:
        """Let ``schema.table`` hold exactly the rows and columns of ``content``."""
        folder = f"data/{uuid.uuid4().hex[:16]}"
        write_parquet(content, f"{self.root}/{schema}/{table}/{folder}")
        number = ([0] + self._versions(schema, table))[-1] + 1
        write_new_text(self.spark, f"{self.root}/{schema}/{table}/versions/{number:012d}.json", json.dumps({"folder": folder}))
        self._register(schema, table)
        return self.spark.table(_quoted(schema, table))

    def attach(self) -> list[tuple[str, str]]:
        """Enter every published table into this session's catalogue; return their schemas and names."""
        found = [(schema, table) for schema in list_dirs(self.spark, self.root)
                 for table in list_dirs(self.spark, f"{self.root}/{schema}") if self._versions(schema, table)]
        for schema, table in found:
            self._register(schema, table)
        return sorted(found)
