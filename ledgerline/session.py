"""Session settings and the shared working folder for persisted state.

Jobs that keep state between runs (curated tables, staging, snapshots, the
fact, landing manifests, streaming checkpoints) write it under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so a lost executor never loses committed state.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of this library expects; all are public Spark options.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def state_root(spark: SparkSession) -> str:
    """The shared folder for persisted state, read from ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh folder of its
    own (everything runs on one machine there); a cluster session without it
    is refused, since a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the state root for one job's state."""
    return f"{state_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def kept_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder in which a job keeps ``name`` between runs over the same input folder."""
    return f"{state_root(spark)}/kept/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}/{name}"
