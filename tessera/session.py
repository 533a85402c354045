"""Session construction and shared working folders.

Jobs that write intermediate or final tables put them under the shared folder
named by ``spark.checkpoint.dir``: on a cluster that folder lives on storage
every executor can reach, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here is written for: adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed join partitions;
# session time zone UTC keeps date and timestamp arithmetic stable; streaming
# state lives in RocksDB (off the JVM heap, spilling to local disk) with
# changelog checkpoints, so large keyed state neither exhausts executor memory
# nor rewrites whole snapshots every batch.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with ``DEFAULT_CONF`` plus the caller's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is unset and the session runs in local mode (a single
    machine, as in tests), a fresh folder under the system temporary folder is
    used instead and registered as the checkpoint folder. On a cluster an unset
    setting is an error: executors need storage they can all reach."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that write tables need a shared "
                "folder reachable from every executor"
            )
        root = tempfile.mkdtemp(prefix="run-")
        context.setCheckpointDir(root)
        root = context.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera-runs/{job}/{uuid.uuid4().hex}"
