"""Session construction and the locations the jobs write to.

Stored tables live under one store root. On a cluster that root must be a
shared folder: it is taken from `spark.rinkframe.store`, else from a folder
inside the session's `spark.checkpoint.dir`. Only a local-mode session with
neither setting falls back to a fresh private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "spark.rinkframe.store"
# Version of the stored-table layout; a new layout gets new folders instead of
# mixing partition schemes with tables written by an older version.
STORE_LAYOUT = 4
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "rinkframe", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the session zone is UTC because every feed timestamp is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Lets the join that picks each game's latest body drop superseded
        # fetches before they are shuffled.
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        # Streaming state (one row per game for the scoreboard) lives in
        # RocksDB on local disk instead of the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Checkpoint files go once nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up if the context lacks one.

    The configured `spark.checkpoint.dir` is used as is. Only a local-mode
    session without one gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="rinkframe-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_root(spark: SparkSession) -> str:
    """Root folder of all stored tables for this session."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/") + "/rinkframe-store"
    if not _is_local(spark):
        raise RuntimeError(f"set {STORE_CONF} or {CHECKPOINT_CONF} to a shared folder")
    root = tempfile.mkdtemp(prefix="rinkframe-store-")
    spark.conf.set(STORE_CONF, root)
    return root


def store_for(spark: SparkSession, source_dir: str) -> str:
    """Store folder for the tables derived from one source folder.

    Each source folder gets its own store, so jobs over different inputs never
    overwrite each other's tables.
    """
    source = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    label = os.path.basename(source.rstrip("/")) or "root"
    return f"{store_root(spark)}/{label}-{digest}-v{STORE_LAYOUT}"
