"""Session settings and the shared folder where jobs keep their tables."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.tagtide.workspace"


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on.

    All days and months are UTC, and timestamps are written as INT64 micros so
    that Parquet min/max statistics let scans skip row groups.  Streams keep their
    state in RocksDB, on disk, since sets of seen events only grow.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return spark


def workspace(spark: SparkSession) -> str:
    """The shared folder for job output, state and checkpoints.

    ``spark.tagtide.workspace`` wins; otherwise the cluster's
    ``spark.checkpoint.dir``, then the session's SQL warehouse folder, which a
    cluster also places on shared storage.  A session that sets none of them
    runs locally, and the warehouse folder is then a local one.
    """
    root = spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        ck = spark.sparkContext.getCheckpointDir()
        if ck:
            root = posixpath.dirname(ck.rstrip("/"))
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.tagtide.workspace) to a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the workspace for one run of ``job``."""
    return f"{workspace(spark)}/tagtide/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` a reliable folder below the workspace if it lacks one."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{workspace(spark)}/tagtide/rdd-checkpoints")
