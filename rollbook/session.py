"""Session helpers: the shared folder for checkpoints and job output."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep stream checkpoints, lineage cuts and run folders below it, so an
    executor or driver restart finds them on the shared file system. A local session
    without the setting gets a temporary folder; on a cluster it is an error.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="rollbook-")
        spark.conf.set(CHECKPOINT_KEY, root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# Session settings the harvest jobs are designed for.  They are applied by
# whoever builds the session (``SparkSession.builder.config(...)``); the jobs
# never change session settings themselves.
RECOMMENDED_CONF = {
    # re-plan joins and aggregates from measured sizes; split skewed join partitions
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # ledgers and pages are Parquet; text stays text
    "spark.sql.parquet.filterPushdown": "true",
    # dates in the crawl log are read and written in UTC
    "spark.sql.session.timeZone": "UTC",
    # streaming dedupe state grows with every key ever seen: keep it in RocksDB
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
