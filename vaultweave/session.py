"""Session settings and shared work folders.

Intermediate tables and stream checkpoints go to the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private temporary folder, so nothing lands on one machine's disk when
running on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings the vault relies on: UTC times and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (set on the session when only configured)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="vaultweave-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run's tables and checkpoints."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def new_name(purpose: str) -> str:
    return f"{purpose}_{uuid.uuid4().hex[:10]}"
