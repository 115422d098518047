"""Session construction and shared-folder helpers.

Jobs that cut lineage (iterative graph algorithms), keep streaming state or write results use a
folder under the cluster's shared checkpoint directory, read from the session.  Only a local
session with no checkpoint directory gets a private temporary folder, which is the case in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "ledgerlens", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for the small exports used in development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session.

    A local session without one gets a fresh temporary folder; a cluster session must name one in
    ``spark.checkpoint.dir`` because executors need a folder they all see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ledgerlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint directory."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession) -> str:
    """Folder for written reports: ``ledgerlens.output.dir`` if set, else under the checkpoint folder."""
    configured = spark.conf.get("ledgerlens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/reports"
