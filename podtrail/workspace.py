"""Where jobs keep the tables and checkpoints they write when no location is given.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
only when the session has none (local runs, tests) is a fresh local folder
created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def runs_on_one_machine(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not runs_on_one_machine(spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="podtrail-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a reliable checkpoint under the checkpoint root.

    For per-run tables that several later stages read: each reader scans the
    checkpoint instead of re-running the aggregation over all readings.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
