"""Session helpers: shared work folders and lineage cuts.

Intermediate results that several later steps read are written to the
shared folder the cluster names in ``spark.checkpoint.dir``, so a lost
executor costs a recomputation of one stage, not of the whole chain. A
configured folder is never replaced. A local session without one (a test
session) gets a fresh folder; a cluster session without one is an error,
since a machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="orderlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run's files."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/orderlens/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several passes (for example the
    customer metrics that the exact quantile search scans three times).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def use_utc(spark: SparkSession) -> None:
    """Show and collect timestamps in UTC, the time zone of the order data."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
