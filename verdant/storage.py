"""Where a job keeps what it materialises: the cluster's shared checkpoint folder.

The folder is read from the session (``spark.checkpoint.dir`` or the
context's checkpoint directory). Only a local session without one gets a
private folder of its own, so single-machine runs and tests work; on a
cluster an unset folder is an error, never a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions without one."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor shares")
        d = tempfile.mkdtemp(prefix="verdant-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job's outputs."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/verdant-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers.

    The rows are written to the shared checkpoint folder (a reliable
    checkpoint: it survives the loss of executors and cuts the lineage).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df: DataFrame) -> DataFrame:
    """Cache ``df`` in memory and on disk for reuse within one job (lineage kept)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
