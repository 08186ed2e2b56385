"""Session-level helpers: the shared checkpoint folder and scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``checkpoint()`` writes to.

    On a cluster this must be the shared folder named by
    ``spark.checkpoint.dir``.  Only a local-mode session without one gets a
    fresh temporary folder, since there every task shares the one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="ledgerloom-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/ledgerloom-{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder.

    This cuts the lineage like ``checkpoint()`` but writes columnar,
    compressed files instead of serialised rows, and the staged table
    carries statistics the planner can use.  The table is read back with
    its own schema; later reads never recompute ``df``.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
