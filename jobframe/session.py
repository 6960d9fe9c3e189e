"""Shared folders for intermediate tables, checkpoints and outputs.

Jobs that write intermediate data put it under the folder the cluster names
in ``spark.checkpoint.dir``, which every executor can reach.  A local session
without that setting gets a fresh temporary folder; a cluster session without
it is an error, because a machine-local folder would be invisible to the
other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobframe-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder path under the shared root, unique to this call."""
    return f"{shared_root(spark)}/jobframe/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows, written under the shared root and read back.

    Later steps start from these files: they neither repeat the work behind
    them nor lose it with an executor.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
