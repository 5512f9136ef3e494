"""Shared-storage helpers: where jobs put intermediate and restartable state.

Work folders live under the cluster's `spark.checkpoint.dir`, which must be
shared storage visible to every executor; a machine-local folder would be
lost with its executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point `DataFrame.checkpoint()` at the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of `name`."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """`df` written once under the checkpoint folder and read back, so several jobs can use it without recomputing it.

    Columnar files take a fraction of the space of a checkpoint, and the planner knows their size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_entries(entries: DataFrame, path: str) -> None:
    """Add rows to the log at `path` as one file, so readers see all of them or none."""
    entries.coalesce(1).write.mode("append").parquet(path)


def read_entries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the log at `path`; no rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
