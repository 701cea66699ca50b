"""Where a run keeps intermediate and output tables.

Scratch data goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder, so any
executor can read it after a task is retried elsewhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the running context or ``spark.checkpoint.dir``; only when
    neither is set is one chosen, under the session's warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's files."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    Cuts the lineage in one job: later plans start from the written files,
    which survive the loss of the executors that computed them.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
