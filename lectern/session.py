"""Session-level helpers: reading the named tables of a folder and finding a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{folder}/{name}.parquet``.

    Callers select only the columns they need right after reading, so the scan's
    ``ReadSchema`` carries just those columns.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and lineage cuts.

    This is the session's checkpoint directory (``spark.checkpoint.dir``). Jobs that write
    intermediate or final tables put them below it so every executor can reach them and a lost
    executor does not lose them.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/lectern/{job}-{uuid.uuid4().hex}"
