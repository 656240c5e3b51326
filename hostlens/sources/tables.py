"""Loading the input tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside the folder.
Reads are lazy, so Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their published tables and streaming checkpoints below it. When
    the setting is absent on a local session, a fresh temporary folder is made
    and recorded as the checkpoint folder; a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    root = tempfile.mkdtemp(prefix="hostlens-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder path, unique to this run, below the shared root."""
    return os.path.join(shared_root(spark), "hostlens", f"{label}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps reuse it."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
