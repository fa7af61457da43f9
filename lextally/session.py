"""Where jobs keep intermediate and published data.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir`` (shared storage visible to every executor). Only a
local-mode session without that setting gets a fresh local folder, which
is then also registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job data: ``spark.checkpoint.dir`` when set."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="lextally-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A path under :func:`work_root` that no run has used yet."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:16]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under a new name in the work folder, and reread. Rows that
    several steps need are then computed once, and adaptive execution can split a frequent
    key of a later join over many tasks."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
