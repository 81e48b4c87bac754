"""Where jobs keep intermediate and output tables.

Jobs cut lineage and stage outputs in the shared folder the cluster names in
``spark.checkpoint.dir``.  It is read from the session; only a local session
without one gets a private folder, so a job on a cluster never falls back to
a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="rfmforge-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the checkpoint folder and read it back.

    The stored copy survives lost executors and cuts the lineage, later
    actions (several writes, or a plan that reads it several times) do not
    rerun the plan, and reads of it prune columns.  Unlike an RDD checkpoint,
    this computes the plan a single time.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
