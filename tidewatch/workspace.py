"""Where a run keeps its outputs and checkpoints.

Everything goes under the shared folder the cluster names in `spark.checkpoint.dir`
(override the root with `tidewatch.outputDir`). Only a local session without either
setting gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "tidewatch.outputDir"
LOCAL_CONF = "tidewatch.localDir"  # private folder of a local session without a checkpoint dir


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        v = spark.conf.get(key, None)
    except Exception:
        v = None
    if not v:
        v = spark.sparkContext.getConf().get(key, None)
    return v or None


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, making sure RDD/DataFrame checkpoints can use it."""
    sc = spark.sparkContext
    d = _conf(spark, "spark.checkpoint.dir") or _conf(spark, LOCAL_CONF)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="tidewatch-")
        spark.conf.set(LOCAL_CONF, d)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(d, "checkpoints"))
    return d


def output_dir(spark: SparkSession, *parts: str) -> str:
    root = _conf(spark, OUTPUT_CONF) or os.path.join(shared_dir(spark), "tidewatch")
    shared_dir(spark)
    return os.path.join(root, *parts)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stateful job (its stores and checkpoints)."""
    return output_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def stash(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write `df` as a Parquet table in the shared folder and return the table read back.

    Used to cut lineage and to run an expensive subplan once when several branches read
    it; unlike an eager checkpoint, the subplan is computed in a single job.
    """
    spark = df.sparkSession
    path = output_dir(spark, "stash", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.parquet(path)
