"""Where a job may write: the shared folder the session names for checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, read from ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so every
    executor sees them and a lost executor's work can be recomputed.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        path = tempfile.mkdtemp(prefix="tessera-")  # one machine: every task sees it
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work folder for a named job output."""
    return "/".join([work_dir(spark), "tessera", *parts])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder below the work folder and return what was written.

    This cuts the lineage: later steps reread the files, also after an executor is lost.
    """
    path = output_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
