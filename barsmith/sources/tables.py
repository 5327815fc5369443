"""Reading the landed tables and finding the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table, stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: ``spark.checkpoint.dir``.

    Every executor can read it, so tables written there survive a lost executor.
    A local session without that setting gets a temporary folder of its own; on a
    cluster, where executors do not see each other's folders, the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can read")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barsmith-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's checkpoints at ``spark.checkpoint.dir`` when the context has none yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/barsmith/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The output folder of ``job`` for the tables in ``data_dir``, stable across reruns."""
    import hashlib

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/barsmith/{job}/{tag}"


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored table.

    Later readers neither compute it again nor depend on the executors that did,
    and the planner knows the table's real size.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
