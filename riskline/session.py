"""Session helpers: UTC time, a shared work folder and scale settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all dates and hours are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, set once per session.

    A folder that the SparkContext already uses is returned as it is: setting
    it again would nest a new folder inside it on every call.  Otherwise
    ``spark.checkpoint.dir`` is taken.  Only a local-mode session without
    either gets a fresh folder of its own; a cluster session is refused,
    because machine-local folders are not visible to other executors.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            found = tempfile.mkdtemp(prefix="riskline-")
        sc.setCheckpointDir(found)
    return str(sc.getCheckpointDir()).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    path = f"{checkpoint_root(spark)}/riskline/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it
    back.

    The input is computed once however often the table is read, and a lost
    executor never forces its recomputation.
    """
    spark = df.sparkSession
    path = run_dir(spark, job) + "/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
