"""Shared working folders for jobs that write intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Intermediate tables and model files go there because every executor (and
    a restarted driver) can read it; a machine-local temporary folder is not
    visible across a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return base.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the shared root for this run's files."""
    return f"{shared_root(spark)}/statframe/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared root and read it back: later steps and lost executors start from the files."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: dict[str, DataFrame], purpose: str) -> dict[str, DataFrame]:
    """Compute and keep every table of a study; the result reads the written files."""
    return {name: written(df, f"{purpose}/{name}") for name, df in tables.items()}
