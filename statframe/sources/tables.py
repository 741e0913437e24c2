"""Load the named Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` as a DataFrame (filters and projections push down to the scan)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
