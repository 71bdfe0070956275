"""Reading input tables, and keeping intermediate results in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.session import staged

__all__ = ["staged", "table"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
