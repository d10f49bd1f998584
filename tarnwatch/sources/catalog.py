"""Access to a folder of landed tables stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.session import join_path


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(root, name))
