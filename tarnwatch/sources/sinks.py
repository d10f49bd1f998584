"""Writing tables: Parquet by default, CSV on request, optional partition columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

FORMATS = ("parquet", "csv")


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    return fmt


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to a new ``path``; an unknown format is rejected before anything is written.

    Existing data at ``path`` is never replaced: writing there is an error.

    With partition columns the rows are first dealt out by them, so each
    partition folder gets few, large files instead of one file per task.
    Adaptive execution splits a large partition value over several tasks.
    """
    check_format(fmt)
    parts = list(partition_by)
    data = df.hint("rebalance", *parts) if parts else df
    writer = data.write.mode("errorifexists")
    if parts:
        writer = writer.partitionBy(*parts)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path
