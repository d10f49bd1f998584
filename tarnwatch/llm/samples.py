"""Fixed folds of rows, and bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from 0 on, by the CRC-32 of its id in decimal; a missing id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if there are no more; the same ones for the same data.

    Rows are chosen by a hash of ``key``, so each task chooses on its own.
    """
    count = df.count()
    steps = 1 << 30
    share = steps if count <= rows else steps * rows // count
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(steps)) < share)
