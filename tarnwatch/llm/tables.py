"""Reading a folder's tables, and keeping an input's other columns out of the way."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwatch.session import join_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def packed(df: DataFrame, used: Sequence[str]) -> DataFrame:
    """``used`` columns as they are, and all others inside one column ``rest``.

    Operators can then name their own columns freely, whatever else the input
    holds; ``unpacked`` puts the columns back.
    """
    others = [c for c in df.columns if c not in used]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None).cast("int")
    return df.select(*used, rest.alias("rest"))


def unpacked(df: DataFrame, columns: Sequence[str], added: dict[str, Column] | None = None) -> DataFrame:
    """Undo ``packed``: the input's ``columns`` in their order, then the ``added`` ones.

    An added column replaces an input column of the same name.
    """
    added = added or {}
    own = set(df.columns) - {"rest"}
    back = [F.col(c) if c in own else F.col("rest").getField(c).alias(c) for c in columns if c not in added]
    return df.select(*back, *[c.alias(name) for name, c in added.items()])
