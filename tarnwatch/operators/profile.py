"""Column profiling in one pass: per-column statistics and pairwise correlations.

Each helper builds one wide aggregation (a single scan with partial
aggregation) and reshapes its single row into one row per column or pair with
``explode`` over an array of structs, so results stay lazy DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_column(df: DataFrame, cols: Sequence[str], stats: dict[str, Callable[[Column], Column]], name: str = "column") -> DataFrame:
    """One row per column with the named statistics, from a single aggregation."""
    aggs = []
    for i, c in enumerate(cols):
        for s, fn in stats.items():
            aggs.append(fn(F.col(c)).alias(f"_{i}_{s}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias(name), *[F.col(f"_{i}_{s}").alias(s) for s in stats]) for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def safe_corr(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL when either is constant.

    ``corr`` raises on a zero variance under ANSI mode; this form returns NULL.
    """
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]], exprs: dict[str, Column] | None = None) -> DataFrame:
    """``column_a``, ``column_b``, ``correlation`` for each pair, in one aggregation.

    ``exprs`` can map a name to a derived column (e.g. a missing indicator).
    """
    exprs = exprs or {}

    def col(c):
        return exprs.get(c, F.col(c)).cast("double")

    aggs = [safe_corr(col(a), col(b)).alias(f"_{i}") for i, (a, b) in enumerate(pairs)]
    if not aggs:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, correlation double")
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"_{i}").alias("correlation")) for i, (a, b) in enumerate(pairs)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
