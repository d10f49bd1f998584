"""Feature selection and median filling for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnwatch.operators.quantiles import quantiles
from tarnwatch.sources.features import LABEL, numeric_columns

# Identifiers, coordinates, the label and the earlier model's score never enter a model.
EXCLUDED = ("pond_id", "date", "lat", "lon", LABEL, "model_prob")


def candidate_features(df: DataFrame, excluded: Sequence[str] = EXCLUDED) -> list[str]:
    """Numeric columns of ``df`` that may be model features, in schema order."""
    return [c for c in numeric_columns(df) if c not in excluded]


def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column over its non-NULL values (midpoint for even counts).

    A column without values gets None.
    """
    q = quantiles(df, list(cols), [0.5])
    return {c: q[(c, 0.5)] for c in cols}


def kept_features(medians: dict[str, float | None]) -> list[str]:
    return [c for c, m in medians.items() if m is not None]


def fill_expressions(medians: dict[str, float | None]) -> dict[str, F.Column]:
    """``coalesce(x, median)`` as DOUBLE for every kept feature."""
    return {c: F.coalesce(F.col(c).cast("double"), F.lit(float(m))) for c, m in medians.items() if m is not None}


def filled(df: DataFrame, medians: dict[str, float | None], label: str = LABEL, keep: Sequence[str] = ()) -> DataFrame:
    """The training table: ``keep`` columns, filled kept features and the label."""
    exprs = fill_expressions(medians)
    return df.select(*[F.col(c) for c in keep], *[e.alias(c) for c, e in exprs.items()], F.col(label).cast("double").alias(label))
