"""Risk formulas applied to a toxin probability column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def area_boost(area: Column | str) -> Column:
    """min(1.2, 1 + area / 100000) for a positive area, else 1 (NULL or 0 get none)."""
    a = _c(area)
    return F.when(a > 0, F.least(F.lit(1.2), F.lit(1.0) + a / F.lit(100000.0))).otherwise(F.lit(1.0))


def priority_score(p: Column | str, area: Column | str) -> Column:
    """min(100, 100 p boost); NULL when p is NULL (``least`` alone would skip it)."""
    pc = _c(p)
    return F.when(pc.isNotNull(), F.least(F.lit(100.0), F.lit(100.0) * pc * area_boost(area)))


def confidence_bounds(p: Column | str, width: float = 0.1) -> tuple[Column, Column]:
    """Heuristic band p +/- width inside [0, 1]."""
    pc = _c(p)
    lo = F.when(pc.isNotNull(), F.greatest(F.lit(0.0), pc - F.lit(width)))
    hi = F.when(pc.isNotNull(), F.least(F.lit(1.0), pc + F.lit(width)))
    return lo, hi


def spread_risk(p: Column | str) -> Column:
    """Heuristic 30-day spread risk min(1, 1.2 p)."""
    pc = _c(p)
    return F.when(pc.isNotNull(), F.least(F.lit(1.0), F.lit(1.2) * pc))


def risk_tier(p: Column | str) -> Column:
    """Colour tier: high at p >= 0.7, medium at p >= 0.4, else low."""
    pc = _c(p)
    return (
        F.when(pc >= 0.7, F.lit("high"))
        .when(pc >= 0.4, F.lit("medium"))
        .when(pc.isNotNull(), F.lit("low"))
    )


def risk_band(p: Column | str) -> Column:
    """Filter band: high p > 0.7, medium 0.4 <= p <= 0.7, low p < 0.4."""
    pc = _c(p)
    return (
        F.when(pc > 0.7, F.lit("high"))
        .when(pc >= 0.4, F.lit("medium"))
        .when(pc.isNotNull(), F.lit("low"))
    )


def in_band(p: Column | str, band: str) -> Column:
    if band not in ("high", "medium", "low"):
        raise ValueError(f"unknown risk band {band!r}")
    return risk_band(p) == F.lit(band)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
