"""Calendar, cyclical and bloom-season columns of a DATE column."""

from __future__ import annotations

import datetime as dt
import math
import warnings

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_PI_OVER_YEAR = 2.0 * math.pi / 365.25
BLOOM_MONTHS = (6, 9)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of_year(date: Column | str) -> Column:
    return F.dayofyear(_c(date))


def cyclical(date: Column | str) -> tuple[Column, Column]:
    angle = day_of_year(date) * F.lit(TWO_PI_OVER_YEAR)
    return F.sin(angle), F.cos(angle)


def is_bloom_season(date: Column | str) -> Column:
    m = F.month(_c(date))
    return m.between(*BLOOM_MONTHS).cast("int")


def days_since_bloom_start(date: Column | str) -> Column:
    """Days from 1 June of the date's year, floored at 0 (31 December gives 213)."""
    d = _c(date)
    start = F.make_date(F.year(d), F.lit(6), F.lit(1))
    return F.greatest(F.datediff(d, start), F.lit(0)).cast("int")


def seasonal_flow_placeholder(date: Column | str) -> Column:
    """Sinusoidal stand-in for seasonal streamflow: 2 + 1.5 sin(2 pi doy / 365.25)."""
    return F.lit(2.0) + F.lit(1.5) * F.sin(day_of_year(date) * F.lit(TWO_PI_OVER_YEAR))


def calendar_columns(date: Column | str = "date") -> dict[str, Column]:
    s, c = cyclical(date)
    return {
        "day_of_year": day_of_year(date).cast("int"),
        "month": F.month(_c(date)).cast("int"),
        "week_of_year": F.weekofyear(_c(date)).cast("int"),
        "day_of_year_sin": s,
        "day_of_year_cos": c,
        "is_bloom_season": is_bloom_season(date),
        "days_since_bloom_start": days_since_bloom_start(date),
    }


def warn_if_future(day: dt.date) -> None:
    """Warn when data up to ``day`` are asked for and it lies after today (UTC)."""
    if day > dt.datetime.now(dt.timezone.utc).date():
        warnings.warn(f"{day} lies in the future; only what is known today can be used", stacklevel=3)
