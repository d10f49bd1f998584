"""Parsing of text fields and clean-up of floating-point specials."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.  Text
# such as '<0.01', 'ND' or a remark does not match and parses to NULL.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHITE_SPACE = " \t\n\x0b\f\r\u00a0"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so aggregates skip it and comparisons see it as missing."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def finite_or_null(col: Column | str) -> Column:
    """NaN and both infinities become NULL."""
    c = _c(col)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_infinite(col: Column | str) -> Column:
    c = _c(col)
    return F.coalesce(F.abs(c) == F.lit(float("inf")), F.lit(False))


def parse_number(col: Column | str) -> Column:
    """Decimal text, white space of any kind around it aside, to DOUBLE; anything else (NaN included) is NULL."""
    t = F.btrim(_c(col), F.lit(WHITE_SPACE))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_iso_date(col: Column | str) -> Column:
    """'YYYY-MM-DD' to DATE; impossible dates and other text give NULL."""
    t = _c(col)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_visit_date(col: Column | str) -> Column:
    """Trimmed 'YYYY-MM-DD' or 'MM/DD/YYYY' to DATE; anything else is NULL."""
    t = F.btrim(_c(col), F.lit(WHITE_SPACE))
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "MM/dd/yyyy"))
    )


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")
