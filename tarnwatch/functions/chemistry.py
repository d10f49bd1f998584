"""Parameter naming rules for chemistry results and gauge series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered naming rules for laboratory characteristic names, applied to the
# lower-cased name; the first rule whose substrings are all present wins.
# Substring matching is deliberate and known to misfile some names:
# 'chlorophyll b' and 'pheophytin a' contain 'ph' and become 'ph'.
PARAMETER_RULES: tuple[tuple[str, tuple[tuple[str, ...], ...]], ...] = (
    ("chlorophyll_a", (("chlorophyll", "a"),)),
    ("phosphate", (("phosphate",), ("phosphorus",))),
    ("nitrate", (("nitrate",),)),
    ("turbidity", (("turbidity",),)),
    ("temperature", (("temperature",),)),
    ("ph", (("ph",),)),
    ("dissolved_oxygen", (("oxygen",),)),
)

# The seven standard chemistry parameters, in the order of the wide table.
STANDARD_PARAMETERS = (
    "chlorophyll_a",
    "phosphate",
    "nitrate",
    "turbidity",
    "temperature",
    "ph",
    "dissolved_oxygen",
)

# Stream-gauge parameter codes and their names; other codes keep a NULL name.
GAUGE_PARAMETER_NAMES = {
    "00060": "streamflow",
    "00065": "gauge_height",
    "00010": "temperature",
    "00400": "ph",
    "00300": "dissolved_oxygen",
    "63680": "turbidity",
}


def standardize_parameter(
    name: Column | str,
    rules: Sequence[tuple[str, Sequence[Sequence[str]]]] = PARAMETER_RULES,
) -> Column:
    """Map a characteristic name to a standard parameter, or NULL if no rule holds."""
    low = F.lower(F.col(name) if isinstance(name, str) else name)
    expr = None
    for target, alternatives in rules:
        cond = None
        for parts in alternatives:
            c = None
            for p in parts:
                term = low.contains(p)
                c = term if c is None else (c & term)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr


def gauge_parameter_code(column_name: Column | str) -> Column:
    """The digits right before '_00003' in a daily-value column name, else NULL."""
    c = F.col(column_name) if isinstance(column_name, str) else column_name
    return F.nullif(F.regexp_extract(c, r"([0-9]+)_00003$", 1), F.lit(""))


def gauge_parameter_name(code: Column | str) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    lookup = F.create_map(*[x for kv in GAUGE_PARAMETER_NAMES.items() for x in map(F.lit, kv)])
    return F.try_element_at(lookup, c)
