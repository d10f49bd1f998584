"""Exact, linearly interpolated quantiles without gathering a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer, which does not survive a billion-row column.  Here the
exact order statistics are found by narrowing: ``percentile_approx`` (rank
error at most n / accuracy) brackets each wanted rank, one pass counts the
values below and inside the bracket, and only the bracket's values are ranked
with a window.  Brackets larger than ``max_bracket`` are narrowed again.  The
result equals pandas' / NumPy's default ``linear`` quantile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
MAX_BRACKET = 100_000


def _numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The columns as DOUBLE with NaN as NULL; a pass looks at each cell for its own column's brackets only."""
    return df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols])


def quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    max_bracket: int = MAX_BRACKET,
    accuracy: int = ACCURACY,
) -> dict[tuple[str, float], float | None]:
    """Exact quantiles ``{(column, p): value}`` over each column's non-NULL values.

    All-NULL columns give None.  Values are order statistics interpolated at
    position (n - 1) p, as in ``numpy.quantile(method='linear')``.
    """
    cols = list(dict.fromkeys(cols))
    probs = [float(p) for p in probs]
    if not cols:
        return {}
    # Each pass rescans the source instead of materialising one row per cell.
    numbers = _numbers(df, cols)
    sizes = _bracket_sizes(numbers, [(c, 0, None, None) for c in cols])
    stats = {c: (n, lo, hi) for c, (_below, n, lo, hi) in zip(cols, sizes)}
    counts = {c: v[0] for c, v in stats.items()}
    # Wanted 0-based ranks per column.
    wanted: dict[str, set[int]] = {}
    for c in cols:
        n = counts.get(c, 0)
        if n == 0:
            continue
        for p in probs:
            h = (n - 1) * p
            wanted.setdefault(c, set()).update({int(math.floor(h)), int(math.ceil(h))})
    values = _order_statistics(numbers, wanted, max_bracket, accuracy, stats)
    out: dict[tuple[str, float], float | None] = {}
    for c in cols:
        n = counts.get(c, 0)
        for p in probs:
            if n == 0:
                out[(c, p)] = None
                continue
            h = (n - 1) * p
            lo, hi = int(math.floor(h)), int(math.ceil(h))
            vlo, vhi = values[(c, lo)], values[(c, hi)]
            out[(c, p)] = vlo + (h - lo) * (vhi - vlo)
    return out


def _located(numbers: DataFrame, pending):
    """Each pending rank with the size of its bracket; one whose approximate bounds missed it gets the full range."""
    sizes = _bracket_sizes(numbers, pending)
    found = [(t, s) for t, s in zip(pending, sizes) if s[0] <= t[1] < s[0] + s[1]]
    missed = [(c, r, None, None) for (c, r, _lo, _hi), s in zip(pending, sizes) if not s[0] <= r < s[0] + s[1]]
    return found + (list(zip(missed, _bracket_sizes(numbers, missed))) if missed else [])


def _order_statistics(numbers: DataFrame, wanted, max_bracket, accuracy, stats):
    """Value at each wanted 0-based rank, per column.  Every round takes the same few jobs for all columns and ranks."""
    result: dict[tuple[str, int], float] = {}
    # The first brackets are whole columns, already counted.
    located = [((c, r, None, None), (0, *stats[c])) for c, ranks in wanted.items() for r in sorted(ranks)]
    while located:
        ready, large = [], []
        for t, s in located:
            if s[1] > max_bracket and s[2] == s[3]:
                # One repeated value answers its rank directly, however many copies it has.
                result[(t[0], t[1])] = float(s[2])
            else:
                (ready if s[1] <= max_bracket else large).append((t, s))
        narrowed = _narrow(numbers, large, accuracy) if large else []
        # Bounds that no longer move enclose a few values with many copies, which are ranked by their counts.
        ready += [old for old, new in zip(large, narrowed) if new[2:] == old[1][2:]]
        result.update(_rank_in_brackets(numbers, [(*t, s[0]) for t, s in ready]))
        pending = [new for old, new in zip(large, narrowed) if new[2:] != old[1][2:]]
        located = _located(numbers, pending) if pending else []
    return result


def _inside(c: str, lo, hi) -> Column:
    """The value of ``c`` if it lies within the bracket, else NULL."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(c) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(c) <= F.lit(hi))
    return F.when(cond, F.col(c))


def _bracket_sizes(numbers: DataFrame, pending):
    """Per bracket: how many values lie below it and inside it, and the least and greatest inside."""
    brackets = {(c, lo, hi): i for i, (c, lo, hi) in enumerate(dict.fromkeys((c, lo, hi) for c, _r, lo, hi in pending))}
    aggs = []
    for (c, lo, hi), i in brackets.items():
        below = F.col(c) < F.lit(lo) if lo is not None else F.lit(False)
        inside = _inside(c, lo, hi)
        aggs += [F.count_if(below).alias(f"b{i}"), F.count(inside).alias(f"n{i}"), F.min(inside).alias(f"lo{i}"), F.max(inside).alias(f"hi{i}")]
    row = numbers.agg(*aggs).first()
    found = [brackets[c, lo, hi] for c, _r, lo, hi in pending]
    return [(int(row[f"b{i}"]), int(row[f"n{i}"]), row[f"lo{i}"], row[f"hi{i}"]) for i in found]


def _narrow(numbers: DataFrame, large, accuracy):
    """New, tighter brackets from approximate quantiles of the current ones, all in one job with one sketch per bracket."""
    margin = 2.0 / accuracy
    shares: dict[tuple, list[float]] = {}
    places = []
    for (c, r, lo, hi), (below, inside, _least, _most) in large:
        share = (r - below) / max(inside - 1, 1)
        own = shares.setdefault((c, lo, hi), [])
        places.append(((c, lo, hi), len(own)))
        own += [max(0.0, share - margin), min(1.0, share + margin)]
    row = numbers.agg(*[F.percentile_approx(_inside(*b), own, accuracy) for b, own in shares.items()]).first()
    found = dict(zip(shares, row))
    return [(c, r, *found[b][at : at + 2]) for ((c, r, _lo, _hi), _size), (b, at) in zip(large, places)]


def _rank_in_brackets(numbers: DataFrame, items):
    """Rank the values inside every bracket in one job and pick the wanted positions.

    Each bracket gets an id; rows are tagged with the id of the bracket they
    fall in (brackets of one column may overlap, so a row can be tagged more
    than once).  Equal values are counted first, so copies are never sorted.
    """
    if not items:
        return {}
    brackets: dict[tuple, int] = {}
    wanted = []
    for c, r, lo, hi, below in items:
        bid = brackets.setdefault((c, lo, hi), len(brackets))
        wanted.append((bid, int(r - below) + 1, c, int(r)))
    tags = F.array(*[F.struct(F.lit(bid).alias("_b"), _inside(*b).alias("v")) for b, bid in brackets.items()])
    tagged = numbers.select(F.inline(tags)).where(F.col("v").isNotNull())
    counted = tagged.groupBy("_b", "v").agg(F.count(F.lit(1)).alias("_n"))
    ranked = counted.withColumn("_upto", F.sum("_n").over(Window.partitionBy("_b").orderBy("v")))
    # One row per wanted rank: a table bounded by the number of requested quantiles.
    want = F.broadcast(numbers.sparkSession.createDataFrame(wanted, "_b int, _k int, c string, r long"))
    hits = ranked.join(want, "_b").where((F.col("_k") <= F.col("_upto")) & (F.col("_k") > F.col("_upto") - F.col("_n")))
    return {(row["c"], int(row["r"])): float(row["v"]) for row in hits.select("c", "r", "v").collect()}


def exact_quantile(df: DataFrame, col: str, p: float) -> float | None:
    return quantiles(df, [col], [p])[(col, float(p))]
