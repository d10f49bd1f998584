"""Exact per-group row ranks without sorting a whole group in one task.

A seeded 64-bit hash orders the rows of each group.  The hash range is cut
into ``2^bits`` buckets (the top bits of the hash), bucket sizes are counted
per group, and their running totals give each bucket's offset.  Rows are then
ranked inside (group, bucket) partitions, so even a group holding a third of
the table is sorted in ``2^bits`` independent pieces.  The number of buckets
grows with the row count, so each piece stays near ``rows_per_bucket`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarnwatch.session import cut_lineage

ROWS_PER_BUCKET = 200_000
MAX_BITS = 20
_SIGN = -(2**63)


def seeded_hash(cols: Sequence[str], seed: int) -> Column:
    """A 64-bit hash of the columns, different for every seed."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def rank_within_groups(
    df: DataFrame,
    group: str,
    order: Column,
    rank_col: str = "_rank",
    size_col: str = "_group_size",
    total_rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add a 0-based rank by ``order`` (a LONG column over ``df``'s columns) and the group size.

    Identical rows are first counted once with their multiplicity and expanded
    again after ranking, so a mass of copies is never sorted in one task.  Rows
    equal in ``order`` get distinct ranks in arbitrary order.
    """
    cols = df.columns
    if any(isinstance(f.dataType, T.MapType) for f in df.schema.fields):
        weighted = df.withColumn("_w", F.lit(1).cast("long"))
    else:
        weighted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_w"))
    n = df.count() if total_rows is None else total_rows
    bits = max(0, min(MAX_BITS, math.ceil(math.log2(max(n / rows_per_bucket, 1.0)))))
    # A text key so that a NULL group is a group of its own in the offset join.
    keyed = weighted.withColumn("_h", order.cast("long")).withColumn("_g", F.coalesce(F.col(group).cast("string"), F.lit("\u0000")))
    if bits == 0:
        keyed = keyed.withColumn("_bk", F.lit(0))
    else:
        # Flipping the sign bit makes the unsigned top bits follow signed order.
        keyed = keyed.withColumn("_bk", F.shiftrightunsigned(F.col("_h").bitwiseXOR(F.lit(_SIGN)), 64 - bits).cast("int"))
    sizes = keyed.groupBy("_g", "_bk").agg(F.sum("_w").alias("_n"))
    before = Window.partitionBy("_g").orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_g")
    offsets = sizes.select(
        "_g",
        "_bk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(whole).alias(size_col),
    )
    # At most (groups x 2^bits) rows, a bound fixed by MAX_BITS and the group count.
    joined = keyed.join(F.broadcast(offsets), ["_g", "_bk"], "inner")
    running = Window.partitionBy("_g", "_bk").orderBy("_h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = joined.withColumn("_start", F.col("_off") + F.sum("_w").over(running) - F.col("_w"))
    expanded = started.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_w") - 1)).alias("_i"))
    return expanded.withColumn(rank_col, (F.col("_start") + F.col("_i")).cast("long")).select(*cols, size_col, rank_col)


def numbered(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Number all rows 1, 2, … by ``order``, which must leave no ties, without sorting them in one task.

    Rows are dealt over tasks by ranges of ``order`` and written once; each
    task numbers its own, starting after the rows of the ranges before.
    """
    dealt = cut_lineage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: bounded by the number of shuffle partitions.
    offsets = dealt.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return dealt.join(F.broadcast(offsets), "_part").withColumn(out, (own + F.col("_before")).cast("int")).drop("_part", "_before")
