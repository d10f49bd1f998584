"""Connected components of links between ids, without gathering any of them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnwatch.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """For each id in the links ``a``, ``b`` except the smallest of its component: id, component (that smallest id).

    Each turn hangs every id's larger neighbours, then its smaller ones, on the
    smallest it knows, until all hang on one.  That takes few turns even for
    long chains, and never more links than there were.  Links of an id with
    itself or with a missing one count for nothing.
    """
    checkpoint_root(links.sparkSession)
    hung = (
        links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct().checkpoint()
    )
    before = None
    while True:
        state = hung.agg(F.count("id"), F.sum(F.xxhash64("id", "to") % (1 << 30))).first()
        if state == before:
            return hung.select("id", F.col("to").alias("component"))
        before = state
        least = (
            hung.select("id", "to").unionByName(hung.select(F.col("to").alias("id"), F.col("id").alias("to")))
            .groupBy("id").agg(F.least("id", F.min("to")).alias("least"))
        )
        # The larger neighbours of x are the ids that hang on it.
        large = (
            hung.join(least.withColumnRenamed("id", "x"), F.col("to") == F.col("x"))
            .select("id", F.col("least").alias("to")).distinct()
        )
        smallest = large.groupBy("id").agg(F.min("to").alias("least"))
        small = large.join(smallest, "id").where(F.col("to") != F.col("least")).select(F.col("to").alias("id"), F.col("least").alias("to"))
        hung = small.unionByName(smallest.withColumnRenamed("least", "to")).distinct().checkpoint()
