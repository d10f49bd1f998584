"""Sums over all subtrees of large trees, by contracting the tree and growing it again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnwatch.session import scratch_path


def _kept(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read again, so that no later step works it out once more."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _may_go(node_depth: Column, parent_depth: Column) -> Column:
    """Every other node of a chain: those with a 1 in the lowest bit in which their depth differs from their parent's."""
    differs = node_depth.bitwiseXOR(parent_depth)
    return node_depth.bitwiseAND(differs).bitwiseAND(-differs) != 0


def subtree_sums(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """For each node, the sums of ``values`` over the node and everything below it.

    ``tree`` has ``node``, ``parent`` (NULL at a root), ``depth`` (long, larger
    than the parent's) and the columns ``values`` without NULLs; several trees
    may lie in one table.  Returns ``node`` and ``values``.

    Each round rakes the leaves off, adding their sums to their parents, and
    compresses chains: of nodes with a single child about every other one is
    taken out, and its child is hung up one node higher.  The rounds needed
    grow with the logarithm of the tree's size, however deep it is.  Then the
    rounds are gone through backwards: a leaf's sum was complete when it went,
    and a node taken out of a chain has its own sum and that of its child.
    """
    place = scratch_path(tree.sparkSession, "tree")
    kids = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("kids"))
    above = tree.select(F.col("node").alias("parent"), F.col("depth").alias("parent_depth"))
    start = tree.join(kids, "node", "left").join(above, "parent", "left").select(
        "node", "parent", "depth", "parent_depth", F.coalesce("kids", F.lit(0)).alias("kids"), *values
    )
    live = _kept(start, f"{place}/live-0")
    rounds: list[tuple[DataFrame, DataFrame]] = []
    while not live.isEmpty():
        k = len(rounds)
        leaves = live.where("kids = 0")
        chosen = (F.col("kids") == 1) & F.col("parent").isNotNull() & _may_go(F.col("depth"), F.col("parent_depth"))
        inner = live.where("kids > 0").withColumn("chosen", F.coalesce(chosen, F.lit(False)))
        links = inner.where("chosen").select(
            F.col("node").alias("parent"), F.struct("node", "parent", "parent_depth", *values).alias("link")
        )
        # A link goes only if its child neither goes too nor is a leaf, so the two ends of a gap always stay.
        hung = _kept(
            inner.join(links, "parent", "left").withColumn("link", F.when(~F.col("chosen"), F.col("link"))), f"{place}/hung-{k}"
        )
        gone = hung.where("link IS NOT NULL").select(F.col("node").alias("child"), "link.*")
        none = [F.lit(0).alias(v) for v in values]
        news = (
            leaves.where("parent IS NOT NULL").select(F.col("parent").alias("node"), F.lit(1).alias("lost"), F.lit(0).alias("goes"), *values)
            .unionByName(gone.select(F.col("parent").alias("node"), F.lit(0).alias("lost"), F.lit(0).alias("goes"), *values))
            .unionByName(gone.select("node", F.lit(0).alias("lost"), F.lit(1).alias("goes"), *none))
            .groupBy("node")
            .agg(F.sum("lost").alias("lost"), F.max("goes").alias("goes"), *[F.sum(v).alias(f"more_{v}") for v in values])
        )
        link = F.col("link").isNotNull()
        after = hung.join(news, "node", "left").where("goes IS NULL OR goes = 0").select(
            "node",
            F.when(link, F.col("link.parent")).otherwise(F.col("parent")).alias("parent"),
            "depth",
            F.when(link, F.col("link.parent_depth")).otherwise(F.col("parent_depth")).alias("parent_depth"),
            (F.col("kids") - F.coalesce("lost", F.lit(0))).alias("kids"),
            *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values],
        )
        rounds.append((leaves.select("node", *values), gone.select("node", "child", *values)))
        live = _kept(after, f"{place}/live-{k + 1}")
    sums = start.sparkSession.createDataFrame([], start.select("node", *values).schema)
    written: list[str] = []
    for k in range(len(rounds) - 1, -1, -1):
        leaves, gone = rounds[k]
        below = sums.select(F.col("node").alias("child"), *[F.col(v).alias(f"more_{v}") for v in values])
        again = gone.join(below, "child").select("node", *[(F.col(v) + F.col(f"more_{v}")).alias(v) for v in values])
        leaves.unionByName(again).write.parquet(f"{place}/sums-{k}")
        written.append(f"{place}/sums-{k}")
        sums = start.sparkSession.read.schema(sums.schema).parquet(*written)
    return sums
