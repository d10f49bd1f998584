"""Conversations that begin alike, as a tree of shared first turns with totals for every subtree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnwatch.llm.contraction import subtree_sums
from tarnwatch.session import cut_lineage


def _with_nodes(turns: DataFrame) -> DataFrame:
    """Each turn with the node it leads to (``a``, ``b``) and that node's parent (``pa``, ``pb``).

    A node's name is made of the hashes of its turns, each taken with its
    place, joined by exclusive or.  So a running total names every prefix, and
    no conversation is ever held as a whole.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "h0", "h1")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    placed = turns.select(
        "conv_id",
        "turn",
        F.xxhash64(F.lit("a"), role, text).alias("h0"),
        F.xxhash64(F.lit("b"), role, text).alias("h1"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    ).select("*", F.row_number().over(order).cast("long").alias("depth"), F.lead(F.lit(1)).over(order).isNull().alias("ends"))
    keyed = placed.withColumns({"z0": F.xxhash64("depth", "h0"), "z1": F.xxhash64("depth", "h1")})
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = keyed.withColumns({"a": F.bit_xor("z0").over(upto), "b": F.bit_xor("z1").over(upto)})
    return named.select(
        "conv_id", "depth", "ends", "n_bytes", "a", "b", F.col("a").bitwiseXOR(F.col("z0")).alias("pa"), F.col("b").bitwiseXOR(F.col("z1")).alias("pb")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all first turns that ``turns`` (conv_id, turn, role, text) hold.

    Conversations are ordered by ``turn``, NULL first; turns with the same
    number come in a fixed order by their content, and repeated rows are
    repeated turns.  A missing role or text counts as empty.  Each different
    sequence of a conversation's first turns is a node, from the root without
    turns on; its members are the conversations that begin with it.
    ``conversations`` may name more conv_ids, which have no turn and so are
    members of the root alone.  Without any conversation there is no root.

    Returns per node ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``ended`` (the members
    that have no further turn, in ascending order; NULL if there are none) and
    two totals over the node and all below it: ``n_leaves``, the nodes without
    children, and ``saved_tokens``, the bytes that need not be read again when
    members share their turns.
    """
    steps = _with_nodes(turns)
    node, parent = F.struct("a", "b").alias("node"), F.struct(F.col("pa").alias("a"), F.col("pb").alias("b")).alias("parent")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    everyone = ids.distinct()
    inner = steps.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("pa").alias("pa"), F.min("pb").alias("pb"), F.max("n_bytes").alias("n_bytes")
    )
    top = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    nodes = inner.select(node, parent, "depth", "conv_id", "n_convs", "n_bytes").unionByName(
        top.select(root.alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("n_bytes"))
    )
    silent = everyone.join(turns.select("conv_id").distinct(), "conv_id", "left_anti").select(root.alias("node"), "conv_id")
    ended = steps.where("ends").select(node, "conv_id").unionByName(silent).groupBy("node").agg(F.array_sort(F.collect_list("conv_id")).alias("ended"))
    kids = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    full = cut_lineage(nodes.join(kids, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))
    sums = subtree_sums(
        full.select(
            "node", "parent", "depth",
            (F.col("n_children") == 0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
        ),
        ["n_leaves", "saved_tokens"],
    )
    above = full.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        full.join(sums, "node").join(ended, "node", "left").join(above, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ended")
    )


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``prefix_trie`` with a digest of the conversations that end at each node instead of their list."""
    ends = F.sha2(F.coalesce(F.array_join(F.col("ended").cast("array<string>"), ","), F.lit("")), 256)
    return prefix_trie(turns, conversations).select("*", ends.alias("ends_sha256")).drop("ended")
