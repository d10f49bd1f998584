"""Near duplicates of texts by order MinHash, checked by aligning their five-word shingles."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwatch.llm.graph import components
from tarnwatch.llm.tables import table
from tarnwatch.session import scratch_path

WORDS = 5
SIMILAR = 0.8

# Two texts with similarity s share a sketch of 5 shingles with probability s^5, so of 24 sketches
# none is shared by fewer than one in 10,000 pairs with a similarity of 0.8.
SKETCHES, SAMPLED = 24, 5

# Sketches of what a text has and its bucket's leader has not.
OTHERS = 12

_BASE = 0x9E3779B97F4A7C15

SKETCHED = "doc_id long, same binary, n int, sketches array<long>, shingles binary"
CHECKED = "a long, b long, similarity double, others array<long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _seeds(count: int) -> np.ndarray:
    return _mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_BASE))


@cache
def _word_letters() -> np.ndarray:
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), dtype=bool, count=0x110000)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse, modulo 2^64."""
    steps = np.ones((2, size), dtype=np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    powers, inverses = np.cumprod(steps, axis=1, dtype=np.uint64)
    return powers, inverses


def word_hashes(text: str) -> np.ndarray:
    """A hash of each run of letters and digits, in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    edge = np.diff(_word_letters()[codes].astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    powers, inverses = _powers(1 << max(10, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[: len(codes)], out=sums[1:])
    return _mixed((sums[end] - sums[start]) * inverses[start])


def shingles(text: str) -> np.ndarray:
    """A hash of each five consecutive words, in order; equal ones differ by how often they came before.

    A text with fewer words has one shingle of them all, one without words none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - WORDS + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k, seed in enumerate(_seeds(WORDS)):
        part = words[k : k + n]
        total[: len(part)] += _mixed(part ^ seed)
    order = np.argsort(total, kind="stable")
    ordered = total[order]
    runs = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    times = np.arange(n) - np.repeat(runs, np.diff(np.append(runs, n)))
    total[order] += times.astype(np.uint64) * np.uint64(_BASE)
    return _mixed(total)


def order_sketches(labelled: np.ndarray) -> np.ndarray:
    """For each hash function, the shingles with the least values, hashed together in text order."""
    values = _mixed(labelled ^ _seeds(SKETCHES)[:, None])
    if len(labelled) > SAMPLED:
        least = np.sort(np.argpartition(values, SAMPLED - 1, axis=1)[:, :SAMPLED], axis=1)
    else:
        least = np.tile(np.arange(len(labelled)), (SKETCHES, 1))
    key = _seeds(SKETCHES).copy()
    for column in labelled[least].T:
        key = _mixed(key * np.uint64(3) + column)
    return key.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """How many shingles two texts share in the same order, as a part of all different ones.

    Where the answer would be below ``SIMILAR`` anyhow it may be any smaller
    number: an alignment that leaves the band of allowed shifts is not followed.
    """
    _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    total = len(a) + len(b)
    band = total * (1 - SIMILAR) / (1 + SIMILAR)
    places = at_b[np.argsort(at_a)][np.abs(np.sort(at_a) - at_b[np.argsort(at_a)]) <= band]
    shared = len(places)
    if shared / (total - shared) >= SIMILAR and (np.diff(places) < 0).any():
        ends: list[int] = []
        for place in places.tolist():
            k = bisect_left(ends, place)
            ends[k : k + 1] = [place]
        shared = len(ends)
    return shared / (total - shared)


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            labelled = shingles(text)
            if len(labelled):
                same = np.array([_mixed(labelled + s).sum(dtype=np.uint64) for s in _seeds(2)]).tobytes()
                same += _mixed(labelled * np.arange(1, 2 * len(labelled), 2, dtype=np.uint64)).sum(dtype=np.uint64).tobytes()
                short = (labelled >> np.uint64(32)).astype("<u4").tobytes()
                rows.append((doc_id, same, len(labelled), order_sketches(labelled), short))
        yield pd.DataFrame(rows, columns=["doc_id", "same", "n", "sketches", "shingles"])


def _checked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"], strict=True):
            x, y = np.frombuffer(text_a, dtype="<u4"), np.frombuffer(text_b, dtype="<u4")
            similarity = aligned_similarity(x, y)
            more = np.setdiff1d(x, y)
            parts = [(more, 0)]
            if len(more) < (1 - SIMILAR) / (1 + SIMILAR) * len(x):
                # A text that is nearly all in the leader's is told from others by what it lacks, too.
                parts.append((np.setdiff1d(y, x), 1))
            least = [_mixed(p.astype(np.uint64) ^ _seeds(OTHERS)[:, None]).min(axis=1) + np.uint64(k) for p, k in parts if len(p)]
            others = np.concatenate([_mixed(v ^ _seeds(OTHERS)) for v in least]).view(np.int64) if least else None
            rows.append((a, b, similarity, others))
        yield pd.DataFrame(rows, columns=["a", "b", "similarity", "others"])


def _check(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The similarity of each pair ``a``, ``b``, and sketches of what sets a apart from b."""
    texts = sketches.select("doc_id", "shingles")
    first = texts.select(F.col("doc_id").alias("a"), F.col("shingles").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("shingles").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInPandas(_checked, CHECKED)


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs that no links join so far."""
    of_a = groups.select(F.col("id").alias("a"), F.col("component").alias("group_a"))
    of_b = groups.select(F.col("id").alias("b"), F.col("component").alias("group_b"))
    return (
        pairs.join(of_a, "a", "left").join(of_b, "b", "left")
        .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
        .select("a", "b")
    )


def near_copies(docs: DataFrame) -> DataFrame:
    """For every document the smallest doc_id of its group of near duplicates, and whether it is that one.

    Two texts are near duplicates if at least 0.8 of their different five-word
    shingles are shared in the same order; groups are joined by such links.
    Words are runs of letters and digits in lower case.  A text without words,
    or without a doc_id, is alone.  Repeated rows count once and come out alike.

    Nothing is done for all pairs of a group, however large it is:

    1. Texts with the same words are one from here on.
    2. Texts that share an order sketch meet in a bucket.  Each bucket has a
       leader, the text that meets the most others over all its buckets: of a
       source and its copies that is the source.  All others are compared with
       it, first each with its most frequent leader, then with those leaders
       that no links have joined to it yet.
    3. A text that is not near its leader can be near another text of the bucket
       only if the two share much of what sets them apart from the leader.  So
       that part is sketched too, and who meets by these sketches is compared likewise.
    """
    spark = docs.sparkSession
    place = scratch_path(spark, "sketches")
    docs.select("doc_id", "text").dropna().mapInPandas(_sketched, SKETCHED).write.parquet(place)
    every = spark.read.parquet(place)
    # Rows that repeat both doc_id and text are one; only then do the sketches need to be dealt out.
    if not every.groupBy("doc_id", "same").count().where("count > 1").isEmpty():
        every = every.dropDuplicates(["doc_id", "same"])
    first_ids = every.groupBy("same").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = (
        every.select("doc_id", "same").join(first_ids.where("n > 1").select("same", "first"), "same")
        .where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).checkpoint()
    )
    sketches = every.join(copies.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_anti")

    keys = sketches.select("doc_id", F.explode("sketches").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("met")).where("met > 1")
    members = keys.join(shared, "key").checkpoint()
    standing = members.groupBy("doc_id").agg(F.sum("met").alias("standing"))
    leaders = (
        members.join(standing, "doc_id").groupBy("key")
        .agg(F.max(F.struct("standing", -F.col("doc_id"))).alias("top"))
        .select("key", (-F.col("top.col2")).alias("b"))
    )
    candidates = (
        members.join(leaders, "key").where("doc_id != b").groupBy(F.col("doc_id").alias("a"), "b").agg(F.count(F.lit(1)).alias("times")).checkpoint()
    )
    main = candidates.groupBy("a").agg(F.max(F.struct("times", "b")).alias("top")).select("a", F.col("top.b").alias("b"))
    checked = _check(main, sketches).checkpoint()
    links = checked.where(F.col("similarity") >= SIMILAR).select("a", "b")

    groups = components(links)
    met = checked.where("others IS NOT NULL").select("a", F.explode("others").alias("key")).distinct()
    heads = met.groupBy("key").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "b")
    further = met.join(heads, "key").where("a != b").select("a", "b")
    others = candidates.select("a", "b").join(main, ["a", "b"], "left_anti")
    rest = _apart(others.unionByName(further).distinct(), groups)
    more = _check(rest, sketches).where(F.col("similarity") >= SIMILAR).select("a", "b")

    joined = components(copies.unionByName(links).unionByName(more))
    group = F.coalesce("component", "doc_id")
    return docs.select("doc_id").join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", group.alias("group_id"), F.col("doc_id").eqNullSafe(group).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document of the folder."""
    return near_copies(table(spark, folder, "documents"))
