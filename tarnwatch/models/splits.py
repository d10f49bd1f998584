"""Spatial clusters, blocked and stratified splits, and stratified folds.

Every split is decided by a seeded hash, so it is the same on every run and
on every recomputation of a lost partition.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnwatch.functions.geo import KM_PER_DEGREE
from tarnwatch.operators.ranking import numbered, rank_within_groups, seeded_hash
from tarnwatch.operators.spatial import nearest_within_degrees
from tarnwatch.session import broadcast_if_small, cut_lineage

SEED = 42

# K-means ends by itself when no centre moves any more; this only must not end it before.
MAX_TURNS = 2**31 - 1

# Up to so many centres, comparing every pond with every centre is the quickest way.
COMPARED_CENTRES = 2_000

# Centres that move less than this many degrees stand still.
STILL = 1e-9


def first_locations(rows: DataFrame) -> DataFrame:
    """Each pond's (lat, lon) on its earliest-dated row; date ties go to the smaller lat, lon."""
    first = rows.where(F.col("date").isNotNull()).groupBy("pond_id").agg(
        F.min_by(F.struct("lat", "lon"), F.struct("date", "lat", "lon")).alias("f")
    )
    return first.select("pond_id", "f.lat", "f.lon")


def cluster_count(n_ponds: int, n_locations: int, share: float = 0.3, max_clusters: int | None = None) -> int:
    """k = max(2, floor(share x ponds)), at most the distinct locations (and ``max_clusters``)."""
    k = max(2, int(math.floor(share * n_ponds)))
    k = min(k, max(n_locations, 1))
    if max_clusters is not None:
        k = min(k, max_clusters)
    return k


def clusters_by_neighbourhood(pts: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """``pts`` with ``cluster`` from k-means with many centres: a pond is compared only with the centres around it.

    Starts from ``k`` distinct locations in seeded-hash order and ends when no
    centre moves any more.  Work per turn grows with the ponds, not with ponds
    times centres.
    """
    places = cut_lineage(pts.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("_n")).withColumn("_place", F.xxhash64("lat", "lon")))
    box = places.agg(F.max("lat") - F.min("lat"), F.max("lon") - F.min("lon")).first()
    # No two points of the box lie further apart.
    widest = (math.hypot(*box) + STILL) * KM_PER_DEGREE
    starts = numbered(places, [seeded_hash(["lat", "lon"], seed), F.col("lat"), F.col("lon")], "cluster").where(F.col("cluster") <= k)
    centres = cut_lineage(starts.select((F.col("cluster") - 1).alias("cluster"), F.col("lat").alias("_clat"), F.col("lon").alias("_clon")))
    while True:
        near = nearest_within_degrees(places, centres, widest, "_place", "cluster", "lat", "lon", "_clat", "_clon", ["_clat", "_clon"])
        assigned = cut_lineage(places.join(near, "_place"))
        mean = [(F.sum(F.col(c) * F.col("_n")) / F.sum("_n")).alias(out) for c, out in (("lat", "_lat"), ("lon", "_lon"))]
        moved = cut_lineage(assigned.groupBy("cluster").agg(*mean, F.first("_clat").alias("_clat"), F.first("_clon").alias("_clon")))
        step = F.greatest(F.abs(F.col("_lat") - F.col("_clat")), F.abs(F.col("_lon") - F.col("_clon")))
        if moved.agg(F.max(step)).first()[0] <= STILL:
            return pts.join(assigned.select("lat", "lon", "cluster"), ["lat", "lon"])
        centres = moved.select("cluster", F.col("_lat").alias("_clat"), F.col("_lon").alias("_clon"))


def spatial_clusters(
    points: DataFrame, seed: int = SEED, share: float = 0.3, max_clusters: int | None = None, clusters: int | None = None
) -> DataFrame:
    """K-means on pond coordinates, run to convergence: ``pond_id, lat, lon, cluster``.

    Ponds without coordinates are left out.  The number of clusters grows
    with the ponds (``share``); ``max_clusters`` bounds it when k-means cost
    matters more than cluster granularity.  ``clusters`` fixes it instead, at
    most one per distinct location.
    """
    # Written once: every step below reads the ponds again, not the rows that their places come from.
    pts = cut_lineage(points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    stats = pts.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("lat", "lon").alias("d")).first()
    n, d = int(stats["n"]), int(stats["d"])
    if n == 0:
        return pts.select("pond_id", "lat", "lon", F.lit(None).cast("int").alias("cluster"))
    if d < 2:
        return pts.select("pond_id", "lat", "lon", F.lit(0).alias("cluster"))
    k = min(clusters, d) if clusters else cluster_count(n, d, share, max_clusters)
    if k > COMPARED_CENTRES:
        return clusters_by_neighbourhood(pts, k, seed).select("pond_id", "lat", "lon", F.col("cluster").cast("int").alias("cluster"))
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="_xy").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="_xy", predictionCol="cluster", maxIter=MAX_TURNS, tol=1e-9).fit(vec)
    return model.transform(vec).select("pond_id", "lat", "lon", F.col("cluster").cast("int").alias("cluster"))


def held_out_clusters(clusters: DataFrame, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """max(1, floor(test_size x c)) clusters chosen by a seeded hash, leaving one for training."""
    distinct = clusters.select("cluster").where(F.col("cluster").isNotNull()).distinct()
    c = distinct.count()
    m = max(1, int(math.floor(test_size * c)))
    if c >= 2:
        m = min(m, c - 1)
    ordered = distinct.withColumn("_h", seeded_hash(["cluster"], seed)).orderBy("_h", "cluster").limit(m)
    return ordered.select("cluster")


def assign_split(rows: DataFrame, clusters: DataFrame, held: DataFrame) -> DataFrame:
    """``cluster`` and ``split`` ('train' / 'test') for every row by its pond's cluster."""
    per_pond = clusters.select("pond_id", "cluster").join(
        broadcast_if_small(held.withColumn("_test", F.lit(True))), "cluster", "left"
    )
    out = rows.join(broadcast_if_small(per_pond), "pond_id", "left")
    return out.withColumn("split", F.when(F.coalesce(F.col("_test"), F.lit(False)), F.lit("test")).otherwise(F.lit("train"))).drop("_test")


def stratified_split(rows: DataFrame, label: str, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Exactly floor(test_fraction x m) rows of each class with m rows go to 'test'."""
    order = seeded_hash(rows.columns, seed)
    ranked = rank_within_groups(rows, label, order, "_rank", "_m")
    test = F.col("_rank") < F.floor(F.col("_m") * F.lit(test_fraction))
    return ranked.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("_rank", "_m")


def stratified_folds(rows: DataFrame, label: str, k: int = 3, seed: int = SEED, fold_col: str = "fold") -> DataFrame:
    """Fold number 0..k-1 that deals each class's rows round-robin in seeded-hash order."""
    order = seeded_hash(rows.columns, seed)
    ranked = rank_within_groups(rows, label, order, "_rank", "_m")
    return ranked.withColumn(fold_col, F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank", "_m")
