"""Spatial joins and pair statistics on a grid.

A bare distance predicate between two tables plans as a nested loop.  Every
operator here turns it into an equi-join on grid cells: the small side is
exploded to the cells its search radius touches, the large side gets its one
cell, and an exact distance filter removes the corners.  Pair statistics that
need every pair (pairwise means) are computed per block pair with NumPy in
``applyInPandas``, so no pair is ever materialised as a row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnwatch.functions.geo import EARTH_RADIUS_M, KM_PER_DEGREE, degree_distance_km, haversine_m, lon_half_width_deg
from tarnwatch.session import BROADCAST_ROW_LIMIT, broadcast_if_small

_EPS = 1e-9


def _cell_range(lo, hi, size: float):
    return F.sequence(F.floor(lo / F.lit(size)).cast("long"), F.floor(hi / F.lit(size)).cast("long"))


def within_radius(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    centre_lat: str = "latitude",
    centre_lon: str = "longitude",
    point_lat: str = "lat",
    point_lon: str = "lon",
    distance_col: str = "distance_m",
) -> DataFrame:
    """Inner join of points to centres within ``radius_m`` (haversine).

    Cells are ``radius`` degrees of latitude tall; each centre explodes to the
    cells its spherical cap's bounding box covers, widened in longitude by
    1 / cos(latitude).  The centre side is broadcast when its size is checked
    small, so the large point side is joined in place without a shuffle.
    Columns of both sides are kept; a point matching two centres appears twice.
    """
    cell = math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-6)
    dlat = math.degrees(radius_m / EARTH_RADIUS_M) + _EPS
    c_lat, c_lon = F.col(centre_lat), F.col(centre_lon)
    dlon = lon_half_width_deg(c_lat, radius_m) + F.lit(_EPS)
    exploded = centres.select(
        "*",
        F.explode(_cell_range(c_lat - F.lit(dlat), c_lat + F.lit(dlat), cell)).alias("_cy"),
    ).select("*", F.explode(_cell_range(c_lon - dlon, c_lon + dlon, cell)).alias("_cx"))
    keyed = points.select("*", F.floor(F.col(point_lat) / F.lit(cell)).cast("long").alias("_cy"), F.floor(F.col(point_lon) / F.lit(cell)).cast("long").alias("_cx"))
    joined = keyed.join(broadcast_if_small(exploded), ["_cy", "_cx"])
    dist = haversine_m(F.col(centre_lat), F.col(centre_lon), F.col(point_lat), F.col(point_lon))
    return joined.withColumn(distance_col, dist).where(F.col(distance_col) <= F.lit(radius_m)).drop("_cy", "_cx")


def _nearest_candidates(left: DataFrame, right: DataFrame, max_deg: float) -> DataFrame:
    """Pairs among which the nearest right row of each left row is, if one lies within ``max_deg``.

    ``left`` has _lat and _lon, ``right`` _rk, _rlat and _rlon.  Right rows are
    known in the cells of several grids, each twice as fine as the one before,
    and there are more grids the more rows there are.  A left row takes the
    finest grid in whose cell it is not alone.  The distance to one of its
    neighbours there bounds the search, so it looks into a few small cells
    only, however crowded the area is.
    """
    count = right.count()
    # Fine enough for about one row a cell, also where they lie 64 times as dense as on average.
    finest = math.ceil(math.log2(max(count, 1)) / 2) + 3
    size = F.lit(max_deg) / F.pow(F.lit(2.0), F.col("_level"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(finest))).alias("_level")

    def cell(lat: str, lon: str) -> dict:
        return {"_cy": F.floor(F.col(lat) / size), "_cx": F.floor(F.col(lon) / size)}

    def shared(df: DataFrame) -> DataFrame:
        """``df``, derived from the right side and no larger than its rows in all grids, broadcast if that is few."""
        return F.broadcast(df) if count * (finest + 1) <= BROADCAST_ROW_LIMIT else df

    known = right.select("*", levels).withColumns(cell("_rlat", "_rlon"))
    place = ["_level", "_cy", "_cx"]
    some = known.groupBy(*place).agg(F.min(F.struct("_rk", "_rlat", "_rlon")).alias("_some"))
    met = left.select("*", levels).withColumns(cell("_lat", "_lon")).join(shared(some), place, "left")
    finest_met = F.max(F.when(F.col("_some").isNotNull(), F.struct("_level", "_some"))).alias("_met")
    bounded = met.groupBy(*left.columns).agg(finest_met).select(*left.columns, F.coalesce("_met._level", F.lit(0)).alias("_level"), "_met._some")
    away = F.sqrt(F.pow(F.col("_lat") - F.col("_some._rlat"), 2) + F.pow(F.col("_lon") - F.col("_some._rlon"), 2))
    reach = F.least(F.coalesce(away, F.lit(max_deg)), F.lit(max_deg)) + F.lit(_EPS)
    near = bounded.select(*left.columns, "_level", reach.alias("_reach"))
    for column, at in (("_cy", F.col("_lat")), ("_cx", F.col("_lon"))):
        cells = F.sequence(F.floor((at - F.col("_reach")) / size), F.floor((at + F.col("_reach")) / size))
        near = near.withColumn(column, F.explode(cells))
    return near.join(shared(known), place).drop(*place, "_reach")


def nearest_within_degrees(
    left: DataFrame,
    right: DataFrame,
    max_km: float,
    left_key: str,
    right_key: str,
    left_lat: str,
    left_lon: str,
    right_lat: str,
    right_lon: str,
    right_cols: list[str],
) -> DataFrame:
    """For each left row, the nearest right row within ``max_km`` (flat degrees).

    Distance is 111 x Euclidean degrees.  Ties go to the smaller right key.
    Left rows with nothing in range are absent.  Returns ``left_key``, the
    chosen right key, ``distance_km`` and ``right_cols``.
    """
    l_sel = left.select(F.col(left_key).alias("_lk"), F.col(left_lat).alias("_lat"), F.col(left_lon).alias("_lon")).dropna(subset=["_lat", "_lon"])
    r_sel = right.select(
        F.col(right_key).alias("_rk"), F.col(right_lat).alias("_rlat"), F.col(right_lon).alias("_rlon"), F.struct(*right_cols).alias("_cols") if right_cols else F.lit(None).alias("_cols")
    ).dropna(subset=["_rlat", "_rlon"])
    pairs = _nearest_candidates(l_sel, r_sel, max_km / KM_PER_DEGREE)
    cand = pairs.withColumn("distance_km", degree_distance_km("_lat", "_lon", "_rlat", "_rlon")).where(F.col("distance_km") <= F.lit(max_km))
    best = cand.groupBy("_lk").agg(F.min_by(F.struct("_rk", "distance_km", "_cols"), F.struct("distance_km", "_rk")).alias("b"))
    return best.select(
        F.col("_lk").alias(left_key),
        F.col("b._rk").alias(right_key),
        F.col("b.distance_km").alias("distance_km"),
        *[F.col(f"b._cols.{c}").alias(c) for c in right_cols],
    )


def nearest_within_meters(
    left: DataFrame,
    right: DataFrame,
    max_m: float,
    left_key: str,
    right_key: str,
    left_lat: str,
    left_lon: str,
    right_lat: str,
    right_lon: str,
    right_cols: list[str],
) -> DataFrame:
    """For each left row, the nearest right row within ``max_m`` metres (great circle).

    Candidates come from the radius join; ties go to the smaller right key.
    Returns ``left_key``, the chosen right key, ``distance_km`` and ``right_cols``.
    """
    l_sel = left.select(F.col(left_key).alias("_lk"), F.col(left_lat).alias("_llat"), F.col(left_lon).alias("_llon")).where(
        F.col("_llat").isNotNull() & F.col("_llon").isNotNull()
    )
    r_sel = right.select(
        F.col(right_key).alias("_rk"), F.col(right_lat).alias("_rlat"), F.col(right_lon).alias("_rlon"), *[F.col(c) for c in right_cols]
    ).where(F.col("_rlat").isNotNull() & F.col("_rlon").isNotNull())
    cand = within_radius(l_sel, r_sel, max_m, "_llat", "_llon", "_rlat", "_rlon", "_dm")
    cand = cand.withColumn("distance_km", F.col("_dm") / F.lit(1000.0))
    payload = F.struct(F.col("_rk"), F.col("distance_km"), *[F.col(c) for c in right_cols])
    best = cand.groupBy("_lk").agg(F.min_by(payload, F.struct("_dm", "_rk")).alias("b"))
    return best.select(
        F.col("_lk").alias(left_key),
        F.col("b._rk").alias(right_key),
        F.col("b.distance_km").alias("distance_km"),
        *[F.col(f"b.{c}").alias(c) for c in right_cols],
    )


def _pair_kernel(ax, ay, aw, bx, by, bw, same: bool, chunk: int = 2048):
    """Weighted sum, weight and minimum of distances between two point sets."""
    total = 0.0
    weight = 0.0
    dmin = math.inf
    for s in range(0, len(ax), chunk):
        x = ax[s : s + chunk, None]
        y = ay[s : s + chunk, None]
        w = aw[s : s + chunk, None]
        d = np.sqrt((x - bx[None, :]) ** 2 + (y - by[None, :]) ** 2)
        ww = w * bw[None, :]
        if same:
            # Only pairs i < j of the one set.
            i = np.arange(s, s + len(x))[:, None]
            j = np.arange(len(bx))[None, :]
            mask = j > i
            d = np.where(mask, d, np.nan)
            ww = np.where(mask, ww, 0.0)
        valid = ~np.isnan(d)
        if valid.any():
            total += float(np.nansum(d * ww))
            weight += float(ww[valid].sum())
            dmin = min(dmin, float(np.nanmin(d)))
    return total, weight, dmin


def _block_pair_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    same = len(pdf) > 0 and int(pdf["_bi"].iloc[0]) == int(pdf["_bj"].iloc[0])
    a = pdf[pdf["_role"] == 0]
    b = a if same else pdf[pdf["_role"] == 1]
    ax, ay, aw = (a[c].to_numpy(dtype=float) for c in ("_x", "_y", "_w"))
    bx, by, bw = (b[c].to_numpy(dtype=float) for c in ("_x", "_y", "_w"))
    total, weight, dmin = _pair_kernel(ax, ay, aw, bx, by, bw, same)
    return pd.DataFrame({"sum_d": [total], "sum_w": [weight], "min_d": [dmin if weight > 0 else None]})


def pair_distance_stats(points: DataFrame, x: str, y: str, weight: str | None = None, block_rows: int = 8192) -> DataFrame:
    """Sum, pair count (or weight) and minimum of Euclidean distances over all unordered pairs.

    Points are hashed into ``B`` blocks of about ``block_rows``; each point is
    sent to the ``B`` block pairs it takes part in, and every block pair is
    reduced with NumPy in one task.  Work is quadratic by definition, memory
    per task is linear in ``block_rows``.
    """
    pts = points.select(
        F.col(x).cast("double").alias("_x"),
        F.col(y).cast("double").alias("_y"),
        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"),
        F.xxhash64(F.col(x), F.col(y), F.monotonically_increasing_id()).alias("_h"),
    )
    n = points.count()
    blocks = max(1, math.ceil(n / block_rows))
    me = F.pmod(F.col("_h"), F.lit(blocks))
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    spread = pts.select("_x", "_y", "_w", me.alias("_b"), F.explode(others).alias("_o"))
    spread = spread.select(
        "_x",
        "_y",
        "_w",
        F.least("_b", "_o").alias("_bi"),
        F.greatest("_b", "_o").alias("_bj"),
        F.when((F.col("_b") == F.col("_o")) | (F.col("_b") < F.col("_o")), F.lit(0)).otherwise(F.lit(1)).alias("_role"),
    )
    per_pair = spread.groupBy("_bi", "_bj").applyInPandas(_block_pair_stats, "sum_d double, sum_w double, min_d double")
    return per_pair.agg(F.sum("sum_d").alias("sum_d"), F.sum("sum_w").alias("n_pairs"), F.min("min_d").alias("min_d"))


def _neighbour_min(pdf: pd.DataFrame) -> pd.DataFrame:
    a = pdf[pdf["_role"] == 0]
    b = pdf
    ax, ay = a["_x"].to_numpy(float), a["_y"].to_numpy(float)
    aid = a["_id"].to_numpy()
    bx, by, bid = b["_x"].to_numpy(float), b["_y"].to_numpy(float), b["_id"].to_numpy()
    best = math.inf
    for s in range(0, len(ax), 2048):
        d = np.sqrt((ax[s : s + 2048, None] - bx[None, :]) ** 2 + (ay[s : s + 2048, None] - by[None, :]) ** 2)
        d = np.where(aid[s : s + 2048, None] < bid[None, :], d, np.inf)
        if d.size:
            best = min(best, float(d.min()))
    return pd.DataFrame({"min_d": [best if math.isfinite(best) else None]})


def closest_pair_distance(points: DataFrame, x: str, y: str, cell: float) -> float | None:
    """Exact minimum Euclidean distance over distinct points, searched in grid neighbourhoods.

    Any pair closer than ``cell`` lies in the same or adjacent cells.  Each cell
    is reduced in one task against its 3 x 3 neighbourhood with NumPy.  If the
    best distance found exceeds ``cell``, the search repeats with a doubled
    cell, so the result is always exact.
    """
    pts = points.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull()
    )
    pts = pts.withColumn("_id", F.monotonically_increasing_id()).persist()
    try:
        size = cell
        for _ in range(64):
            own = pts.select("*", F.floor(F.col("_x") / size).cast("long").alias("_cx"), F.floor(F.col("_y") / size).cast("long").alias("_cy"))
            offs = F.array(*[F.lit(i) for i in (-1, 0, 1)])
            near = own.select(
                "_x",
                "_y",
                "_id",
                F.explode(F.transform(offs, lambda o: F.col("_cx") + o)).alias("_gx"),
                F.col("_cy"),
            ).select("_x", "_y", "_id", "_gx", F.explode(F.transform(offs, lambda o: F.col("_cy") + o)).alias("_gy"))
            home = own.select("_x", "_y", "_id", F.col("_cx").alias("_gx"), F.col("_cy").alias("_gy"), F.lit(0).alias("_role"))
            guests = near.select("_x", "_y", "_id", "_gx", "_gy", F.lit(1).alias("_role"))
            groups = home.unionByName(guests).join(home.select("_gx", "_gy").distinct(), ["_gx", "_gy"], "left_semi")
            res = groups.groupBy("_gx", "_gy").applyInPandas(_neighbour_min, "min_d double").agg(F.min("min_d")).first()[0]
            if res is not None and res <= size:
                return float(res)
            total = pts.count()
            if total < 2:
                return None
            size *= 2.0
        return float(res) if res is not None else None
    finally:
        pts.unpersist()
