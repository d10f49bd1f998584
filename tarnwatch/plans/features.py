"""Per-observation features: calendar, satellite, chemistry, flow, eDNA proxy,
land use and persistence, and the composite feature table.

Observations are the visit panel (one row per pond and date).  Satellite
features use the Sentinel-2 series; rolling values are looked up on the
observation's own date, so they are NULL without a same-day reading (the
as-of block is the one that tolerates a gap).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnwatch.functions import calendar as cal
from tarnwatch.functions.chemistry import STANDARD_PARAMETERS
from tarnwatch.operators.quantiles import exact_quantile, quantiles
from tarnwatch.operators.spatial import nearest_within_degrees, nearest_within_meters
from tarnwatch.operators.timeseries import asof_nearest as asof_join
from tarnwatch.operators.timeseries import daily_sums, pooled_trailing_means, trailing_means
from tarnwatch.session import broadcast_if_small, cut_lineage, join_path, scratch_path
from tarnwatch.sources import chemistry as chem
from tarnwatch.sources import gauge
from tarnwatch.sources import satellite as sat
from tarnwatch.sources import visits
from tarnwatch.sources.catalog import read_table

WINDOWS = (7, 14, 30)
KEY = ["pond_id", "date"]


# --------------------------------------------------------------------------- calendar


def with_calendar(obs: DataFrame) -> DataFrame:
    cols = cal.calendar_columns("date")
    cols["flow_seasonal_mean"] = cal.seasonal_flow_placeholder("date")
    return obs.withColumns(cols)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    obs = visits.panel(spark, root).select(*KEY)
    return with_calendar(obs)


# --------------------------------------------------------------------------- satellite


def sentinel_daily(series: DataFrame) -> DataFrame:
    """Sentinel rows reduced to one row per (pond, date) with sums and counts."""
    s2 = series.where(F.col("source") == F.lit(sat.SENTINEL))
    return daily_sums(s2, ["pond_id"], "date", ["ndvi", "chlorophyll_index", "fai", "water_reflectance"])


def attach_nearest_reading(obs: DataFrame, daily: DataFrame, tolerance_days: int = 7, direction: str = "nearest") -> DataFrame:
    """``matched_date``, ``fai_latest`` and ``water_refl_latest`` from the closest reading day."""
    right = daily.select(
        "pond_id",
        F.col("date").alias("reading_date"),
        F.when(F.col("fai_n") > 0, F.col("fai_sum") / F.col("fai_n")).alias("fai_latest"),
        F.when(F.col("water_reflectance_n") > 0, F.col("water_reflectance_sum") / F.col("water_reflectance_n")).alias("water_refl_latest"),
    )
    return asof_join(obs, right, ["pond_id"], "date", "reading_date", ["fai_latest", "water_refl_latest"], tolerance_days, direction)


def attach_nearest_landsat(obs: DataFrame, series: DataFrame, tolerance_days: int = 7) -> DataFrame:
    """``ndvi_landsat`` and ``ndwi`` from the closest day with a Landsat reading, a second sensor beside Sentinel-2."""
    values = ["ndvi_landsat", "ndwi"]
    daily = daily_sums(series.where(F.col("source") == F.lit(sat.LANDSAT)), ["pond_id"], "date", values)
    means = [F.when(F.col(f"{v}_n") > 0, F.col(f"{v}_sum") / F.col(f"{v}_n")).alias(v) for v in values]
    right = daily.select("pond_id", F.col("date").alias("reading_date"), *means)
    return asof_join(obs, right, ["pond_id"], "date", "reading_date", values, tolerance_days, matched_col="landsat_date")


def rolling_satellite(daily: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Per (pond, reading date): trailing NDVI and chlorophyll means, and the one-year NDVI baseline."""
    rolled = trailing_means(daily, ["pond_id"], "date", ["ndvi", "chlorophyll_index"], [*windows, 365], count_name="{v}_n_{w}d")
    cols = {}
    for w in windows:
        cols[f"ndvi_anomaly_{w}d"] = F.when(
            F.col("ndvi_n_365d") >= 30, F.col(f"ndvi_mean_{w}d") - F.col("ndvi_mean_365d")
        )
        cols[f"chlorophyll_proxy_{w}d"] = F.col(f"chlorophyll_index_mean_{w}d")
    return rolled.withColumns(cols)


def _series_tables(spark: SparkSession, root: str):
    obs = visits.panel(spark, root).select(*KEY)
    daily = sentinel_daily(sat.sentinel_only(spark, root))
    return obs, daily


def asof_nearest(spark: SparkSession, root: str) -> DataFrame:
    obs, daily = _series_tables(spark, root)
    return attach_nearest_reading(obs, daily).select("pond_id", "date", "matched_date", "fai_latest", "water_refl_latest")


def _lookup(obs: DataFrame, rolled: DataFrame, cols: list[str]) -> DataFrame:
    return obs.join(rolled.select(*KEY, *cols), KEY, "left")


def with_observation_days(daily: DataFrame, obs: DataFrame) -> DataFrame:
    """The daily sums plus an empty day for every observation date without a reading.

    Frames then end on every observation date, so a trailing value exists
    there even without a same-day reading (it still needs readings inside the
    frame).  Each pond keeps at most one row per calendar day.
    """
    sums = [c for c in daily.columns if c not in KEY]
    empty = obs.select(*KEY).distinct().select(*KEY, *[F.lit(None).cast(daily.schema[c].dataType).alias(c) for c in sums])
    aggs = [F.sum(c).alias(c) for c in sums]
    return daily.unionByName(empty).groupBy(*KEY).agg(*aggs)


def rolled_at_observations(spark: SparkSession, root: str, lookup: str = "exact") -> tuple[DataFrame, DataFrame]:
    """Observations and the rolled satellite table to look them up in.

    ``lookup='exact'`` evaluates frames only on reading days, so an
    observation without a same-day reading gets NULL; ``'trailing'`` also
    evaluates them on observation days.
    """
    if lookup not in ("exact", "trailing"):
        raise ValueError(f"unknown lookup {lookup!r}")
    obs, daily = _series_tables(spark, root)
    if lookup == "trailing":
        daily = with_observation_days(daily, obs)
    return obs, rolling_satellite(daily)


def rolling_ndvi(spark: SparkSession, root: str, lookup: str = "exact") -> DataFrame:
    obs, rolled = rolled_at_observations(spark, root, lookup)
    return _lookup(obs, rolled, [f"ndvi_mean_{w}d" for w in WINDOWS])


def ndvi_anomaly(spark: SparkSession, root: str, lookup: str = "exact") -> DataFrame:
    obs, rolled = rolled_at_observations(spark, root, lookup)
    return _lookup(obs, rolled, [f"ndvi_anomaly_{w}d" for w in WINDOWS])


def rolling_chlorophyll(spark: SparkSession, root: str, lookup: str = "exact") -> DataFrame:
    obs, rolled = rolled_at_observations(spark, root, lookup)
    return _lookup(obs, rolled, [f"chlorophyll_proxy_{w}d" for w in WINDOWS])


# ----------------------------------------------------------- per-reading persistence


def sentinel_rows_with_proxies(series: DataFrame) -> DataFrame:
    """Sentinel rows with ``ndvi_mean_14d`` and ``chlorophyll_proxy_14d`` over the 14 days to each row."""
    s2 = series.where(F.col("source") == F.lit(sat.SENTINEL)).select("pond_id", "scene_id", "date", "ndvi", "chlorophyll_index")
    rolled = trailing_means(daily_sums(s2, ["pond_id"], "date", ["ndvi", "chlorophyll_index"]), ["pond_id"], "date", ["ndvi", "chlorophyll_index"], [14])
    rolled = rolled.select(*KEY, "ndvi_mean_14d", F.col("chlorophyll_index_mean_14d").alias("chlorophyll_proxy_14d"))
    return s2.join(rolled, KEY, "left")


def high_value_counts(rows: DataFrame, value: str, q: float, last_rows: int, order: Sequence[str], out: str, threshold: float | None = None) -> DataFrame:
    """Flag values strictly above the table-wide ``q`` quantile and count flags over the last rows per pond."""
    thr = exact_quantile(rows, value, q) if threshold is None else threshold
    high = F.coalesce((F.col(value) > F.lit(thr)).cast("int"), F.lit(0)) if thr is not None else F.lit(0)
    w = Window.partitionBy("pond_id").orderBy(*order).rowsBetween(-(last_rows - 1), 0)
    return rows.withColumn("threshold", F.lit(thr).cast("double")).withColumn(out, F.sum(high).over(w).cast("int"))


def high_chlorophyll_count(spark: SparkSession, root: str) -> DataFrame:
    # The threshold pass and the window both read the rows; checkpointing them avoids a second spatial join.
    rows = cut_lineage(sentinel_rows_with_proxies(sat.sentinel_only(spark, root)))
    counted = high_value_counts(rows, "chlorophyll_proxy_14d", 0.8, 30, ["date", "scene_id"], "high_chlor_days_30d")
    return counted.select("pond_id", "scene_id", "date", "chlorophyll_proxy_14d", "threshold", "high_chlor_days_30d")


def with_trend(rows: DataFrame, value: str, n_rows: int, order: Sequence[str], out: str) -> DataFrame:
    """Least-squares slope of ``value`` against row position over the last ``n_rows`` rows.

    NULL unless all ``n_rows`` values of the frame are present.
    """
    pos = F.row_number().over(Window.partitionBy("pond_id").orderBy(*order)) - 1
    ranked = rows.withColumn("_pos", pos.cast("double"))
    w = Window.partitionBy("pond_id").orderBy(*order).rowsBetween(-(n_rows - 1), 0)
    slope = F.when(F.count(value).over(w) == n_rows, F.regr_slope(F.col(value), F.col("_pos")).over(w))
    return ranked.withColumn(out, slope).drop("_pos")


def ndvi_trend(spark: SparkSession, root: str) -> DataFrame:
    rows = sentinel_rows_with_proxies(sat.sentinel_only(spark, root))
    return with_trend(rows, "ndvi_mean_14d", 14, ["date", "scene_id"], "ndvi_trend_14d").select(
        "pond_id", "scene_id", "date", "ndvi_mean_14d", "ndvi_trend_14d"
    )


def edna_flags(rows: DataFrame, value: str = "chlorophyll_proxy_14d", q: float = 0.7, threshold: float | None = None) -> DataFrame:
    """Toxin-gene proxy: 1 where ``value`` is strictly above its table-wide ``q`` quantile.

    The other gene flags have no measurement behind them and stay 0.
    """
    thr = exact_quantile(rows, value, q) if threshold is None else threshold
    flag = F.coalesce((F.col(value) > F.lit(thr)).cast("int"), F.lit(0)) if thr is not None else F.lit(0)
    return rows.withColumns(
        {
            "edna_mcy_detected": flag,
            "edna_mcyA_detected": F.lit(0),
            "edna_sxt_detected": F.lit(0),
            "edna_cyl_detected": F.lit(0),
        }
    )


def edna_proxy_flag(spark: SparkSession, root: str) -> DataFrame:
    # The threshold pass and the flags both read the rows; checkpointing them avoids a second spatial join.
    rows = cut_lineage(sentinel_rows_with_proxies(sat.sentinel_only(spark, root)))
    return edna_flags(rows).select(
        "pond_id", "scene_id", "chlorophyll_proxy_14d", "edna_mcy_detected", "edna_mcyA_detected", "edna_sxt_detected", "edna_cyl_detected"
    )


# --------------------------------------------------------------------------- chemistry


def pivot_chemistry(clean: DataFrame) -> DataFrame:
    """Mean value per station and date, one column per standard parameter.

    The value list is fixed, so the pivot is a single conditional aggregation.
    """
    return clean.groupBy("station_id", "date").pivot("parameter_standardized", list(STANDARD_PARAMETERS)).agg(F.avg("value"))


def chemistry_pivot(spark: SparkSession, root: str) -> DataFrame:
    return pivot_chemistry(chem.chemistry(spark, root))


def pooled_nutrients_by_date(pivot: DataFrame, nutrients=("phosphate", "nitrate")) -> DataFrame:
    aggs = []
    for n in nutrients:
        aggs += [F.sum(n).alias(f"{n}_sum"), F.count(n).alias(f"{n}_n")]
    return pivot.groupBy("date").agg(*aggs)


def rolling_pooled_nutrients(pivot: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    return pooled_trailing_means(pooled_nutrients_by_date(pivot), "date", ["phosphate", "nitrate"], windows)


def rolling_nutrients(spark: SparkSession, root: str) -> DataFrame:
    obs = visits.panel(spark, root).select(*KEY)
    rolled = rolling_pooled_nutrients(chemistry_pivot(spark, root))
    cols = [f"{n}_mean_{w}d" for n in ("phosphate", "nitrate") for w in WINDOWS]
    # One row per calendar day: bounded by the date range.
    return obs.join(F.broadcast(rolled.select("date", *cols)), "date", "left").select(*KEY, *cols)


def carried_forward_nutrients(pivot: DataFrame, nutrients=("phosphate", "nitrate"), skip_nulls: bool = False) -> DataFrame:
    """One row per day from the first to the last pivot date with the latest date's values.

    By default a value missing on the latest date stays missing; with
    ``skip_nulls`` each nutrient is carried from the latest date that has it.
    The ordering windows run over one row per calendar day, a bounded table.
    """
    by_date = pivot.groupBy("date").agg(*[F.avg(n).alias(f"{n}_latest") for n in nutrients])
    if skip_nulls:
        upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        by_date = by_date.select("date", *[F.last(f"{n}_latest", ignorenulls=True).over(upto).alias(f"{n}_latest") for n in nutrients])
    nxt = F.lead("date").over(Window.orderBy("date"))
    spans = by_date.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), F.col("date")))
    return spans.select(
        F.explode(F.sequence("date", "_until")).alias("date"),
        *[F.col(f"{n}_latest") for n in nutrients],
    )


def nutrient_latest(spark: SparkSession, root: str) -> DataFrame:
    obs = visits.panel(spark, root).select(*KEY)
    daily = carried_forward_nutrients(chemistry_pivot(spark, root))
    # One row per calendar day: bounded by the date range.
    return obs.join(F.broadcast(daily), "date", "left").select(*KEY, "phosphate_latest", "nitrate_latest")


# --------------------------------------------------------------------------- land use


def with_land_use(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Placeholder land-use shares from coordinates, taken as radians as they are.

    Deterministic stand-ins until land-cover rasters are joined; each is
    clipped to 0-100 with NULL coordinates giving NULL.
    """

    def clip(c):
        return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(100.0)))

    la, lo = F.col(lat), F.col(lon)
    agri = clip(F.lit(30.0) + F.lit(10.0) * F.sin(la * 10) + F.lit(5.0) * F.cos(lo * 10))
    urban = clip(F.lit(20.0) + F.lit(15.0) * F.cos(la * 5) + F.lit(8.0) * F.sin(lo * 8))
    out = df.withColumns({"agriculture_pct": agri, "urban_pct": urban})
    return out.withColumns(
        {
            "forest_pct": clip(F.lit(100.0) - F.col("agriculture_pct") - F.col("urban_pct")),
            "upstream_agriculture_pct": F.col("agriculture_pct") * F.lit(1.2),
        }
    )


def land_use_proxies(spark: SparkSession, root: str) -> DataFrame:
    ponds = read_table(spark, root, "pond_sites")
    return with_land_use(ponds, "latitude", "longitude").select(
        "pond_id", "agriculture_pct", "urban_pct", "forest_pct", "upstream_agriculture_pct"
    )


# --------------------------------------------------------------------------- spatial links


def link_ponds_to_stations(ponds: DataFrame, stations: DataFrame, max_km: float = 50.0, metric: str = "degrees") -> DataFrame:
    """Each pond's nearest station within ``max_km``, ties to the smaller id.

    ``metric='degrees'`` measures 111 km per degree on both axes (east-west
    gaps are overstated away from the equator); ``'haversine'`` uses the great
    circle.  ``stations`` has ``station_id``, ``latitude``, ``longitude`` and
    optionally ``station_name``.  Ponds with no station in range are absent.
    """
    if metric not in ("degrees", "haversine"):
        raise ValueError(f"unknown metric {metric!r}")
    st = stations.select(
        F.col("station_id").alias("nearest_station_id"),
        (F.col("station_name") if "station_name" in stations.columns else F.lit(None).cast("string")).alias("station_name"),
        F.col("latitude").alias("station_lat"),
        F.col("longitude").alias("station_lon"),
    )
    if metric == "haversine":
        return nearest_within_meters(
            ponds, st, max_km * 1000.0, "pond_id", "nearest_station_id", "latitude", "longitude", "station_lat", "station_lon",
            ["station_name", "station_lat", "station_lon"],
        )
    return nearest_within_degrees(
        ponds,
        st,
        max_km,
        "pond_id",
        "nearest_station_id",
        "latitude",
        "longitude",
        "station_lat",
        "station_lon",
        ["station_name", "station_lat", "station_lon"],
    )


def nearest_station(spark: SparkSession, root: str, max_km: float = 50.0) -> DataFrame:
    ponds = read_table(spark, root, "pond_sites")
    stations = gauge.gauge_stations(spark, root)
    return link_ponds_to_stations(ponds, stations, max_km).select(
        "pond_id", "nearest_station_id", "station_name", "distance_km", "station_lat", "station_lon"
    )


def trailing_station_flow(daily: DataFrame, days: int = 7, code: str = "00060") -> DataFrame:
    """Per station and target day: mean streamflow over the ``days`` days ending there.

    Each reading is sent to the days it contributes to, so any target day
    (not only reading days) gets a value, and the work stays distributed.
    """
    flow = daily.where(F.col("parameter_code") == F.lit(code)).select("station_id", "date", "measurement_value")
    spread = flow.select(
        "station_id",
        F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("target"),
        "measurement_value",
    )
    return spread.groupBy("station_id", F.col("target").alias("date")).agg(F.avg("measurement_value").alias(f"flow_nearest_station_mean_{days}d"))


def attach_station_flow(obs: DataFrame, links: DataFrame, flow: DataFrame) -> DataFrame:
    with_station = obs.join(broadcast_if_small(links.select("pond_id", "nearest_station_id")), "pond_id", "left")
    return with_station.join(
        flow.withColumnRenamed("station_id", "nearest_station_id"), ["nearest_station_id", "date"], "left"
    )


def flow_near_pond(spark: SparkSession, root: str) -> DataFrame:
    obs = visits.panel(spark, root).select(*KEY)
    links = link_ponds_to_stations(read_table(spark, root, "pond_sites"), gauge.gauge_stations(spark, root))
    flow = trailing_station_flow(gauge.daily_values(spark, root))
    return attach_station_flow(obs, links, flow).select("pond_id", "date", "nearest_station_id", "flow_nearest_station_mean_7d")


def chemistry_stations(clean: DataFrame) -> DataFrame:
    return clean.groupBy("station_id").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def station_nutrients(spark: SparkSession, root: str, max_km: float = 50.0) -> DataFrame:
    """Per-pond nutrient series from the nearest chemistry station, instead of the pooled one.

    Stations' places and nutrients both come from the clean results, so these
    are worked out once, written under the checkpoint folder and read back.
    """
    staged = scratch_path(spark, "station-results")
    results = chem.chemistry(spark, root).select("station_id", "date", "latitude", "longitude", "parameter_standardized", "value")
    results.write.mode("errorifexists").parquet(staged)
    clean = spark.read.schema(results.schema).parquet(staged)
    stations = cut_lineage(chemistry_stations(clean))
    links = link_ponds_to_stations(read_table(spark, root, "pond_sites"), stations, max_km)
    nutrients = (
        clean.where(F.col("parameter_standardized").isin("phosphate", "nitrate"))
        .groupBy("station_id", "date")
        .agg(
            F.avg(F.when(F.col("parameter_standardized") == "phosphate", F.col("value"))).alias("phosphate"),
            F.avg(F.when(F.col("parameter_standardized") == "nitrate", F.col("value"))).alias("nitrate"),
        )
    )
    joined = broadcast_if_small(links.select("pond_id", F.col("nearest_station_id").alias("station_id"), "distance_km")).join(
        nutrients, "station_id"
    )
    return joined.select("pond_id", "station_id", "date", "distance_km", "phosphate", "nitrate")


def station_trailing_nutrients(obs: DataFrame, pivot: DataFrame, links: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Trailing nutrient means from each pond's nearest chemistry station, on observation days.

    The station series has one row per station and day; every observation day
    of a linked pond is added as an empty day of its station, so frames end on
    it and a value exists whenever the station sampled inside the frame.
    Observations of unlinked ponds get NULL.
    """
    nutrients = ["phosphate", "nitrate"]
    daily = daily_sums(pivot.select("station_id", "date", *nutrients), ["station_id"], "date", nutrients).drop("_rows")
    linked = obs.select(*KEY).join(broadcast_if_small(links.select("pond_id", F.col("nearest_station_id").alias("station_id"))), "pond_id")
    empty = linked.select("station_id", "date").distinct().select(
        "station_id", "date", *[F.lit(None).cast(daily.schema[c].dataType).alias(c) for c in daily.columns if c not in ("station_id", "date")]
    )
    days = daily.unionByName(empty).groupBy("station_id", "date").agg(*[F.sum(c).alias(c) for c in daily.columns if c not in ("station_id", "date")])
    rolled = trailing_means(days, ["station_id"], "date", nutrients, windows)
    cols = [f"{n}_mean_{w}d" for n in nutrients for w in windows]
    return obs.join(linked.join(rolled.select("station_id", "date", *cols), ["station_id", "date"], "left").drop("station_id"), KEY, "left")


# --------------------------------------------------------------------------- composite


def assemble_base(
    obs: DataFrame,
    series: DataFrame | None = None,
    chemistry_clean: DataFrame | None = None,
    gauge_daily: DataFrame | None = None,
    ponds: DataFrame | None = None,
    stations: DataFrame | None = None,
    nutrients: str = "pooled",
) -> DataFrame:
    """Calendar, satellite, chemistry, flow and land-use columns: one row per observation.

    Optional blocks are switched on by their inputs.  ``nutrients='pooled'``
    gives every pond the series pooled over all stations (looked up on the
    observation's own day); ``'station'`` uses each pond's nearest chemistry
    station within 50 km, evaluated on observation days (needs ``ponds``).
    """
    if nutrients not in ("pooled", "station"):
        raise ValueError(f"unknown nutrients source {nutrients!r}")
    out = with_calendar(obs)
    if series is not None:
        daily = sentinel_daily(series)
        out = attach_nearest_landsat(attach_nearest_reading(out, daily), series)
        rolled = rolling_satellite(daily)
        sat_cols = [f"ndvi_mean_{w}d" for w in WINDOWS] + [f"ndvi_anomaly_{w}d" for w in WINDOWS] + [f"chlorophyll_proxy_{w}d" for w in WINDOWS]
        out = out.join(rolled.select(*KEY, *sat_cols), KEY, "left")
    if chemistry_clean is not None:
        pivot = pivot_chemistry(chemistry_clean)
        if nutrients == "station" and ponds is not None:
            links = link_ponds_to_stations(ponds, chemistry_stations(chemistry_clean))
            out = station_trailing_nutrients(out, pivot, links)
        else:
            rolled_chem = rolling_pooled_nutrients(pivot)
            chem_cols = [f"{n}_mean_{w}d" for n in ("phosphate", "nitrate") for w in WINDOWS]
            # The pooled table holds one row per calendar day, so its size is bounded by the date range.
            out = out.join(F.broadcast(rolled_chem.select("date", *chem_cols)), "date", "left")
        # One row per calendar day, as above.
        out = out.join(F.broadcast(carried_forward_nutrients(pivot)), "date", "left")
    if gauge_daily is not None and ponds is not None and stations is not None:
        links = link_ponds_to_stations(ponds, stations)
        out = attach_station_flow(out, links, trailing_station_flow(gauge_daily))
    return with_land_use(out)


def add_persistence(base: DataFrame, edna: bool = True, measured: DataFrame | None = None) -> DataFrame:
    """Gene-proxy flag, high-chlorophyll counts and the NDVI slope, from table-wide thresholds.

    Both thresholds come from one pass over ``base``, or over ``measured`` where
    ``base`` also holds rows that must not move them; pass a materialised table
    so the pass does not recompute its joins.
    """
    out = base
    order = ["date"]
    if "chlorophyll_proxy_14d" in out.columns:
        q = quantiles(out if measured is None else measured, ["chlorophyll_proxy_14d"], [0.7, 0.8])
        if edna:
            out = edna_flags(out, threshold=q[("chlorophyll_proxy_14d", 0.7)])
        out = high_value_counts(
            out, "chlorophyll_proxy_14d", 0.8, 30, order, "high_chlor_days_30d", threshold=q[("chlorophyll_proxy_14d", 0.8)]
        ).drop("threshold")
    if "ndvi_mean_14d" in out.columns:
        out = with_trend(out, "ndvi_mean_14d", 14, order, "ndvi_trend_14d")
    return out


ARRIVALS = {"pond_visits": "received_at", "wq_results": "fetched_at", "gauge_rdb": "fetched_at"}
SCENES = ("s2_pixels", "landsat_pixels")


def known_tables(spark: SparkSession, root: str, on_date: dt.date | None = None) -> dict[str, DataFrame]:
    """The input tables, or what of them was known at the end of ``on_date`` (UTC).

    Rows count by their arrival, and scenes by their date.  The filters are
    plain comparisons, so they reach the Parquet scans.
    """
    tables = {name: read_table(spark, root, name) for name in (*ARRIVALS, *SCENES, "pond_sites")}
    if on_date is not None:
        midnight = dt.datetime.combine(on_date + dt.timedelta(1), dt.time(), dt.timezone.utc)
        for name, arrival in ARRIVALS.items():
            tables[name] = tables[name].where(F.col(arrival) < F.timestamp_seconds(F.lit(int(midnight.timestamp()))))
        for name in SCENES:
            tables[name] = tables[name].where(F.col("date") <= F.lit(on_date))
    return tables


def assemble_features(spark: SparkSession, root: str, out_dir: str, on_date: dt.date | None = None, with_all_ponds: bool = False) -> DataFrame:
    """Every feature of each observation, before validation.

    The joined base table is written once as a staging table in ``out_dir``;
    the threshold pass, the persistence windows and whatever reads the result
    use it instead of recomputing every join, and a lost executor costs a
    re-read rather than the whole lineage.  So are the satellite readings,
    which feed both the nearest-reading and the trailing columns.

    ``on_date`` leaves out whatever arrived later.  ``with_all_ponds`` adds a row
    on that date for each registered pond without a visit then, with NULL in
    ``received_at``; such rows have features like all others but do not move
    the table-wide thresholds.
    """
    tables = known_tables(spark, root, on_date)
    ponds = tables["pond_sites"]
    obs = visits.visits_panel(tables["pond_visits"])
    if with_all_ponds:
        day = F.lit(on_date).cast("date")
        unseen = ponds.join(obs.where(F.col("date") == day), "pond_id", "left_anti")
        targets = unseen.select(
            "pond_id", day.alias("date"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("area_m2").alias("pond_area_m2")
        )
        obs = obs.unionByName(targets, allowMissingColumns=True)
    readings, staged = join_path(out_dir, "satellite"), join_path(out_dir, "assembled")
    series = sat.stack_series(sat.sentinel_series(ponds, tables["s2_pixels"]), sat.landsat_series(ponds, tables["landsat_pixels"]))
    series.write.mode("errorifexists").parquet(readings)
    base = assemble_base(
        obs,
        series=spark.read.parquet(readings),
        chemistry_clean=chem.clean_chemistry(tables["wq_results"]),
        gauge_daily=gauge.gauge_daily(tables["gauge_rdb"]),
        ponds=ponds,
        stations=gauge.gauge_stations(spark, root),
    )
    base.write.mode("errorifexists").parquet(staged)
    rows = spark.read.parquet(staged)
    return add_persistence(rows, measured=rows.where(F.col("received_at").isNotNull()))


def build_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Job: build, validate and write the feature table; returns the cleaned table as written.

    Its files are in order of pond and date, so that reading one pond skips most of them.
    """
    from tarnwatch.plans.quality import write_validated

    out_dir = out_dir or scratch_path(spark, "features")
    table = assemble_features(spark, root, out_dir)
    path = write_validated(spark, table, join_path(out_dir, "features"), key_columns=KEY, sort_by=KEY)
    return spark.read.parquet(path)


# ------------------------------------------------------------ reference SQL (DuckDB)

_S2 = f"SELECT pond_id, scene_id, date, ndvi, chlorophyll_index, fai, water_reflectance FROM ({sat.SATELLITE_SERIES_SQL}) WHERE source = 'Sentinel-2'"
_PANEL = visits.PANEL_SQL


def _trailing_sql(value: str, name: str, windows=WINDOWS) -> str:
    cols = []
    for w in windows:
        cols.append(
            f"CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.pond_id = o.pond_id AND s.date = o.date) "
            f"THEN (SELECT avg({value}) FROM s WHERE s.pond_id = o.pond_id AND s.date BETWEEN o.date - {w - 1} AND o.date) END AS {name.format(w=w)}"
        )
    return f"WITH s AS ({_S2}), o AS ({_PANEL}) SELECT o.pond_id, o.date, " + ", ".join(cols) + " FROM o"


ROLLING_NDVI_SQL = _trailing_sql("ndvi", "ndvi_mean_{w}d")
ROLLING_CHLOROPHYLL_SQL = _trailing_sql("chlorophyll_index", "chlorophyll_proxy_{w}d")


def _anomaly_sql() -> str:
    cols = []
    for w in WINDOWS:
        cols.append(
            f"CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.pond_id = o.pond_id AND s.date = o.date) "
            f"AND (SELECT count(ndvi) FROM s WHERE s.pond_id = o.pond_id AND s.date BETWEEN o.date - 364 AND o.date) >= 30 "
            f"THEN (SELECT avg(ndvi) FROM s WHERE s.pond_id = o.pond_id AND s.date BETWEEN o.date - {w - 1} AND o.date) "
            f"- (SELECT avg(ndvi) FROM s WHERE s.pond_id = o.pond_id AND s.date BETWEEN o.date - 364 AND o.date) END AS ndvi_anomaly_{w}d"
        )
    return f"WITH s AS ({_S2}), o AS ({_PANEL}) SELECT o.pond_id, o.date, " + ", ".join(cols) + " FROM o"


NDVI_ANOMALY_SQL = _anomaly_sql()

ASOF_NEAREST_SQL = f"""
WITH s AS ({_S2}), o AS ({_PANEL}),
days AS (SELECT pond_id, date, avg(fai) AS fai, avg(water_reflectance) AS wr FROM s GROUP BY pond_id, date),
cand AS (SELECT o.pond_id, o.date, d.date AS d, abs(d.date - o.date) AS dist FROM o JOIN days d
         ON d.pond_id = o.pond_id AND abs(d.date - o.date) <= 7),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pond_id, date ORDER BY dist, d) AS rn FROM cand) WHERE rn = 1)
SELECT o.pond_id, o.date, b.d AS matched_date, days.fai AS fai_latest, days.wr AS water_refl_latest
FROM o LEFT JOIN best b ON b.pond_id = o.pond_id AND b.date = o.date
LEFT JOIN days ON days.pond_id = o.pond_id AND days.date = b.d
"""

# Per Sentinel row: the 14-day trailing means over the pond's rows dated date - 13 .. date.
_S2_ROWS = f"""
SELECT r.pond_id, r.scene_id, r.date,
       (SELECT avg(ndvi) FROM s x WHERE x.pond_id = r.pond_id AND x.date BETWEEN r.date - 13 AND r.date) AS ndvi_mean_14d,
       (SELECT avg(chlorophyll_index) FROM s x WHERE x.pond_id = r.pond_id AND x.date BETWEEN r.date - 13 AND r.date) AS chlorophyll_proxy_14d
FROM s r
"""

HIGH_CHLOROPHYLL_COUNT_SQL = f"""
WITH s AS ({_S2}), r AS ({_S2_ROWS}),
t AS (SELECT quantile_cont(chlorophyll_proxy_14d, 0.8) AS threshold FROM r)
SELECT r.pond_id, r.scene_id, r.date, r.chlorophyll_proxy_14d, t.threshold,
       CAST(sum(CASE WHEN r.chlorophyll_proxy_14d > t.threshold THEN 1 ELSE 0 END)
            OVER (PARTITION BY r.pond_id ORDER BY r.date, r.scene_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS INTEGER) AS high_chlor_days_30d
FROM r, t
"""

NDVI_TREND_SQL = f"""
WITH s AS ({_S2}), r AS ({_S2_ROWS}),
n AS (SELECT *, row_number() OVER (PARTITION BY pond_id ORDER BY date, scene_id) - 1 AS k FROM r)
SELECT pond_id, scene_id, date, ndvi_mean_14d,
       CASE WHEN count(ndvi_mean_14d) OVER w = 14 THEN regr_slope(ndvi_mean_14d, k) OVER w END AS ndvi_trend_14d
FROM n WINDOW w AS (PARTITION BY pond_id ORDER BY date, scene_id ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

EDNA_PROXY_FLAG_SQL = f"""
WITH s AS ({_S2}), r AS ({_S2_ROWS}),
t AS (SELECT quantile_cont(chlorophyll_proxy_14d, 0.7) AS threshold FROM r)
SELECT r.pond_id, r.scene_id, r.chlorophyll_proxy_14d,
       CASE WHEN r.chlorophyll_proxy_14d > t.threshold THEN 1 ELSE 0 END AS edna_mcy_detected,
       0 AS edna_mcyA_detected, 0 AS edna_sxt_detected, 0 AS edna_cyl_detected
FROM r, t
"""

CALENDAR_FEATURES_SQL = f"""
SELECT pond_id, date, CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(month(date) AS INTEGER) AS month,
       CAST(week(date) AS INTEGER) AS week_of_year,
       sin(dayofyear(date) * (2 * pi() / 365.25)) AS day_of_year_sin, cos(dayofyear(date) * (2 * pi() / 365.25)) AS day_of_year_cos,
       CASE WHEN month(date) BETWEEN 6 AND 9 THEN 1 ELSE 0 END AS is_bloom_season,
       CAST(greatest(date - make_date(year(date), 6, 1), 0) AS INTEGER) AS days_since_bloom_start,
       2.0 + 1.5 * sin(dayofyear(date) * (2 * pi() / 365.25)) AS flow_seasonal_mean
FROM ({_PANEL})
"""

LAND_USE_PROXIES_SQL = """
WITH b AS (SELECT pond_id,
    least(greatest(30.0 + 10.0 * sin(latitude * 10) + 5.0 * cos(longitude * 10), 0.0), 100.0) AS agriculture_pct,
    least(greatest(20.0 + 15.0 * cos(latitude * 5) + 8.0 * sin(longitude * 8), 0.0), 100.0) AS urban_pct
  FROM pond_sites)
SELECT pond_id, agriculture_pct, urban_pct, least(greatest(100.0 - agriculture_pct - urban_pct, 0.0), 100.0) AS forest_pct,
       agriculture_pct * 1.2 AS upstream_agriculture_pct
FROM b
"""

_CHEM = chem.CLEAN_CHEMISTRY_SQL

CHEMISTRY_PIVOT_SQL = f"""
SELECT station_id, date, {", ".join(f"avg(value) FILTER (WHERE parameter_standardized = '{p}') AS {p}" for p in STANDARD_PARAMETERS)}
FROM ({_CHEM}) GROUP BY station_id, date
"""

ROLLING_NUTRIENTS_SQL = f"""
WITH pv AS ({CHEMISTRY_PIVOT_SQL}), o AS ({_PANEL}),
d AS (SELECT DISTINCT date FROM pv),
r AS (SELECT d.date, {", ".join(
    f"(SELECT avg({n}) FROM pv WHERE pv.date BETWEEN d.date - {w - 1} AND d.date) AS {n}_mean_{w}d"
    for n in ("phosphate", "nitrate") for w in WINDOWS)} FROM d)
SELECT o.pond_id, o.date, {", ".join(f"r.{n}_mean_{w}d" for n in ("phosphate", "nitrate") for w in WINDOWS)}
FROM o LEFT JOIN r ON r.date = o.date
"""

NUTRIENT_LATEST_SQL = f"""
WITH pv AS ({CHEMISTRY_PIVOT_SQL}), o AS ({_PANEL}),
byd AS (SELECT date, avg(phosphate) AS phosphate, avg(nitrate) AS nitrate FROM pv GROUP BY date),
bounds AS (SELECT max(date) AS hi FROM byd),
j AS (SELECT o.pond_id, o.date, b.phosphate, b.nitrate FROM o ASOF LEFT JOIN byd b ON o.date >= b.date)
SELECT j.pond_id, j.date, CASE WHEN j.date <= bounds.hi THEN j.phosphate END AS phosphate_latest,
       CASE WHEN j.date <= bounds.hi THEN j.nitrate END AS nitrate_latest
FROM j, bounds
"""


def _nearest_sql(stations: str) -> str:
    return f"""
SELECT * FROM (
  SELECT p.pond_id, s.station_id, s.station_name, s.latitude AS station_lat, s.longitude AS station_lon,
         111.0 * sqrt(pow(p.latitude - s.latitude, 2) + pow(p.longitude - s.longitude, 2)) AS distance_km,
         row_number() OVER (PARTITION BY p.pond_id
                            ORDER BY 111.0 * sqrt(pow(p.latitude - s.latitude, 2) + pow(p.longitude - s.longitude, 2)), s.station_id) AS rn
  FROM pond_sites p, ({stations}) s
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL)
WHERE rn = 1 AND distance_km <= 50.0
"""


NEAREST_STATION_SQL = f"""
SELECT pond_id, station_id AS nearest_station_id, station_name, distance_km, station_lat, station_lon
FROM ({_nearest_sql(gauge.INGEST_GAUGE_SITES_SQL)})
"""

STATION_NUTRIENTS_SQL = f"""
WITH c AS ({_CHEM}),
st AS (SELECT station_id, CAST(NULL AS VARCHAR) AS station_name, avg(latitude) AS latitude, avg(longitude) AS longitude FROM c GROUP BY station_id),
link AS ({_nearest_sql("SELECT * FROM st")})
SELECT link.pond_id, link.station_id, c.date, link.distance_km,
       avg(c.value) FILTER (WHERE c.parameter_standardized = 'phosphate') AS phosphate,
       avg(c.value) FILTER (WHERE c.parameter_standardized = 'nitrate') AS nitrate
FROM link JOIN c ON c.station_id = link.station_id AND c.parameter_standardized IN ('phosphate', 'nitrate')
GROUP BY link.pond_id, link.station_id, c.date, link.distance_km
"""
