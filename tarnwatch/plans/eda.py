"""Exploratory summaries of the feature export and the visit panel.

All are grouped aggregations (partial aggregation before the shuffle), so a
pond that holds a large share of rows costs one pre-aggregated row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnwatch.functions.geo import KM_PER_DEGREE
from tarnwatch.operators.spatial import closest_pair_distance, pair_distance_stats
from tarnwatch.plans.quality import without_infinities
from tarnwatch.sources import visits
from tarnwatch.sources.catalog import read_table
from tarnwatch.sources.features import FINITE_EXPORT_SQL, KEY_FEATURES, LABEL, TYPED_EXPORT_SQL, feature_table
from tarnwatch.sources.visits import PANEL_SQL

# Kilometres per degree of longitude used for the panel's east-west span.
KM_PER_DEGREE_LON = 85.0


def observation_counts(spark: SparkSession, root: str) -> DataFrame:
    df = feature_table(spark, root)
    return df.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(F.count(F.lit(1)).alias("n_rows"))


def monthly(df: DataFrame) -> DataFrame:
    agg = df.groupBy(F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(LABEL).cast("long").alias("n_positive"),
        F.avg("chlorophyll_proxy_14d").alias("mean_chlorophyll"),
        F.avg("phosphate_mean_7d").alias("mean_phosphate"),
    )
    return agg.select("month", "n_rows", "n_positive", (F.col("n_positive") / F.col("n_rows")).alias("detection_rate"), "mean_chlorophyll", "mean_phosphate")


def monthly_detection(spark: SparkSession, root: str) -> DataFrame:
    return monthly(feature_table(spark, root))


def detection_rates(df: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("lat", "lon", "pond_area_m2"), F.struct("date", "lat", "lon"))
    agg = df.groupBy("pond_id").agg(
        first.alias("f"),
        F.sum(LABEL).cast("long").alias("n_positive"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    rate = F.col("n_positive") / F.col("n_rows")
    tier = F.when(rate == 0, "never").when(rate < 0.5, "low").when(rate.isNotNull(), "high")
    return agg.select("pond_id", "f.lat", "f.lon", "f.pond_area_m2", "n_positive", "n_rows", rate.alias("rate"), tier.alias("tier"))


def pond_detection_rates(spark: SparkSession, root: str) -> DataFrame:
    return detection_rates(feature_table(spark, root))


def detection_totals(spark: SparkSession, root: str) -> DataFrame:
    per_pond = feature_table(spark, root).groupBy("pond_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(F.col(LABEL) == 1, 1).otherwise(0)).alias("pos")
    )
    return per_pond.agg(
        F.count(F.lit(1)).alias("n_ponds"),
        (F.sum("n") / F.count(F.lit(1))).alias("mean_rows_per_pond"),
        F.sum("pos").cast("long").alias("n_ever_positive"),
    )


def transitions(df: DataFrame) -> DataFrame:
    agg = df.groupBy("pond_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(LABEL).alias("rate"),
        F.count_if(F.col(LABEL) == 0).alias("_neg"),
        F.count_if(F.col(LABEL) == 1).alias("_pos"),
    )
    return agg.where((F.col("_neg") > 0) & (F.col("_pos") > 0)).select("pond_id", "n_rows", "rate")


def transitional_ponds(spark: SparkSession, root: str) -> DataFrame:
    return transitions(feature_table(spark, root))


def before_after(spark: SparkSession, root: str, features=("chlorophyll_proxy_14d", "phosphate_mean_7d", "ndvi_mean_14d", "turbidity_latest")) -> DataFrame:
    """Each transitional pond's earliest negative ('before') and earliest positive ('after') rows."""
    df = feature_table(spark, root)
    payload = F.struct("date", *features)
    # Earliest date first; on a date tie the larger chlorophyll (NULL last), then the larger score.
    order = F.struct(
        F.col("date"),
        F.col("chlorophyll_proxy_14d").isNull(),
        -F.col("chlorophyll_proxy_14d"),
        F.col("model_prob").isNull(),
        -F.col("model_prob"),
    )
    agg = df.groupBy("pond_id").agg(
        F.min_by(F.when(F.col(LABEL) == 0, payload), F.when(F.col(LABEL) == 0, order)).alias("b"),
        F.min_by(F.when(F.col(LABEL) == 1, payload), F.when(F.col(LABEL) == 1, order)).alias("a"),
    ).where(F.col("b").isNotNull() & F.col("a").isNotNull())
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f"b.{f}").alias("before_value"), F.col(f"a.{f}").alias("after_value"))
            for f in features
        ]
    )
    return agg.select("pond_id", F.col("b.date").alias("before_date"), F.col("a.date").alias("after_date"), F.explode(rows).alias("r")).select(
        "pond_id", "r.feature", "before_date", "after_date", "r.before_value", "r.after_value"
    )


def class_means(df: DataFrame, features=KEY_FEATURES) -> DataFrame:
    df = without_infinities(df)
    aggs = []
    for i, f in enumerate(features):
        aggs += [
            F.avg(F.when(F.col(LABEL) == 0, F.col(f))).alias(f"n{i}"),
            F.avg(F.when(F.col(LABEL) == 1, F.col(f))).alias(f"p{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(features):
        neg, pos = F.col(f"n{i}"), F.col(f"p{i}")
        pct = F.when(neg.isNull() | pos.isNull(), F.lit(None)).when(neg == 0, F.lit(0.0)).otherwise(F.lit(100.0) * (pos - neg) / neg)
        rows.append(F.struct(F.lit(f).alias("feature"), neg.alias("mean_negative"), pos.alias("mean_positive"), pct.cast("double").alias("pct_change")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def class_mean_comparison(spark: SparkSession, root: str) -> DataFrame:
    return class_means(feature_table(spark, root))


def crosstab(df: DataFrame, row: str = "eDNA_mcy_detected", label: str = LABEL) -> DataFrame:
    counts = df.groupBy(row, label).agg(F.count(F.lit(1)).alias("n"))
    per_label = Window.partitionBy(label)
    return counts.withColumn("pct_of_label", F.lit(100.0) * F.col("n") / F.sum("n").over(per_label))


def label_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return crosstab(feature_table(spark, root))


def equal_width_histogram(df: DataFrame, value: str, group: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins over each group's own range; every bin is listed.

    The maximum falls in the last bin; a constant group puts everything in bin 1.
    """
    vals = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(group, F.col(value).cast("double").alias("v"))
    ranges = vals.groupBy(group).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    )
    counted = vals.join(F.broadcast(ranges), group).groupBy(group, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(group, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return grid.join(counted, [group, "bin"], "left").select(
        group,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * w).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    return equal_width_histogram(feature_table(spark, root), "chlorophyll_proxy_14d", LABEL, bins)


def distinct_locations(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "pond_visits")
    return raw.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("pond_id").alias("n_ponds"))


def extent(obs: DataFrame) -> DataFrame:
    return obs.agg(
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.avg("lat").alias("centroid_lat"),
        F.avg("lon").alias("centroid_lon"),
        F.count_distinct("lat", "lon").alias("n_locations"),
        F.count_distinct("pond_id").alias("n_ponds"),
    ).select(
        "min_lat",
        "max_lat",
        "min_lon",
        "max_lon",
        (F.lit(KM_PER_DEGREE) * (F.col("max_lat") - F.col("min_lat"))).alias("lat_span_km"),
        (F.lit(KM_PER_DEGREE_LON) * (F.col("max_lon") - F.col("min_lon"))).alias("lon_span_km"),
        "centroid_lat",
        "centroid_lon",
        "n_locations",
        "n_ponds",
    )


def spatial_extent(spark: SparkSession, root: str) -> DataFrame:
    return extent(visits.panel(spark, root))


def pond_catalog(spark: SparkSession, root: str) -> DataFrame:
    obs = visits.panel(spark, root)
    first = obs.groupBy("pond_id").agg(F.min_by(F.struct("lat", "lon", "pond_area_m2"), F.col("date")).alias("f"))
    return first.select(
        "pond_id",
        F.concat(F.lit("Pond "), F.col("pond_id")).alias("name"),
        F.col("f.lat").alias("latitude"),
        F.col("f.lon").alias("longitude"),
        F.col("f.pond_area_m2").alias("area_m2"),
    )


def profile(df: DataFrame) -> DataFrame:
    latest_order = F.struct(
        F.col("date"),
        F.col("model_prob").isNotNull(),
        F.col("model_prob"),
        F.col("chlorophyll_proxy_14d").isNotNull(),
        F.col("chlorophyll_proxy_14d"),
    )
    latest = F.max_by(
        F.struct("lat", "lon", "pond_area_m2", "chlorophyll_proxy_14d", "phosphate_mean_7d", "ndvi_mean_14d", "turbidity_latest"), latest_order
    )
    agg = df.groupBy("pond_id").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg(LABEL).alias("detection_rate"),
        latest.alias("l"),
    )
    return agg.select("pond_id", "n_observations", "first_date", "last_date", "detection_rate", "l.*")


def pond_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile(feature_table(spark, root))


def history(df: DataFrame, pond_id: str) -> DataFrame:
    """One pond's rows numbered by date without sorting them in one task.

    Identical rows are counted once with their multiplicity; per-date totals
    (one row per date) give each date's offset; distinct rows are numbered
    within their date and copies expanded afterwards, so neither a hot date
    nor a mass of repeated rows is sorted in a single task.
    """
    cols = ["date", "chlorophyll_proxy_14d", "ndvi_mean_14d", "phosphate_mean_7d", "nitrate_mean_7d", LABEL]
    rows = df.where(F.col("pond_id") == F.lit(pond_id)).select(*cols)
    distinct = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_w"))
    per_date = distinct.groupBy("date").agg(F.sum("_w").alias("_n"))
    offsets = per_date.select("date", F.coalesce(F.sum("_n").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    within = Window.partitionBy("date").orderBy(*cols[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per date of one pond: a calendar-bounded table.
    started = distinct.join(F.broadcast(offsets), "date").withColumn("_start", F.col("_off") + F.sum("_w").over(within) - F.col("_w"))
    expanded = started.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_w"))).alias("_i"))
    return expanded.select((F.col("_start") + F.col("_i")).cast("int").alias("seq"), *cols)


def pond_history(spark: SparkSession, root: str, pond_id: str = "NP000000000") -> DataFrame:
    return history(feature_table(spark, root), pond_id)


# ------------------------------------------------------------------ pair distances


def _pond_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pond_sites").select("pond_id", "latitude", "longitude")


def pairwise_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean and minimum over all pond pairs (111 km per degree), without sampling."""
    pts = _pond_points(spark, root)
    n = pts.count()
    stats = pair_distance_stats(pts, "latitude", "longitude")
    return stats.select(
        F.lit(n).cast("long").alias("n_ponds"),
        F.lit(n * (n - 1) // 2).cast("long").alias("n_pairs"),
        (F.lit(KM_PER_DEGREE) * F.try_divide(F.col("sum_d"), F.col("n_pairs"))).alias("mean_distance_km"),
        (F.lit(KM_PER_DEGREE) * F.col("min_d")).alias("min_distance_km"),
    )


def approx_mean_distance(points: DataFrame, x: str, y: str, rel_error: float = 0.02, start_grid: int = 64) -> tuple[float | None, float]:
    """Mean pairwise distance estimated from grid-cell centroids, with a proven error bound.

    Every point is replaced by the centroid of its cell (weighted by the cell's
    count).  For a pair, the error is at most the two points' distances to
    their centroids, so the mean's error is at most twice the mean
    point-to-centroid distance, bounded by the root of the within-cell
    variance, which the cell moments give exactly.  The grid is refined until
    that bound is within ``rel_error`` of the estimate.  Work is quadratic in
    occupied cells, not in points.
    """
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    x0, x1, y0, y1, n = pts.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count(F.lit(1))).first()
    if n < 2:
        return None, 0.0
    # Seen from the corner, coordinates are small and their squares keep their digits.
    pts = pts.select((F.col("x") - x0).alias("x"), (F.col("y") - y0).alias("y"))
    grid = start_grid
    pairs = n * (n - 1) / 2.0
    while True:
        sx = max((x1 - x0) / grid, 1e-12)
        sy = max((y1 - y0) / grid, 1e-12)
        cells = pts.groupBy(F.floor(F.col("x") / sx).alias("cx"), F.floor(F.col("y") / sy).alias("cy")).agg(
            F.count(F.lit(1)).alias("w"),
            F.avg("x").alias("mx"),
            F.avg("y").alias("my"),
            F.sum(F.pow(F.col("x"), 2)).alias("sxx"),
            F.sum(F.pow(F.col("y"), 2)).alias("syy"),
            ((F.min("x") == F.max("x")) & (F.min("y") == F.max("y"))).alias("one_place"),
        )
        # A cell whose points share one place adds no error, whatever rounding leaves of its variance.
        within = F.when(F.col("one_place"), 0.0).otherwise(F.col("sxx") - F.col("w") * F.pow("mx", 2) + F.col("syy") - F.col("w") * F.pow("my", 2))
        spread = cells.agg(F.sum(within)).first()[0]
        bound = 2.0 * math.sqrt(max(spread or 0.0, 0.0) / n)
        stats = pair_distance_stats(cells, "mx", "my", weight="w").first()
        estimate = (stats["sum_d"] or 0.0) / pairs
        if estimate > 0 and bound <= rel_error * estimate or bound == 0.0:
            return estimate, bound
        grid *= 2


def approx_pairwise_distance(spark: SparkSession, root: str, rel_error: float = 0.02) -> DataFrame:
    """Mean pairwise pond distance estimated within ``rel_error``; counts and minimum exact."""
    pts = _pond_points(spark, root)
    n = pts.count()
    mean, _bound = approx_mean_distance(pts, "latitude", "longitude", rel_error)
    dmin = None
    if n >= 2:
        b = pts.agg(F.min("latitude"), F.max("latitude"), F.min("longitude"), F.max("longitude")).first()
        diag = math.hypot(b[1] - b[0], b[3] - b[2])
        dmin = closest_pair_distance(pts, "latitude", "longitude", max(diag / math.sqrt(n), 1e-9))
    row = (n, n * (n - 1) // 2, None if mean is None else KM_PER_DEGREE * mean, None if dmin is None else KM_PER_DEGREE * dmin)
    return spark.createDataFrame([row], "n_ponds long, n_pairs long, mean_distance_km double, min_distance_km double")


# ------------------------------------------------------------ reference SQL (DuckDB)


OBSERVATION_COUNTS_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL})
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS n_rows
FROM f GROUP BY 1, 2
"""

MONTHLY_DETECTION_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL})
SELECT CAST(month(date) AS INTEGER) AS month, count(*) AS n_rows, CAST(sum(toxin_detected) AS BIGINT) AS n_positive,
       sum(toxin_detected) / count(*) AS detection_rate,
       avg(chlorophyll_proxy_14d) AS mean_chlorophyll, avg(phosphate_mean_7d) AS mean_phosphate
FROM f GROUP BY 1
"""

POND_DETECTION_RATES_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL}),
first_row AS (
  SELECT pond_id, lat, lon, pond_area_m2 FROM (
    SELECT *, row_number() OVER (PARTITION BY pond_id ORDER BY date, lat, lon) AS rn FROM f) WHERE rn = 1),
counts AS (
  SELECT pond_id, CAST(sum(toxin_detected) AS BIGINT) AS n_positive, count(*) AS n_rows FROM f GROUP BY pond_id)
SELECT c.pond_id, r.lat, r.lon, r.pond_area_m2, c.n_positive, c.n_rows, c.n_positive / c.n_rows AS rate,
       CASE WHEN c.n_positive = 0 THEN 'never' WHEN c.n_positive / c.n_rows < 0.5 THEN 'low' ELSE 'high' END AS tier
FROM counts c JOIN first_row r USING (pond_id)
"""

DETECTION_TOTALS_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL})
SELECT count(DISTINCT pond_id) AS n_ponds, count(*) / count(DISTINCT pond_id) AS mean_rows_per_pond,
       count(DISTINCT CASE WHEN toxin_detected = 1 THEN pond_id END) AS n_ever_positive
FROM f
"""

TRANSITIONAL_PONDS_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL})
SELECT pond_id, count(*) AS n_rows, avg(toxin_detected) AS rate
FROM f GROUP BY pond_id
HAVING bool_or(toxin_detected = 0) AND bool_or(toxin_detected = 1)
"""

BEFORE_AFTER_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL}),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pond_id, toxin_detected
                                 ORDER BY date, chlorophyll_proxy_14d DESC NULLS LAST, model_prob DESC NULLS LAST) AS rn
    FROM f WHERE toxin_detected IN (0, 1)) WHERE rn = 1),
b AS (SELECT * FROM firsts WHERE toxin_detected = 0),
a AS (SELECT * FROM firsts WHERE toxin_detected = 1)
SELECT b.pond_id, x.feature, b.date AS before_date, a.date AS after_date, x.before_value, x.after_value
FROM b JOIN a USING (pond_id),
LATERAL (
  SELECT 'chlorophyll_proxy_14d' AS feature, b.chlorophyll_proxy_14d AS before_value, a.chlorophyll_proxy_14d AS after_value
  UNION ALL SELECT 'phosphate_mean_7d', b.phosphate_mean_7d, a.phosphate_mean_7d
  UNION ALL SELECT 'ndvi_mean_14d', b.ndvi_mean_14d, a.ndvi_mean_14d
  UNION ALL SELECT 'turbidity_latest', b.turbidity_latest, a.turbidity_latest) x
"""


def _class_mean_sql() -> str:
    parts = []
    for feat in KEY_FEATURES:
        parts.append(
            f"SELECT '{feat}' AS feature, avg(CASE WHEN toxin_detected = 0 THEN {feat} END) AS mean_negative, "
            f"avg(CASE WHEN toxin_detected = 1 THEN {feat} END) AS mean_positive FROM g"
        )
    return (
        f"WITH g AS ({FINITE_EXPORT_SQL}), m AS (" + " UNION ALL ".join(parts) + ") "
        "SELECT feature, mean_negative, mean_positive, CASE WHEN mean_negative IS NULL OR mean_positive IS NULL THEN NULL "
        "WHEN mean_negative = 0 THEN 0.0 ELSE 100.0 * (mean_positive - mean_negative) / mean_negative END AS pct_change FROM m"
    )


CLASS_MEAN_COMPARISON_SQL = _class_mean_sql()

LABEL_CROSSTAB_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL}),
c AS (SELECT eDNA_mcy_detected, toxin_detected, count(*) AS n FROM f GROUP BY 1, 2)
SELECT eDNA_mcy_detected, toxin_detected, n, 100.0 * n / sum(n) OVER (PARTITION BY toxin_detected) AS pct_of_label FROM c
"""

HISTOGRAM_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL}),
v AS (SELECT toxin_detected, chlorophyll_proxy_14d AS x FROM f WHERE chlorophyll_proxy_14d IS NOT NULL AND toxin_detected IS NOT NULL),
r AS (SELECT toxin_detected, min(x) AS lo, max(x) AS hi FROM v GROUP BY 1),
binned AS (
  SELECT v.toxin_detected,
         CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((v.x - r.lo) / ((r.hi - r.lo) / 10)) AS INTEGER) + 1, 10) END AS bin
  FROM v JOIN r USING (toxin_detected)),
grid AS (SELECT r.toxin_detected, r.lo, r.hi, CAST(b.range AS INTEGER) AS bin FROM r, range(1, 11) b)
SELECT g.toxin_detected, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 10) AS bin_lo, g.lo + g.bin * ((g.hi - g.lo) / 10) AS bin_hi,
       (SELECT count(*) FROM binned x WHERE x.toxin_detected = g.toxin_detected AND x.bin = g.bin) AS count
FROM grid g
"""

DISTINCT_LOCATIONS_SQL = """
SELECT lat, lon, count(*) AS n_rows, count(DISTINCT pond_id) AS n_ponds FROM pond_visits GROUP BY lat, lon
"""

SPATIAL_EXTENT_SQL = f"""
WITH p AS ({PANEL_SQL})
SELECT min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon,
       111.0 * (max(lat) - min(lat)) AS lat_span_km, 85.0 * (max(lon) - min(lon)) AS lon_span_km,
       avg(lat) AS centroid_lat, avg(lon) AS centroid_lon,
       (SELECT count(*) FROM (SELECT DISTINCT lat, lon FROM p)) AS n_locations, count(DISTINCT pond_id) AS n_ponds
FROM p
"""

POND_CATALOG_SQL = f"""
WITH p AS ({PANEL_SQL})
SELECT pond_id, 'Pond ' || pond_id AS name, lat AS latitude, lon AS longitude, pond_area_m2 AS area_m2 FROM (
  SELECT *, row_number() OVER (PARTITION BY pond_id ORDER BY date) AS rn FROM p) WHERE rn = 1
"""

POND_PROFILE_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL}),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pond_id
        ORDER BY date DESC, model_prob DESC NULLS LAST, chlorophyll_proxy_14d DESC NULLS LAST) AS rn FROM f) WHERE rn = 1),
agg AS (SELECT pond_id, count(*) AS n_observations, min(date) AS first_date, max(date) AS last_date,
               avg(toxin_detected) AS detection_rate FROM f GROUP BY pond_id)
SELECT a.pond_id, a.n_observations, a.first_date, a.last_date, a.detection_rate, l.lat, l.lon, l.pond_area_m2,
       l.chlorophyll_proxy_14d, l.phosphate_mean_7d, l.ndvi_mean_14d, l.turbidity_latest
FROM agg a JOIN latest l USING (pond_id)
"""

PAIRWISE_DISTANCE_STATS_SQL = """
WITH p AS (SELECT row_number() OVER () AS i, latitude, longitude FROM pond_sites),
n AS (SELECT count(*) AS n FROM p),
d AS (SELECT 111.0 * sqrt(pow(a.latitude - b.latitude, 2) + pow(a.longitude - b.longitude, 2)) AS km
      FROM p a JOIN p b ON a.i < b.i)
SELECT n.n AS n_ponds, CAST(n.n * (n.n - 1) / 2 AS BIGINT) AS n_pairs, avg(d.km) AS mean_distance_km, min(d.km) AS min_distance_km
FROM n LEFT JOIN d ON TRUE GROUP BY n.n
"""
