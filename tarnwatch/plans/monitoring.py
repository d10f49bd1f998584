"""What a monitoring programme asks of several years: is water getting worse, do blooms spread, how early were they foreseen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnwatch.functions.geo import KM_PER_DEGREE, degree_distance_km
from tarnwatch.functions.parsing import finite_or_null
from tarnwatch.plans.features import HIGH_CHLOROPHYLL_COUNT_SQL, high_chlorophyll_count
from tarnwatch.session import broadcast_if_small
from tarnwatch.sources import chemistry as chem
from tarnwatch.sources import visits
from tarnwatch.sources.catalog import read_table
from tarnwatch.sources.features import LABEL, SCORE, TYPED_EXPORT_SQL, feature_table

SERIES = ("station_id", "parameter_standardized", "unit")
# Laboratories write this where they have no value.
NO_VALUE = -999.0

DAYS = 30
NEAR_KM = 10
WARNING_SCORE = 0.5


# ------------------------------------------------------------------------ long-term trends


def comparable_results(clean: DataFrame) -> DataFrame:
    """Clean chemistry without placeholders, in one spelling of each unit and micrograms as milligrams."""
    unit = F.lower(F.trim("unit"))
    micro = unit == "ug/l"
    return clean.where(finite_or_null("value").isNotNull() & (F.col("value") != NO_VALUE)).select(
        "station_id",
        "parameter_standardized",
        F.when(micro, F.lit("mg/l")).otherwise(unit).alias("unit"),
        "date",
        F.when(micro, F.col("value") / 1000).otherwise(F.col("value")).alias("value"),
    )


def _middle(values: Column) -> Column:
    """The median of an array, NULL for an empty one."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return F.when(n > 0, (F.get(ordered, low) + F.get(ordered, high)) / 2)


def _total(numbers: Column) -> Column:
    """The sum of an array of whole numbers, 0 for an empty one."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def seasonal_trends(results: DataFrame) -> DataFrame:
    """Seasonal Kendall test and slope of each series' monthly medians.

    Only values of the same calendar month are compared, each with those of
    later years: ``s`` counts rises minus falls, ``z`` is its normal score with
    ties allowed for, and ``slope_per_year`` the median change per year.  A
    series has one value per month, so what is gathered for one row grows with
    the years on record, never with the number of measurements.
    """
    monthly = results.groupBy(*SERIES, F.month("date").alias("month"), F.year("date").alias("year")).agg(F.median("value").alias("value"))
    # Pairs are formed after the shuffle, since their number grows with the square of the years.
    gathered = monthly.groupBy(*SERIES).agg(F.collect_list(F.struct("month", "year", "value")).alias("months"))
    seasons = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda month: F.filter("months", lambda v: v["month"] == month))

    def changes(season: Column) -> Column:
        def since(first: Column) -> Column:
            later = F.filter(season, lambda v: v["year"] > first["year"])
            return F.transform(
                later,
                lambda v: F.struct(
                    F.signum(v["value"] - first["value"]).cast("long").alias("sign"),
                    ((v["value"] - first["value"]) / (v["year"] - first["year"])).alias("slope"),
                ),
            )

        return F.flatten(F.transform(season, since))

    def spread(season: Column) -> Column:
        def tied(value: Column) -> Column:
            equal = F.size(F.filter(season, lambda v: v["value"] == value["value"])).cast("long")
            return (equal - 1) * (2 * equal + 5)

        n = F.size(season).cast("long")
        return n * (n - 1) * (2 * n + 5) - _total(F.transform(season, tied))

    per_series = gathered.withColumn("seasons", seasons).select(
        *SERIES,
        F.size("months").cast("long").alias("n_months"),
        F.flatten(F.transform("seasons", changes)).alias("pairs"),
        (_total(F.transform("seasons", spread)) / 18).alias("variance"),
    )
    scored = per_series.withColumn("s", _total(F.col("pairs.sign")))
    return scored.select(
        *SERIES,
        "n_months",
        F.size("pairs").cast("long").alias("n_pairs"),
        "s",
        F.when(F.col("variance") > 0, (F.col("s") - F.signum("s")) / F.sqrt("variance")).alias("z"),
        _middle(F.col("pairs.slope")).alias("slope_per_year"),
    )


def water_quality_trends(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_trends(comparable_results(chem.chemistry(spark, root)))


# ------------------------------------------------------------------------------ early warning


def onset_warnings(features: DataFrame, days: int = DAYS, threshold: float = WARNING_SCORE) -> DataFrame:
    """Each new toxin finding, and the first score above ``threshold`` in the ``days`` before it.

    A finding is new if the pond had none in those days.  Rows are reduced to
    one per pond and day first, so repeats change nothing and a pond's window
    holds no more rows than the calendar has days.
    """
    daily = features.where(F.col("date").isNotNull()).groupBy("pond_id", "date").agg(
        F.max(SCORE).alias("score"), F.coalesce(F.max(F.col(LABEL) == 1), F.lit(False)).alias("toxic")
    )
    before = Window.partitionBy("pond_id").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    seen = daily.withColumns(
        {
            "earlier": F.count_if("toxic").over(before),
            "n_scored_days": F.count("score").over(before),
            "first_warning": F.min(F.when(F.col("score") > threshold, F.col("date"))).over(before),
        }
    )
    return seen.where("toxic AND earlier = 0").select(
        "pond_id",
        F.col("date").alias("onset_date"),
        "n_scored_days",
        F.col("first_warning").isNotNull().alias("warned"),
        "first_warning",
        F.datediff("date", "first_warning").alias("lead_days"),
    )


def warning_lead(spark: SparkSession, root: str) -> DataFrame:
    return onset_warnings(feature_table(spark, root))


# ------------------------------------------------------------------------------------- blooms


def blooms_by_year(readings: DataFrame, gap_days: int = DAYS) -> DataFrame:
    """Per pond and year: reading dates, high ones, and the blooms that began in it.

    A bloom is a run of successive reading dates that are all high, each at
    most ``gap_days`` after the one before; it counts wholly in the year of its
    first date.  ``readings`` has ``pond_id``, ``date``, ``chlorophyll_proxy_14d``
    and the ``threshold`` above which a reading is high.  They are reduced to
    one row per pond and date first, so a window holds no more rows than the
    calendar has days, and all steps after that share its partitioning.
    """
    value = "chlorophyll_proxy_14d"
    daily = readings.groupBy("pond_id", "date").agg(F.max(value).alias("peak"), F.coalesce(F.max(F.col(value) > F.col("threshold")), F.lit(False)).alias("high"))
    in_order = Window.partitionBy("pond_id").orderBy("date")
    goes_on = F.lag("high").over(in_order) & (F.datediff("date", F.lag("date").over(in_order)) <= gap_days)
    marked = daily.withColumn("begins", F.col("high") & ~F.coalesce(goes_on, F.lit(False)))
    numbered = marked.withColumn("bloom", F.count_if("begins").over(in_order))
    last = F.max(F.when(F.col("high"), F.col("date"))).over(Window.partitionBy("pond_id", "bloom"))
    lasted = F.when(F.col("begins"), F.datediff(last, "date") + 1).cast("long")
    return (
        numbered.withColumn("lasted", lasted)
        .groupBy("pond_id", F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_dates"),
            F.count_if("high").alias("n_high"),
            F.count_if("begins").alias("n_blooms"),
            F.min(F.when(F.col("begins"), F.col("date"))).alias("first_bloom"),
            F.coalesce(F.sum("lasted"), F.lit(0)).alias("bloom_days"),
            F.coalesce(F.max("lasted"), F.lit(0)).alias("longest_days"),
            F.max("peak").alias("peak_chlorophyll"),
        )
    )


def bloom_frequency(spark: SparkSession, root: str) -> DataFrame:
    return blooms_by_year(high_chlorophyll_count(spark, root))


# ------------------------------------------------------------------------------------- spread


def spread_by_distance(panel: DataFrame, ponds: DataFrame, days: int = DAYS, near_km: int = NEAR_KM) -> DataFrame:
    """How often a visit is toxic after a toxic or a clean one at another pond nearby, per whole kilometre.

    Visits meet on grid cells half as wide as the reach and on bands of
    ``days`` days: the later visit is copied to the cells around it and to its
    own and the previous band.  Pairs are counted where they arise and never
    written, and a crowded town is spread over its cells and bands.
    """
    cell = near_km / KM_PER_DEGREE / 2
    places = ponds.select("pond_id", "latitude", "longitude").dropna()
    known = (
        panel.where(F.col(LABEL).isNotNull())
        .select("pond_id", F.unix_date("date").alias("day"), (F.col(LABEL) == 1).alias("toxic"))
        .join(broadcast_if_small(places), "pond_id")
        .withColumns({"y": F.floor(F.col("latitude") / cell), "x": F.floor(F.col("longitude") / cell), "band": F.floor(F.col("day") / days)})
    )
    around = F.sequence(F.lit(-2), F.lit(2))
    later = known.select(*[F.col(c).alias(f"later_{c}") for c in ("pond_id", "day", "toxic", "latitude", "longitude")], "y", "x", "band")
    for column, steps in (("y", around), ("x", around), ("band", F.array(F.lit(-1), F.lit(0)))):
        later = later.withColumn("step", F.explode(steps)).withColumn(column, F.col(column) + F.col("step")).drop("step")
    km = F.floor(degree_distance_km("latitude", "longitude", "later_latitude", "later_longitude")).cast("int")
    pairs = (
        known.join(later, ["y", "x", "band"])
        .where((F.col("pond_id") != F.col("later_pond_id")) & (F.col("later_day") - F.col("day")).between(1, days))
        .withColumn("distance_km", km)
        .where(F.col("distance_km") < near_km)
    )
    counts = pairs.groupBy("distance_km").agg(
        F.count_if("toxic").alias("n_after_toxic"),
        F.count_if(F.col("toxic") & F.col("later_toxic")).alias("toxic_after_toxic"),
        F.count_if(~F.col("toxic")).alias("n_after_clean"),
        F.count_if(~F.col("toxic") & F.col("later_toxic")).alias("toxic_after_clean"),
    )
    every = panel.sparkSession.range(near_km).select(F.col("id").cast("int").alias("distance_km"))
    full = every.join(counts, "distance_km", "left").na.fill(0)

    def rate(kind: str) -> Column:
        return F.try_divide(F.col(f"toxic_after_{kind}").cast("double"), F.col(f"n_after_{kind}").cast("double")).alias(f"rate_after_{kind}")

    return full.select("*", rate("toxic"), rate("clean"))


def bloom_spread(spark: SparkSession, root: str) -> DataFrame:
    return spread_by_distance(visits.panel(spark, root), read_table(spark, root, "pond_sites"))


# ------------------------------------------------------------ reference SQL (DuckDB)

WATER_QUALITY_TRENDS_SQL = f"""
WITH c AS (SELECT station_id, parameter_standardized, lower(trim(unit)) AS u, date, value FROM ({chem.CLEAN_CHEMISTRY_SQL})
           WHERE isfinite(value) AND value <> -999),
r AS (SELECT station_id, parameter_standardized, CASE u WHEN 'ug/l' THEN 'mg/l' ELSE u END AS unit,
             year(date) AS y, month(date) AS m, CASE u WHEN 'ug/l' THEN value / 1000 ELSE value END AS value FROM c),
v AS (SELECT station_id, parameter_standardized, unit, y, m, median(value) AS v FROM r GROUP BY ALL),
p AS (SELECT a.station_id, a.parameter_standardized, a.unit, count(*) AS n_pairs, CAST(sum(sign(b.v - a.v)) AS BIGINT) AS s,
             median((b.v - a.v) / (b.y - a.y)) AS slope
      FROM v a JOIN v b ON a.station_id = b.station_id AND a.parameter_standardized = b.parameter_standardized
                       AND a.unit = b.unit AND a.m = b.m AND a.y < b.y GROUP BY ALL),
ties AS (SELECT station_id, parameter_standardized, unit, m, v, count(*) AS t FROM v GROUP BY ALL),
months AS (SELECT station_id, parameter_standardized, unit, m, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied FROM ties GROUP BY ALL),
w AS (SELECT station_id, parameter_standardized, unit, CAST(sum(n) AS BIGINT) AS n_months, sum(n * (n - 1) * (2 * n + 5) - tied) / 18 AS variance
      FROM months GROUP BY ALL)
SELECT station_id, parameter_standardized, unit, n_months, coalesce(n_pairs, 0) AS n_pairs, coalesce(s, 0) AS s,
       CASE WHEN variance > 0 THEN (coalesce(s, 0) - sign(coalesce(s, 0))) / sqrt(variance) END AS z, slope AS slope_per_year
FROM w LEFT JOIN p USING (station_id, parameter_standardized, unit)
"""

WARNING_LEAD_SQL = f"""
WITH d AS (SELECT pond_id, date, max(model_prob) AS score, coalesce(bool_or(toxin_detected = 1), false) AS toxic
           FROM ({TYPED_EXPORT_SQL}) WHERE date IS NOT NULL GROUP BY ALL),
o AS (SELECT pond_id, date FROM d WHERE toxic AND NOT EXISTS (
        SELECT 1 FROM d e WHERE e.pond_id = d.pond_id AND e.toxic AND e.date BETWEEN d.date - 30 AND d.date - 1)),
w AS (SELECT o.pond_id, o.date, count(d.score) AS n_scored_days, min(d.date) FILTER (WHERE d.score > 0.5) AS first_warning
      FROM o LEFT JOIN d ON d.pond_id = o.pond_id AND d.date BETWEEN o.date - 30 AND o.date - 1 GROUP BY ALL)
SELECT pond_id, date AS onset_date, n_scored_days, first_warning IS NOT NULL AS warned, first_warning, CAST(date - first_warning AS INTEGER) AS lead_days
FROM w
"""

BLOOM_SPREAD_SQL = f"""
WITH v AS (SELECT p.pond_id, p.date, p.toxin_detected = 1 AS toxic, s.latitude AS y, s.longitude AS x
           FROM ({visits.PANEL_SQL}) p JOIN pond_sites s ON s.pond_id = p.pond_id WHERE p.toxin_detected IS NOT NULL),
q AS (SELECT CAST(floor(111.0 * sqrt(pow(a.y - b.y, 2) + pow(a.x - b.x, 2))) AS INTEGER) AS km, a.toxic AS t, b.toxic AS l
      FROM v a JOIN v b ON a.pond_id <> b.pond_id AND b.date - a.date BETWEEN 1 AND 30),
n AS (SELECT k AS distance_km, count(*) FILTER (WHERE t) AS n_after_toxic, count(*) FILTER (WHERE t AND l) AS toxic_after_toxic,
             count(*) FILTER (WHERE NOT t) AS n_after_clean, count(*) FILTER (WHERE NOT t AND l) AS toxic_after_clean
      FROM (SELECT CAST(range AS INTEGER) AS k FROM range(10)) LEFT JOIN q ON q.km = k GROUP BY k)
SELECT *, toxic_after_toxic / nullif(n_after_toxic, 0) AS rate_after_toxic, toxic_after_clean / nullif(n_after_clean, 0) AS rate_after_clean
FROM n
"""

# Runs are found by comparing each high date with all others of its pond, not by their order.
BLOOM_FREQUENCY_SQL = f"""
WITH d AS (SELECT pond_id, date, max(chlorophyll_proxy_14d) AS peak,
                  coalesce(bool_or(chlorophyll_proxy_14d > threshold), false) AS high
           FROM ({HIGH_CHLOROPHYLL_COUNT_SQL}) GROUP BY pond_id, date),
linked AS (SELECT a.pond_id, a.date, (SELECT max(b.date) FROM d b WHERE b.pond_id = a.pond_id AND b.date < a.date) AS previous FROM d a WHERE a.high),
firsts AS (SELECT l.pond_id, l.date FROM linked l LEFT JOIN d p ON p.pond_id = l.pond_id AND p.date = l.previous
           WHERE p.date IS NULL OR NOT p.high OR l.date - l.previous > {DAYS}),
ends AS (SELECT f.pond_id, f.date, least(
             coalesce((SELECT min(n.date) FROM firsts n WHERE n.pond_id = f.pond_id AND n.date > f.date), DATE '9999-12-31'),
             coalesce((SELECT min(n.date) FROM d n WHERE n.pond_id = f.pond_id AND n.date > f.date AND NOT n.high), DATE '9999-12-31')) AS stop FROM firsts f),
blooms AS (SELECT e.pond_id, e.date, (SELECT max(h.date) FROM d h WHERE h.pond_id = e.pond_id AND h.high AND h.date >= e.date AND h.date < e.stop)
                  - e.date + 1 AS lasted FROM ends e),
per_year AS (SELECT pond_id, year(date) AS year, count(*) AS n, min(date) AS first_bloom, sum(lasted) AS total, max(lasted) AS longest
             FROM blooms GROUP BY ALL)
SELECT y.pond_id, CAST(y.year AS INTEGER) AS year, y.n_dates, y.n_high, coalesce(b.n, 0) AS n_blooms, b.first_bloom,
       CAST(coalesce(b.total, 0) AS BIGINT) AS bloom_days, CAST(coalesce(b.longest, 0) AS BIGINT) AS longest_days, y.peak_chlorophyll
FROM (SELECT pond_id, year(date) AS year, count(*) AS n_dates, count(*) FILTER (WHERE high) AS n_high, max(peak) AS peak_chlorophyll FROM d GROUP BY ALL) y
LEFT JOIN per_year b ON b.pond_id = y.pond_id AND b.year = y.year
"""
