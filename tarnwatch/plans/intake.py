"""Health of the landed inputs: what cleaning rejected, which units arrive, how
many satellite scenes are usable, and what each gauge file held.

These reports run over the whole landed tables with grouped aggregations, so
they cost one scan each and tell the team where a feed needs attention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwatch.sources import chemistry as chem
from tarnwatch.sources.catalog import read_table
from tarnwatch.sources.gauge import HEADER_SPLIT, raw_daily_values


def chemistry_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file and reason: results (latest landing each) that cleaning set aside."""
    rejected = chem.rejected_chemistry(read_table(spark, root, "wq_results"))
    return rejected.groupBy("source_file", "reject_reason").agg(F.count(F.lit(1)).alias("n_rows"))


def chemistry_units(spark: SparkSession, root: str) -> DataFrame:
    """Per standard parameter and unit (trimmed, lower-cased): clean results and their share.

    Units are kept as recorded by ingestion, so a parameter arriving in two
    units (phosphorus in mg/L and ug/L) shows here before it skews a mean.
    """
    clean = chem.chemistry(spark, root)
    counts = clean.groupBy("parameter_standardized", F.lower(F.trim("unit")).alias("unit")).agg(F.count(F.lit(1)).alias("n_results"))
    totals = counts.groupBy("parameter_standardized").agg(F.sum("n_results").alias("_total"))
    # At most one row per standard parameter.
    return counts.join(F.broadcast(totals), "parameter_standardized").select(
        "parameter_standardized", "unit", "n_results", (F.col("n_results") / F.col("_total")).alias("share_of_parameter")
    )


def _scenes(pixels: DataFrame, sensor: str) -> DataFrame:
    return pixels.groupBy("scene_id").agg(F.min("date").alias("date"), F.max("cloud_pct").alias("cloud_pct")).select(
        F.lit(sensor).alias("sensor"), "scene_id", "date", "cloud_pct"
    )


def scene_usability(spark: SparkSession, root: str, max_cloud: float = 20.0) -> DataFrame:
    """Per sensor, year and month: scenes seen, scenes usable (cloud strictly below ``max_cloud``) and the share."""
    scenes = _scenes(read_table(spark, root, "s2_pixels"), "Sentinel-2").unionByName(
        _scenes(read_table(spark, root, "landsat_pixels"), "Landsat")
    )
    agg = scenes.groupBy("sensor", F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_scenes"), F.count_if(F.col("cloud_pct") < F.lit(max_cloud)).alias("n_usable")
    )
    return agg.withColumn("usable_share", F.col("n_usable") / F.col("n_scenes"))


def gauge_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed gauge file: header blocks, sites and parseable daily means it held."""
    files = read_table(spark, root, "gauge_rdb")
    blocks = files.select(
        "file_name",
        F.size(F.filter(F.split(F.regexp_replace("content", "\r", ""), HEADER_SPLIT), lambda b: b.rlike(r"^agency_cd[^\n]*site_no"))).alias(
            "n_blocks"
        ),
    )
    values = raw_daily_values(files).where(F.col("value_text").isNotNull())
    numeric = values.where(F.trim("value_text").rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"))
    per_file = numeric.groupBy("file_name").agg(
        F.count_distinct("site_no").alias("n_sites"), F.count(F.lit(1)).alias("n_daily_means")
    )
    return blocks.join(per_file, "file_name", "left").select(
        "file_name",
        F.col("n_blocks").cast("int").alias("n_blocks"),
        F.coalesce("n_sites", F.lit(0)).cast("long").alias("n_sites"),
        F.coalesce("n_daily_means", F.lit(0)).cast("long").alias("n_daily_means"),
    )


# ------------------------------------------------------------ reference SQL (DuckDB)

CHEMISTRY_UNITS_SQL = f"""
WITH c AS ({chem.CLEAN_CHEMISTRY_SQL}),
n AS (SELECT parameter_standardized, lower(trim(unit)) AS unit, count(*) AS n_results FROM c GROUP BY 1, 2)
SELECT parameter_standardized, unit, n_results, n_results / sum(n_results) OVER (PARTITION BY parameter_standardized) AS share_of_parameter
FROM n
"""

SCENE_USABILITY_SQL = """
WITH s AS (
  SELECT 'Sentinel-2' AS sensor, scene_id, min(date) AS date, max(cloud_pct) AS cloud_pct FROM s2_pixels GROUP BY scene_id
  UNION ALL
  SELECT 'Landsat', scene_id, min(date), max(cloud_pct) FROM landsat_pixels GROUP BY scene_id)
SELECT sensor, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS n_scenes,
       count(*) FILTER (WHERE cloud_pct < 20) AS n_usable, count(*) FILTER (WHERE cloud_pct < 20) / count(*) AS usable_share
FROM s GROUP BY 1, 2, 3
"""
