"""Field visits with lab toxin results: raw rows to the observation panel."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwatch.functions.parsing import parse_visit_date
from tarnwatch.session import join_path, scratch_path
from tarnwatch.sources.catalog import read_table

PANEL_KEY = ("pond_id", "date")
PANEL_COLUMNS = ("pond_id", "date", "lat", "lon", "pond_area_m2", "toxin_detected", "received_at")


def with_parsed_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("date", parse_visit_date("sample_date"))


def visit_preference():
    """Ordering that picks one visit per (pond, date).

    Latest ``received_at`` first, then the larger label (NULL lowest), then the
    smaller latitude and longitude, then the larger area (NULL lowest), so a
    recorded area wins over a missing one when everything else ties.
    """
    return F.struct(
        F.col("received_at").alias("r"),
        F.col("toxin_detected").alias("y"),
        (-F.col("lat")).alias("nlat"),
        (-F.col("lon")).alias("nlon"),
        F.col("pond_area_m2").alias("a"),
    )


def merge_visits(parsed: DataFrame) -> DataFrame:
    """Reduce parsed visits to one row per (pond_id, date).

    A grouped ``max`` over a struct is a partial aggregation: repeats collapse
    before the shuffle, and the hot pond's rows spread over its dates.
    """
    best = parsed.groupBy(*PANEL_KEY).agg(
        F.max(F.struct(visit_preference().alias("o"), F.struct("lat", "lon", "pond_area_m2", "toxin_detected", "received_at").alias("v"))).alias("m")
    )
    return best.select(*PANEL_KEY, "m.v.*").select(*PANEL_COLUMNS)


def visits_panel(raw: DataFrame) -> DataFrame:
    """The observation panel: parseable dates only, one row per (pond, date)."""
    parsed = with_parsed_date(raw).where(F.col("date").isNotNull())
    return merge_visits(parsed)


def rejected_visits(raw: DataFrame) -> DataFrame:
    """Raw visits whose sample date cannot be parsed, with a reason."""
    return (
        with_parsed_date(raw)
        .where(F.col("date").isNull())
        .drop("date")
        .withColumn(
            "reason",
            F.when(F.col("sample_date").isNull() | (F.trim("sample_date") == ""), F.lit("empty_date")).otherwise(
                F.lit("unparseable_date")
            ),
        )
    )


def panel(spark: SparkSession, root: str) -> DataFrame:
    return visits_panel(read_table(spark, root, "pond_visits"))


def ingest_visits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Job: write the observation panel, the quarantined rows and a small report.

    The report counts surplus rows, i.e. parsed rows beyond the first for each
    (pond, date).  Returns the panel as written.
    """
    out_dir = out_dir or scratch_path(spark, "visits")
    raw = read_table(spark, root, "pond_visits")
    parsed = with_parsed_date(raw)
    counts = parsed.agg(
        F.count_if(F.col("date").isNotNull()).alias("parsed_rows"),
        F.count_if(F.col("date").isNull()).alias("rejected_rows"),
    ).first()
    panel_path = join_path(out_dir, "panel")
    visits_panel(raw).write.mode("errorifexists").parquet(panel_path)
    rejected_visits(raw).write.mode("errorifexists").parquet(join_path(out_dir, "quarantine"))
    written = spark.read.parquet(panel_path)
    n_keys = written.count()
    report = {
        "parsed_rows": int(counts["parsed_rows"]),
        "rejected_rows": int(counts["rejected_rows"]),
        "panel_rows": int(n_keys),
        "surplus_rows": int(counts["parsed_rows"]) - int(n_keys),
    }
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.text(join_path(out_dir, "report"))
    return written


# Reference SQL (DuckDB): the observation panel, one row per pond and parsed date.
PANEL_SQL = """
SELECT pond_id, date, lat, lon, pond_area_m2, toxin_detected, received_at FROM (
  SELECT *, row_number() OVER (
      PARTITION BY pond_id, date
      ORDER BY received_at DESC, toxin_detected DESC NULLS LAST, lat ASC, lon ASC, pond_area_m2 DESC NULLS LAST) AS rn
  FROM (
    SELECT *, CAST(CASE
        WHEN regexp_full_match(trim(sample_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          THEN try_strptime(trim(sample_date), '%Y-%m-%d')
        WHEN regexp_full_match(trim(sample_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
          THEN try_strptime(trim(sample_date), '%m/%d/%Y')
      END AS DATE) AS date
    FROM pond_visits) parsed
  WHERE date IS NOT NULL) ranked
WHERE rn = 1
"""
INGEST_VISITS_SQL = PANEL_SQL
