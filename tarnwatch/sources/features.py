"""The landed merged feature export (one row per pond and date, pairs may repeat)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarnwatch.functions.parsing import nan_to_null, parse_iso_date
from tarnwatch.sources.catalog import read_table

FEATURE_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("pond_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("pond_area_m2", T.DoubleType()),
        T.StructField("ndvi_mean_14d", T.DoubleType()),
        T.StructField("ndvi_anom_14d", T.DoubleType()),
        T.StructField("chlorophyll_proxy_14d", T.DoubleType()),
        T.StructField("phosphate_mean_7d", T.DoubleType()),
        T.StructField("nitrate_mean_7d", T.DoubleType()),
        T.StructField("turbidity_latest", T.DoubleType()),
        T.StructField("flow_nearest_station_mean_7d", T.DoubleType()),
        T.StructField("precip_anom_14d", T.DoubleType()),
        T.StructField("impervious_pct", T.DoubleType()),
        T.StructField("agri_pct", T.DoubleType()),
        T.StructField("eDNA_mcy_detected", T.IntegerType()),
        T.StructField("eDNA_mcy_rel_abund", T.DoubleType()),
        T.StructField("toxin_detected", T.IntegerType()),
        T.StructField("model_prob", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
    ]
)

LABEL = "toxin_detected"
SCORE = "model_prob"
# Features the exploratory summaries report on.
KEY_FEATURES = (
    "chlorophyll_proxy_14d",
    "phosphate_mean_7d",
    "nitrate_mean_7d",
    "ndvi_mean_14d",
    "turbidity_latest",
)


def numeric_columns(df: DataFrame) -> list[str]:
    """DOUBLE, FLOAT, INT and LONG columns in schema order."""
    numeric = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric)]


def clean_feature_export(raw: DataFrame) -> DataFrame:
    """Type a raw export: ISO ``date`` to DATE, NaN to NULL in DOUBLE columns.

    Infinities are kept; validation decides what to do with them.  Rows are
    neither dropped nor de-duplicated.
    """
    out = []
    for f in raw.schema.fields:
        if f.name == "date":
            out.append(parse_iso_date(F.col("date").cast("string")).alias("date"))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(F.col(f.name).cast("double")).alias(f.name))
        else:
            out.append(F.col(f.name))
    return raw.select(*out)


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered feature CSV with the export schema (no type inference)."""
    raw = spark.read.csv(path, header=True, schema=FEATURE_EXPORT_SCHEMA, mode="PERMISSIVE")
    return clean_feature_export(raw)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The typed feature export read from the ``feature_rows`` table."""
    return clean_feature_export(read_table(spark, root, "feature_rows"))


def scan_feature_csv(spark: SparkSession, root: str) -> DataFrame:
    """Job: load the landed merged feature export as a typed table."""
    return feature_table(spark, root)


def _typed_export_sql() -> str:
    cols = []
    for f in FEATURE_EXPORT_SCHEMA.fields:
        if f.name == "date":
            cols.append("TRY_CAST(date AS DATE) AS date")
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            cols.append(f.name)
    return "SELECT " + ", ".join(cols) + " FROM feature_rows"


# Reference SQL (DuckDB, tables as views by name): the typed export, NaN as NULL.
TYPED_EXPORT_SQL = _typed_export_sql()
# The typed export with infinities also NULL.
FINITE_EXPORT_SQL = "SELECT " + ", ".join(
    f"CASE WHEN isinf({f.name}) THEN NULL ELSE {f.name} END AS {f.name}" if isinstance(f.dataType, T.DoubleType) else f.name
    for f in FEATURE_EXPORT_SCHEMA.fields
) + f" FROM ({TYPED_EXPORT_SQL})"
SCAN_FEATURE_CSV_SQL = TYPED_EXPORT_SQL
