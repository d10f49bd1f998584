"""Landed water-chemistry result files: raw text rows to a clean long table."""

from __future__ import annotations

import csv
import datetime as dt
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnwatch.functions.calendar import warn_if_future
from tarnwatch.functions.chemistry import standardize_parameter
from tarnwatch.functions.geo import validate_bbox
from tarnwatch.functions.parsing import parse_iso_date, parse_number
from tarnwatch.session import join_path, scratch_path
from tarnwatch.sources.catalog import read_table
from tarnwatch.sources.sinks import write_table

# The eight raw columns a result file must carry, with the clean names they
# take.  Files exported with '/' in the names are accepted as well.
REQUIRED_RAW = {
    "MonitoringLocationIdentifier": "station_id",
    "ActivityStartDate": "date",
    "ActivityStartTime_Time": "time",
    "CharacteristicName": "parameter",
    "ResultMeasureValue": "value",
    "ResultMeasure_MeasureUnitCode": "unit",
    "LatitudeMeasure": "latitude",
    "LongitudeMeasure": "longitude",
}
RESULT_ID = "ResultIdentifier"
LANDED_AT = "fetched_at"
CLEAN_COLUMNS = (
    "result_id",
    "station_id",
    "date",
    "time",
    "parameter",
    "value",
    "unit",
    "latitude",
    "longitude",
    "parameter_standardized",
    "source",
    "ingested_at",
)
SOURCE_NAME = "WQP"


def read_result_files(spark: SparkSession, paths) -> DataFrame:
    """Landed result CSV files as the raw all-text table, whatever their columns and order.

    The files' header lines are looked up first; then all files with the same
    header are read together by it, so columns line up however many there are.
    A header cell may be empty.  Files without a usable header (empty, or
    missing a required column) contribute no rows.  ``source_file`` is the file
    name and ``fetched_at`` its modification time.
    """
    wanted = [RESULT_ID, *REQUIRED_RAW]
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("path"))
    is_header = F.col("value").contains("CharacteristicName") & F.col("value").contains(RESULT_ID)
    # One row per distinct header, with the files that have it: a list the driver needs to read them anyway.
    headers = (
        lines.where(is_header).groupBy("path").agg(F.first("value").alias("header"))
        .groupBy("header").agg(F.collect_list("path").alias("files")).collect()
    )
    parts = []
    for header in headers:
        names = [n.strip().lstrip("\ufeff").replace("/", "_") for n in next(csv.reader([header["header"]]))]
        if not all(c in names for c in wanted):
            continue
        schema = ", ".join(f"_c{i} string" for i in range(len(names)))
        reader = spark.read.schema(schema).option("header", True).option("enforceSchema", True)
        parts.append(
            reader.csv([unquote(f) for f in header["files"]]).select(
                *[F.col(f"_c{names.index(c)}").alias(c) for c in wanted],
                F.col("_metadata.file_name").alias("source_file"),
                F.col("_metadata.file_modification_time").alias("fetched_at"),
            )
        )
    if not parts:
        columns = ", ".join(f"{c} string" for c in [*wanted, "source_file"])
        return spark.createDataFrame([], f"{columns}, fetched_at timestamp")
    return reduce(DataFrame.unionByName, parts)


def normalize_raw_columns(raw: DataFrame) -> DataFrame:
    """Spell column names with '_' where an export used '/'."""
    renamed = {c: c.replace("/", "_") for c in raw.columns if "/" in c}
    return raw.withColumnsRenamed(renamed) if renamed else raw


def require_raw_columns(raw: DataFrame) -> None:
    missing = [c for c in REQUIRED_RAW if c not in raw.columns]
    if missing:
        raise ValueError(f"chemistry results lack required columns: {missing}")


def latest_landing(landings: DataFrame, result_id: str = RESULT_ID) -> DataFrame:
    """One row per result id: the landing with the latest ``fetched_at``.

    Landings tied on ``fetched_at`` are copies, so any of them may win.  Each
    task drops older landings before the shuffle, and columns that are not
    read later do not take part in it.
    """
    newest_first = Window.partitionBy(result_id).orderBy(F.col(LANDED_AT).desc())
    return landings.withColumn("_place", F.row_number().over(newest_first)).where(F.col("_place") == 1).drop("_place")


def parsed_columns(raw: DataFrame) -> DataFrame:
    """Typed result columns plus ``reject_reason`` (NULL for a clean row)."""
    date = parse_iso_date("ActivityStartDate")
    value = parse_number("ResultMeasureValue")
    lat = parse_number("LatitudeMeasure")
    lon = parse_number("LongitudeMeasure")
    std = standardize_parameter("CharacteristicName")
    typed = raw.select(
        F.col(RESULT_ID).alias("result_id"),
        F.col("MonitoringLocationIdentifier").alias("station_id"),
        date.alias("date"),
        F.col("ActivityStartTime_Time").alias("time"),
        F.col("CharacteristicName").alias("parameter"),
        value.alias("value"),
        F.col("ResultMeasure_MeasureUnitCode").alias("unit"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        std.alias("parameter_standardized"),
        *[F.col(c) for c in (LANDED_AT, "source_file") if c in raw.columns],
    )
    reason = (
        F.when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("value").isNull(), F.lit("bad_value"))
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("bad_coordinates"))
        .when(F.col("parameter_standardized").isNull(), F.lit("unrecognised_parameter"))
    )
    return typed.withColumn("reject_reason", reason)


def latest_results(raw: DataFrame) -> DataFrame:
    """One parsed row per result id, from its latest landing, with its ``reject_reason``.

    Rows are parsed before landings are compared, since typed columns are
    smaller to shuffle than text.  A landing without ``fetched_at`` gives way
    to any other; where a result has no other, its values count as missing.
    """
    landed = F.col(LANDED_AT).isNotNull()
    dated = raw.withColumns({c: F.when(landed, F.col(c)) for c in raw.columns if c not in (RESULT_ID, LANDED_AT)})
    return latest_landing(parsed_columns(dated), "result_id")


def _run_time(ingested_at: dt.datetime | None) -> Column:
    return F.lit(ingested_at).cast("timestamp") if ingested_at is not None else F.current_timestamp()


def clean_rows(parsed: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    return (
        parsed.where(F.col("reject_reason").isNull())
        .withColumn("source", F.lit(SOURCE_NAME))
        .withColumn("ingested_at", _run_time(ingested_at))
        .select(*CLEAN_COLUMNS)
    )


def clean_chemistry(raw: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Latest landing per result, parsed, with unrecognised or incomplete rows dropped.

    Units are kept as recorded; no conversion is attempted.
    """
    raw = normalize_raw_columns(raw)
    require_raw_columns(raw)
    return clean_rows(latest_results(raw), ingested_at)


def rejected_chemistry(raw: DataFrame) -> DataFrame:
    raw = normalize_raw_columns(raw)
    require_raw_columns(raw)
    return latest_results(raw).where(F.col("reject_reason").isNotNull())


def chemistry(spark: SparkSession, root: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    return clean_chemistry(read_table(spark, root, "wq_results"), ingested_at)


def write_chemistry(clean: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the clean table partitioned by year of the result date."""
    write_table(clean.withColumn("year", F.year("date")), path, fmt, ["year"])


def read_written_chemistry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def ingest_chemistry(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Job: clean the landed results, quarantine rejects and write both.

    The clean table is partitioned by year; rejects carry their reason.
    Returns the clean table as written.
    """
    out_dir = out_dir or scratch_path(spark, "chemistry")
    raw = normalize_raw_columns(read_table(spark, root, "wq_results"))
    require_raw_columns(raw)
    parsed = latest_results(raw).persist()
    clean_path = join_path(out_dir, "clean")
    write_chemistry(clean_rows(parsed), clean_path)
    parsed.where(F.col("reject_reason").isNotNull()).write.mode("errorifexists").parquet(join_path(out_dir, "quarantine"))
    parsed.unpersist()
    return read_written_chemistry(spark, clean_path)


MANIFEST_SCHEMA = "n_records long, columns array<string>, ingestion_source string, format string, created_at timestamp"


def write_with_manifest(clean: DataFrame, path: str, fmt: str = "parquet", source: str = SOURCE_NAME) -> DataFrame:
    """Write ``clean`` and a one-row JSON manifest beside it (``<path>_manifest``).

    The row count is read back from the written files (for Parquet a count
    needs only the file footers), so it describes exactly what was written.
    An unknown format is rejected before anything is written.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")
    spark = clean.sparkSession
    created = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    write_chemistry(clean, path, fmt)
    written = spark.read.parquet(path) if fmt == "parquet" else spark.read.option("header", True).csv(path)
    n = int(written.count())
    manifest = spark.createDataFrame([(n, list(clean.columns), source, fmt, created)], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(path + "_manifest")
    return spark.read.schema(MANIFEST_SCHEMA).json(path + "_manifest")


def write_manifest(spark: SparkSession, root: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Job: write the clean chemistry table and return its sidecar manifest."""
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")
    out_dir = out_dir or scratch_path(spark, "chemistry-manifest")
    return write_with_manifest(chemistry(spark, root), join_path(out_dir, "clean"), fmt)


# Landed file names carry the span they cover: wqp_<start>_<end>.csv.
LANDED_FILE_PATTERN = r"^wqp_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def chunk_spans(files: DataFrame, name: str = "source_file", chunk_days: int = 30) -> DataFrame:
    """Cut each file's [start, end] span into inclusive chunks of ``chunk_days + 1`` days.

    The last chunk always reaches the end date; a reversed span gives no rows.
    """
    step = chunk_days + 1
    spans = files.select(
        F.col(name).alias("source_file"),
        F.try_to_date(F.regexp_extract(F.col(name), LANDED_FILE_PATTERN, 1), "yyyy-MM-dd").alias("_s"),
        F.try_to_date(F.regexp_extract(F.col(name), LANDED_FILE_PATTERN, 2), "yyyy-MM-dd").alias("_e"),
    ).where(F.col("_s").isNotNull() & F.col("_e").isNotNull() & (F.col("_s") <= F.col("_e")))
    n_chunks = F.floor(F.datediff("_e", "_s") / F.lit(step)).cast("int")
    chunks = spans.select("source_file", "_s", "_e", F.explode(F.sequence(F.lit(0), n_chunks)).alias("chunk_no"))
    start = F.date_add("_s", F.col("chunk_no") * F.lit(step))
    return chunks.select(
        "source_file",
        F.col("chunk_no").cast("int").alias("chunk_no"),
        start.alias("chunk_start"),
        F.least(F.date_add(start, F.lit(chunk_days)), F.col("_e")).alias("chunk_end"),
    )


def date_chunks(spark: SparkSession, root: str, chunk_days: int = 30) -> DataFrame:
    """Job: request chunks for re-fetching every landed chemistry file's span."""
    files = read_table(spark, root, "wq_results").select("source_file").distinct()
    return chunk_spans(files, "source_file", chunk_days)


def validate_date_range(start: str, end: str) -> tuple[dt.date, dt.date]:
    """Parse ISO dates; a malformed date or start after end is an error, an end in the future a warning."""
    try:
        if not all(re.fullmatch(r"\d{4}-\d{2}-\d{2}", d, re.ASCII) for d in (start, end)):
            raise ValueError("other forms of ISO dates are not taken")
        s = dt.date.fromisoformat(start)
        e = dt.date.fromisoformat(end)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"dates must be YYYY-MM-DD: {start!r}, {end!r}") from exc
    if s > e:
        raise ValueError(f"start {start} is after end {end}")
    warn_if_future(e)
    return s, e


def filter_chemistry(
    clean: DataFrame,
    start: str,
    end: str,
    bbox=(-75.56, 38.93, -73.89, 41.36),
    parameters=("phosphate", "nitrate"),
    stations=None,
) -> DataFrame:
    """Rows of a clean table inside a date range, a box and a parameter list.

    Arguments are validated before any data is touched.  ``stations`` may be a
    list of ids or a one-column DataFrame (applied as a semi join).
    """
    s, e = validate_date_range(start, end)
    min_lon, min_lat, max_lon, max_lat = validate_bbox(bbox)
    out = clean.where(
        F.col("date").between(F.lit(s), F.lit(e))
        & F.col("longitude").between(min_lon, max_lon)
        & F.col("latitude").between(min_lat, max_lat)
        & F.col("parameter_standardized").isin(list(parameters))
    )
    if stations is not None:
        if isinstance(stations, DataFrame):
            out = out.join(stations.select(F.col(stations.columns[0]).alias("station_id")).distinct(), "station_id", "left_semi")
        else:
            out = out.where(F.col("station_id").isin(list(stations)))
    return out


def filter_chemistry_request(
    spark: SparkSession,
    root: str,
    start: str = "2022-04-01",
    end: str = "2022-09-30",
    bbox=(-75.56, 38.93, -73.89, 41.36),
    parameters=("phosphate", "nitrate"),
) -> DataFrame:
    """Job: the study-request selection of clean chemistry (without ``ingested_at``)."""
    validate_date_range(start, end)
    validate_bbox(bbox)
    selected = filter_chemistry(chemistry(spark, root), start, end, bbox, parameters)
    return selected.drop("ingested_at")


# ------------------------------------------------------------ reference SQL (DuckDB)

_NUMBER_SQL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '{_NUMBER_SQL}') THEN CAST(trim({col}) AS DOUBLE) END"


# The clean long table without the run time: latest landing per result, parsed, recognised rows only.
CLEAN_CHEMISTRY_SQL = f"""
SELECT * FROM (
  SELECT ResultIdentifier AS result_id, MonitoringLocationIdentifier AS station_id,
         CASE WHEN regexp_full_match(ActivityStartDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(ActivityStartDate, '%Y-%m-%d') AS DATE) END AS date,
         ActivityStartTime_Time AS time, CharacteristicName AS parameter,
         {_num_sql("ResultMeasureValue")} AS value, ResultMeasure_MeasureUnitCode AS unit,
         {_num_sql("LatitudeMeasure")} AS latitude, {_num_sql("LongitudeMeasure")} AS longitude,
         CASE WHEN contains(lower(CharacteristicName), 'chlorophyll') AND contains(lower(CharacteristicName), 'a') THEN 'chlorophyll_a'
              WHEN contains(lower(CharacteristicName), 'phosphate') OR contains(lower(CharacteristicName), 'phosphorus') THEN 'phosphate'
              WHEN contains(lower(CharacteristicName), 'nitrate') THEN 'nitrate'
              WHEN contains(lower(CharacteristicName), 'turbidity') THEN 'turbidity'
              WHEN contains(lower(CharacteristicName), 'temperature') THEN 'temperature'
              WHEN contains(lower(CharacteristicName), 'ph') THEN 'ph'
              WHEN contains(lower(CharacteristicName), 'oxygen') THEN 'dissolved_oxygen' END AS parameter_standardized,
         'WQP' AS source
  FROM (SELECT *, row_number() OVER (PARTITION BY ResultIdentifier ORDER BY fetched_at DESC) AS rn FROM wq_results) WHERE rn = 1)
WHERE date IS NOT NULL AND value IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND parameter_standardized IS NOT NULL
"""

FILTER_CHEMISTRY_SQL = f"""
SELECT * FROM ({CLEAN_CHEMISTRY_SQL})
WHERE date BETWEEN DATE '2022-04-01' AND DATE '2022-09-30' AND longitude BETWEEN -75.56 AND -73.89
  AND latitude BETWEEN 38.93 AND 41.36 AND parameter_standardized IN ('phosphate', 'nitrate')
"""

DATE_CHUNKS_SQL = r"""
WITH f AS (
  SELECT source_file,
         TRY_CAST(regexp_extract(source_file, '^wqp_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS DATE) AS s,
         TRY_CAST(regexp_extract(source_file, '^wqp_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 2) AS DATE) AS e
  FROM (SELECT DISTINCT source_file FROM wq_results)),
c AS (SELECT source_file, s, e, unnest(range(0, CAST((e - s) // 31 AS BIGINT) + 1)) AS i FROM f WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e)
SELECT source_file, CAST(i AS INTEGER) AS chunk_no, CAST(s + CAST(31 * i AS INTEGER) AS DATE) AS chunk_start,
       least(CAST(s + CAST(31 * i + 30 AS INTEGER) AS DATE), e) AS chunk_end
FROM c
"""
