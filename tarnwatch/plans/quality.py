"""Data-quality reports over the merged feature table.

Every report reads the typed export (NaN already NULL); reports that say so
first turn infinities into NULL.  Statistics come from single wide
aggregations; quantiles from the exact distributed quantile operator.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarnwatch.functions.parsing import finite_or_null, is_infinite, parse_visit_date
from tarnwatch.operators.profile import pair_correlations, per_column
from tarnwatch.operators.quantiles import quantiles
from tarnwatch.session import join_path, scratch_path
from tarnwatch.sources.catalog import read_table
from tarnwatch.sources.features import FEATURE_EXPORT_SCHEMA, FINITE_EXPORT_SQL, LABEL, TYPED_EXPORT_SQL, feature_table, numeric_columns

# Labels and flags are left out of the outlier report.
NON_OUTLIER_COLUMNS = ("toxin_detected", "eDNA_mcy_detected")


def without_infinities(df: DataFrame) -> DataFrame:
    cols = {f.name: finite_or_null(f.name) for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.withColumns(cols) if cols else df


# ----------------------------------------------------------------------- validation


def validation_report(df: DataFrame) -> DataFrame:
    """Per numeric column: infinities replaced, missing share, constant and range checks."""
    num = numeric_columns(df)
    n = F.count(F.lit(1))
    stats = {
        "n_infinite": lambda c: F.count_if(is_infinite(c)),
        "missing_share": lambda c: F.try_divide(F.count_if(c.isNull() | is_infinite(c)).cast("double"), n.cast("double")),
        "_min": lambda c: F.min(F.when(~is_infinite(c), c)).cast("double"),
        "_max": lambda c: F.max(F.when(~is_infinite(c), c)).cast("double"),
    }
    rows = per_column(df, num, stats)
    return rows.select(
        "column",
        F.col("n_infinite").cast("long").alias("n_infinite"),
        F.col("missing_share"),
        (F.col("missing_share") > 0.5).alias("high_missing"),
        F.coalesce(F.col("_min") == F.col("_max"), F.lit(True)).alias("constant"),
        (F.col("_max") - F.col("_min")).alias("range"),
        F.coalesce((F.col("_max") - F.col("_min")) > 1e6, F.lit(False)).alias("extreme_range"),
        F.coalesce(F.col("_min") == F.col("_max"), F.lit(True)).alias("dropped"),
    )


def constant_columns(df: DataFrame, key_columns=()) -> list[str]:
    """Numeric columns with at most one distinct non-NULL value (infinities aside)."""
    return [r["column"] for r in validation_report(df).where(F.col("dropped")).collect() if r["column"] not in key_columns]


def cleaned(df: DataFrame, key_columns=()) -> DataFrame:
    """Infinities as NULL and constant numeric columns dropped, without writing."""
    return without_infinities(df).drop(*constant_columns(df, key_columns))


def validate_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Job: replace infinities, report issues, drop constant columns, write the cleaned table."""
    out_dir = out_dir or scratch_path(spark, "validated")
    path = write_validated(spark, feature_table(spark, root), join_path(out_dir, "features"))
    return _read_report(spark, path)


REPORT_SCHEMA = "column string, n_infinite long, missing_share double, high_missing boolean, constant boolean, range double, extreme_range boolean, dropped boolean"


def _read_report(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(table_path + "_report")


def write_validated(spark: SparkSession, df: DataFrame, path: str, key_columns=(), sort_by=()) -> str:
    """Write ``df`` with infinities as NULL and constant columns dropped, all files in order of ``sort_by`` if given.

    Alongside it go ``<path>_report`` (per-column checks, JSON lines) and
    ``<path>_issues`` (human-readable findings).  Returns ``path``.
    """
    report = validation_report(df).persist()
    rows = report.collect()
    dropped = [r["column"] for r in rows if r["dropped"] and r["column"] not in key_columns]
    cleaned = without_infinities(df).drop(*dropped)
    (cleaned.orderBy(*sort_by) if sort_by else cleaned).write.mode("errorifexists").parquet(path)
    report.coalesce(1).write.mode("errorifexists").json(path + "_report")
    issues = []
    for r in rows:
        if r["n_infinite"]:
            issues.append(f"{r['column']}: {r['n_infinite']} infinite values replaced with NULL")
        if r["high_missing"]:
            issues.append(f"{r['column']}: {100 * r['missing_share']:.1f}% missing")
        if r["extreme_range"]:
            issues.append(f"{r['column']}: extreme range {r['range']:.3g}")
        if r["dropped"]:
            issues.append(f"{r['column']}: constant, dropped")
    spark.createDataFrame([(json.dumps(i),) for i in issues] or [("[]",)], "value string").coalesce(1).write.text(path + "_issues")
    report.unpersist()
    return path


# ------------------------------------------------------------------------ overview


def overview(df: DataFrame) -> DataFrame:
    cols = df.columns
    num = numeric_columns(df)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    nulls = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long"))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(cols)).alias("n_columns"),
        F.count_distinct("pond_id").alias("n_ponds"),
        F.lit(len(num)).alias("n_numeric"),
        F.lit(len(text)).alias("n_text"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg(LABEL).alias("positive_rate"),
        F.try_divide(F.sum(nulls).cast("double"), (F.count(F.lit(1)) * len(cols)).cast("double")).alias("missing_share"),
        *[F.try_divide(F.count(c).cast("double"), F.count(F.lit(1)).cast("double")).alias(f"_c_{i}") for i, c in enumerate(num)],
    ).select(
        "n_rows",
        F.col("n_columns").cast("int"),
        "n_ponds",
        F.col("n_numeric").cast("int"),
        F.col("n_text").cast("int"),
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").cast("int").alias("span_days"),
        "positive_rate",
        "missing_share",
        (sum((F.col(f"_c_{i}") for i in range(len(num))), F.lit(0.0)) / F.lit(max(len(num), 1))).alias("numeric_completeness"),
    )


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    return overview(feature_table(spark, root))


def describe(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column."""
    df = without_infinities(df)
    num = numeric_columns(df)
    q = quantiles(df, num, [0.25, 0.5, 0.75])
    base = per_column(
        df,
        num,
        {
            "count": lambda c: F.count(c),
            "mean": lambda c: F.avg(c),
            "std": lambda c: F.stddev_samp(c),
            "min": lambda c: F.min(c).cast("double"),
            "max": lambda c: F.max(c).cast("double"),
        },
    )
    qdf = df.sparkSession.createDataFrame(
        [(c, q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)]) for c in num], "column string, q25 double, q50 double, q75 double"
    )
    return base.join(F.broadcast(qdf), "column").select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return describe(feature_table(spark, root))


def coverage(df: DataFrame) -> DataFrame:
    cols = df.columns
    rows = per_column(df, cols, {"n_missing": lambda c: F.count_if(c.isNull()), "n": lambda c: F.count(F.lit(1))})
    out = rows.select(
        "column",
        F.col("n_missing").cast("long").alias("n_missing"),
        (F.lit(100.0) * (F.col("n") - F.col("n_missing")) / F.col("n")).alias("coverage_pct"),
        (F.col("n_missing") / F.col("n") > 0.2).alias("flag_sparse"),
    )
    return out.withColumn("rank", F.row_number().over(Window.orderBy("coverage_pct", "column")).cast("int"))


def column_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage(feature_table(spark, root))


def missingness_correlation(spark: SparkSession, root: str) -> DataFrame:
    df = feature_table(spark, root)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first().asDict()
    sparse = [c for c in df.columns if counts[c] > 0]
    exprs = {c: F.col(c).isNull().cast("double") for c in sparse}
    pairs = [(a, b) for a in sparse for b in sparse]
    return pair_correlations(df, pairs, exprs)


def missing_by_date(spark: SparkSession, root: str) -> DataFrame:
    df = feature_table(spark, root)
    per_row = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    return (
        df.select("date", per_row.alias("m"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("m").alias("mean_missing"), F.max("m").cast("int").alias("max_missing"))
    )


def balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    with_share = counts.withColumn("share", F.col("n") / F.sum("n").over(total))
    classes = F.count(F.lit(1)).over(total)
    smallest = F.min("share").over(total)
    return with_share.withColumn("severe", (classes < 2) | (smallest < 0.1)).select(label, "n", "share", "severe")


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    return balance(feature_table(spark, root))


def label_correlation(spark: SparkSession, root: str) -> DataFrame:
    df = without_infinities(feature_table(spark, root))
    feats = [c for c in numeric_columns(df) if c != LABEL]
    corr = pair_correlations(df, [(c, LABEL) for c in feats]).select(F.col("column_a").alias("column"), "correlation")
    order = Window.orderBy(F.abs("correlation").desc_nulls_last(), F.col("column"))
    return corr.withColumn("rank", F.row_number().over(order).cast("int"))


def outliers(df: DataFrame) -> DataFrame:
    df = without_infinities(df)
    cols = [c for c in numeric_columns(df) if c not in NON_OUTLIER_COLUMNS]
    q = quantiles(df, cols, [0.25, 0.75])
    stats = {}

    def stat_fns(c):
        q1, q3 = q[(c, 0.25)], q[(c, 0.75)]
        return q1, q3

    aggs = []
    for i, c in enumerate(cols):
        q1, q3 = stat_fns(c)
        if q1 is None:
            aggs += [F.lit(0).cast("long").alias(f"o{i}")]
        else:
            iqr = q3 - q1
            out = (F.col(c) < F.lit(q1 - 1.5 * iqr)) | (F.col(c) > F.lit(q3 + 1.5 * iqr))
            aggs += [F.count_if(out).alias(f"o{i}")]
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).cast("double").alias(f"mn{i}"), F.max(c).cast("double").alias(f"mx{i}")]
        stats[c] = (q1, q3)
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        q1, q3 = stats[c]
        iqr = None if q1 is None else q3 - q1
        rows.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(q1).cast("double").alias("q1"),
                F.lit(q3).cast("double").alias("q3"),
                F.lit(iqr).cast("double").alias("iqr"),
                F.col(f"o{i}").cast("long").alias("n_outliers"),
                F.try_divide(F.col(f"o{i}").cast("double"), F.col(f"n{i}").cast("double")).alias("outlier_share"),
                F.col(f"mn{i}").alias("min"),
                F.col(f"mx{i}").alias("max"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return outliers(feature_table(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    df = feature_table(spark, root)
    rules = {
        "ndvi_range": (F.col("ndvi_mean_14d") < -1) | (F.col("ndvi_mean_14d") > 1),
        "area_positive": F.col("pond_area_m2") <= 0,
        "latitude_range": F.abs("lat") > 90,
        "longitude_range": F.abs("lon") > 180,
    }
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    rows = [F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("n_violations")) for name in rules]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _dup_summary(df: DataFrame, key_cols, source: str) -> DataFrame:
    per_key = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_keys")).select(
        F.lit(source).alias("source"), "n_rows", "n_keys", (F.col("n_rows") - F.col("n_keys")).alias("n_duplicates")
    )


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    feats = feature_table(spark, root)
    raw = read_table(spark, root, "pond_visits")
    visits = raw.select("pond_id", parse_visit_date("sample_date").alias("date")).where(F.col("date").isNotNull())
    return _dup_summary(feats, ["pond_id", "date"], "feature_rows").unionByName(_dup_summary(visits, ["pond_id", "date"], "pond_visits"))


def correlated_pairs(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    df = without_infinities(feature_table(spark, root))
    num = numeric_columns(df)
    pairs = [(a, b) if a < b else (b, a) for i, a in enumerate(num) for b in num[i + 1 :]]
    return pair_correlations(df, pairs).where(F.abs("correlation") > threshold)


def advice(df: DataFrame) -> DataFrame:
    """Rule-based findings from coverage, label balance, outliers and feature ranges."""
    cov = coverage(df).agg(F.max(F.col("n_missing")).alias("m")).first()["m"]
    n = df.count()
    high_missing = (cov / n) if n else None
    pos = df.agg(F.avg(LABEL)).first()[0]
    out_rows = outliers(df).collect()
    shares = [r["outlier_share"] for r in out_rows if r["outlier_share"] is not None]
    ranges = [r["max"] - r["min"] for r in out_rows if r["max"] is not None and r["min"] is not None]
    positive = [r for r in ranges if r > 0]
    scale = (max(ranges) / min(positive)) if positive else None
    rows = [
        ("high_missing", high_missing, high_missing is not None and high_missing > 0.10),
        ("imbalance", pos, pos is not None and (pos < 0.2 or pos > 0.8)),
        ("outliers", max(shares) if shares else None, bool(shares) and max(shares) > 0.05),
        ("scale", scale, scale is not None and scale > 100),
    ]
    return df.sparkSession.createDataFrame(rows, "rule string, value double, fired boolean")


def preprocessing_advice(spark: SparkSession, root: str) -> DataFrame:
    return advice(feature_table(spark, root))


# ------------------------------------------------------------ reference SQL (DuckDB)

_ALL = [f.name for f in FEATURE_EXPORT_SCHEMA.fields]
_NUMERIC = [f.name for f in FEATURE_EXPORT_SCHEMA.fields if isinstance(f.dataType, (T.DoubleType, T.IntegerType))]


def _corr_sql(a: str, b: str) -> str:
    """Pearson correlation over rows where both are present; NULL when either is constant there."""
    return f"regr_sxy({a}, {b}) / NULLIF(sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})), 0)"


DATASET_OVERVIEW_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL})
SELECT count(*) AS n_rows, CAST({len(_ALL)} AS INTEGER) AS n_columns, count(DISTINCT pond_id) AS n_ponds,
       CAST({len(_NUMERIC)} AS INTEGER) AS n_numeric, CAST(2 AS INTEGER) AS n_text,
       min(date) AS first_date, max(date) AS last_date, CAST(max(date) - min(date) AS INTEGER) AS span_days,
       avg(toxin_detected) AS positive_rate,
       ({" + ".join(f"count(*) - count({c})" for c in _ALL)}) / (count(*) * {len(_ALL)}.0) AS missing_share,
       ({" + ".join(f"count({c}) / count(*)" for c in _NUMERIC)}) / {len(_NUMERIC)}.0 AS numeric_completeness
FROM f
"""

COLUMN_COVERAGE_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL}),
c AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS n_missing, count(*) AS n FROM f" for c in _ALL)})
SELECT "column", n_missing, 100.0 * (n - n_missing) / n AS coverage_pct, n_missing / n > 0.2 AS flag_sparse,
       CAST(row_number() OVER (ORDER BY 100.0 * (n - n_missing) / n, "column") AS INTEGER) AS rank
FROM c
"""

MISSING_BY_DATE_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL}),
m AS (SELECT date, {" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _ALL)} AS k FROM f)
SELECT date, count(*) AS n_rows, avg(k) AS mean_missing, CAST(max(k) AS INTEGER) AS max_missing FROM m GROUP BY date
"""

LABEL_BALANCE_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL}),
c AS (SELECT toxin_detected, count(*) AS n FROM f WHERE toxin_detected IS NOT NULL GROUP BY 1),
s AS (SELECT toxin_detected, n, n / sum(n) OVER () AS share FROM c)
SELECT toxin_detected, n, share, (count(*) OVER () < 2) OR (min(share) OVER () < 0.1) AS severe FROM s
"""

LABEL_CORRELATION_SQL = f"""
WITH g AS ({FINITE_EXPORT_SQL}),
c AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", {_corr_sql(c, 'toxin_detected')} AS correlation FROM g" for c in _NUMERIC if c != LABEL)})
SELECT "column", correlation, CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, "column") AS INTEGER) AS rank FROM c
"""

DOMAIN_VIOLATIONS_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL})
SELECT 'ndvi_range' AS rule, count(*) FILTER (WHERE ndvi_mean_14d < -1 OR ndvi_mean_14d > 1) AS n_violations FROM f
UNION ALL SELECT 'area_positive', count(*) FILTER (WHERE pond_area_m2 <= 0) FROM f
UNION ALL SELECT 'latitude_range', count(*) FILTER (WHERE abs(lat) > 90) FROM f
UNION ALL SELECT 'longitude_range', count(*) FILTER (WHERE abs(lon) > 180) FROM f
"""

DUPLICATE_KEYS_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL}),
v AS (SELECT pond_id, CAST(CASE
        WHEN regexp_full_match(trim(sample_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(trim(sample_date), '%Y-%m-%d')
        WHEN regexp_full_match(trim(sample_date), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(trim(sample_date), '%m/%d/%Y')
      END AS DATE) AS date FROM pond_visits)
SELECT 'feature_rows' AS source, count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT pond_id, date FROM f)) AS n_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT pond_id, date FROM f)) AS n_duplicates FROM f
UNION ALL
SELECT 'pond_visits', count(*), (SELECT count(*) FROM (SELECT DISTINCT pond_id, date FROM v WHERE date IS NOT NULL)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT pond_id, date FROM v WHERE date IS NOT NULL)) FROM v WHERE date IS NOT NULL
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH g AS ({FINITE_EXPORT_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM g"
    for c in _NUMERIC)}
"""

IQR_OUTLIERS_SQL = f"""
WITH g AS ({FINITE_EXPORT_SQL}),
q AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, count({c}) AS n FROM g"
    for c in _NUMERIC if c not in NON_OUTLIER_COLUMNS)}),
o AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE g.{c} < q.q1 - 1.5 * (q.q3 - q.q1) OR g.{c} > q.q3 + 1.5 * (q.q3 - q.q1)) AS k "
    f"FROM g, q WHERE q.\"column\" = '{c}'"
    for c in _NUMERIC if c not in NON_OUTLIER_COLUMNS)})
SELECT q."column", q.q1, q.q3, q.q3 - q.q1 AS iqr, o.k AS n_outliers, o.k / NULLIF(q.n, 0) AS outlier_share, q.min, q.max
FROM q JOIN o USING ("column")
"""

CORRELATED_PAIRS_SQL = f"""
WITH g AS ({FINITE_EXPORT_SQL}),
c AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_corr_sql(a, b)} AS correlation FROM g"
    for i, a in enumerate(sorted(_NUMERIC)) for b in sorted(_NUMERIC)[i + 1:])})
SELECT * FROM c WHERE abs(correlation) > 0.8
"""

MISSINGNESS_CORRELATION_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL}),
m AS (SELECT {", ".join(f"CAST({c} IS NULL AS DOUBLE) AS {c}" for c in _ALL)} FROM f),
s AS (SELECT {", ".join(f"sum({c}) AS {c}" for c in _ALL)} FROM m),
c AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, (SELECT {_corr_sql(a, b)} FROM m) AS correlation, "
    f"(SELECT {a} > 0 AND {b} > 0 FROM s) AS both_sparse"
    for a in _ALL for b in _ALL)})
SELECT column_a, column_b, correlation FROM c WHERE both_sparse
"""

VALIDATE_FEATURES_SQL = f"""
WITH f AS ({TYPED_EXPORT_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE isinf(CAST({c} AS DOUBLE))) AS n_infinite, "
    f"(count(*) - count(CASE WHEN NOT isinf(CAST({c} AS DOUBLE)) THEN {c} END)) / count(*) AS missing_share, "
    f"(count(*) - count(CASE WHEN NOT isinf(CAST({c} AS DOUBLE)) THEN {c} END)) / count(*) > 0.5 AS high_missing, "
    f"count(DISTINCT CASE WHEN NOT isinf(CAST({c} AS DOUBLE)) THEN {c} END) <= 1 AS constant, "
    f"CAST(max(CASE WHEN NOT isinf(CAST({c} AS DOUBLE)) THEN {c} END) - min(CASE WHEN NOT isinf(CAST({c} AS DOUBLE)) THEN {c} END) AS DOUBLE) AS range, "
    f"coalesce(max(CASE WHEN NOT isinf(CAST({c} AS DOUBLE)) THEN {c} END) - min(CASE WHEN NOT isinf(CAST({c} AS DOUBLE)) THEN {c} END) > 1e6, false) AS extreme_range, "
    f"count(DISTINCT CASE WHEN NOT isinf(CAST({c} AS DOUBLE)) THEN {c} END) <= 1 AS dropped FROM f"
    for c in _NUMERIC)}
"""
