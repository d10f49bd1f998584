"""Model jobs: training data, spatially blocked splits, fitting, calibration,
comparison, importances, persistence.

The labelled table is the validated feature export (infinities NULL,
constant columns dropped).  Features are its numeric columns other than
identifiers, coordinates, the label and the earlier model's score.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnwatch.models import estimators as est
from tarnwatch.models import prepare, splits
from tarnwatch.plans.evaluation import evaluate
from tarnwatch.plans.quality import cleaned
from tarnwatch.session import join_path, scratch_path
from tarnwatch.sources.features import LABEL, feature_table

KEY = ("pond_id", "date")


def labelled_table(spark: SparkSession, root: str) -> DataFrame:
    """The validated export: infinities as NULL, constant numeric columns dropped."""
    return cleaned(feature_table(spark, root), key_columns=(*KEY, LABEL))


# ------------------------------------------------------------------ preparation


def prepare_training_data(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Job: write the median-filled training table (``out_dir/training``) and return, per
    candidate feature, its median over the whole table and whether it is kept."""
    out_dir = out_dir or scratch_path(spark, "training-data")
    df = labelled_table(spark, root)
    medians = prepare.fit_medians(df, prepare.candidate_features(df))
    prepare.filled(df, medians, LABEL, keep=KEY).write.mode("errorifexists").parquet(join_path(out_dir, "training"))
    rows = [(c, m, m is not None) for c, m in medians.items()]
    return spark.createDataFrame(rows, "feature string, median double, kept boolean")


def training_table(spark: SparkSession, root: str) -> tuple[DataFrame, list[str], dict[str, float]]:
    """The filled table over the whole export, its kept features and medians."""
    df = labelled_table(spark, root)
    medians = prepare.fit_medians(df, prepare.candidate_features(df))
    kept = prepare.kept_features(medians)
    return prepare.filled(df, medians, LABEL, keep=KEY), kept, {c: medians[c] for c in kept}


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per class: n_class and the balanced weight n / (2 n_class)."""
    df = feature_table(spark, root)
    counts = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_class"))
    total = counts.agg(F.sum("n_class").alias("_n"))
    return counts.crossJoin(total).select(
        LABEL, "n_class", (F.col("_n") / (F.lit(2.0) * F.col("n_class"))).alias("weight")
    )


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation (1 when zero) of each kept feature over the filled table."""
    table, kept, _ = training_table(spark, root)
    scaler = est.Scaler.fit(table, kept)
    rows = [(c, scaler.means[c], scaler.scales[c]) for c in kept]
    return spark.createDataFrame(rows, "feature string, mean double, scale double")


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the balanced-weight logistic regression on the whole filled table."""
    table, kept, medians = training_table(spark, root)
    model = est.fit_logistic(table, kept, medians, LABEL)
    coef = model.estimator.coefficients.toArray()
    rows = [(c, float(b)) for c, b in zip(kept, coef)] + [("intercept", float(model.estimator.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances of the balanced-weight random forest on the whole filled table."""
    table, kept, medians = training_table(spark, root)
    model = est.fit_forest(table, kept, medians, LABEL)
    rows = [(c, model.importances[c]) for c in kept]
    return spark.createDataFrame(rows, "feature string, importance double")


# ------------------------------------------------------------------------ splits


def spatial_clusters(spark: SparkSession, root: str, seed: int = splits.SEED) -> DataFrame:
    return splits.spatial_clusters(splits.first_locations(feature_table(spark, root)), seed)


def split_rows(rows: DataFrame, seed: int = splits.SEED) -> DataFrame:
    """Every row with its pond's cluster and split; clusters come from the rows' first locations."""
    clusters = splits.spatial_clusters(splits.first_locations(rows), seed)
    held = splits.held_out_clusters(clusters, 0.2, seed)
    return splits.assign_split(rows, clusters, held)


def spatial_split(spark: SparkSession, root: str, seed: int = splits.SEED) -> DataFrame:
    rows = feature_table(spark, root)
    return split_rows(rows.select(*KEY, "lat", "lon"), seed).select("pond_id", "date", "cluster", "split")


def stratified_split(spark: SparkSession, root: str, seed: int = splits.SEED) -> DataFrame:
    rows = feature_table(spark, root)
    out = splits.stratified_split(rows, LABEL, 0.2, seed)
    return out.select("pond_id", "date", LABEL, "split")


# ------------------------------------------------------------------ fit and compare


@dataclass
class TrainingRun:
    """Models fitted on the training side of one spatial split."""

    split: DataFrame  # the labelled rows with cluster and split, persisted
    features: list[str]
    medians: dict[str, float]
    models: dict[str, est.TrainedModel]
    calibrated: dict[str, est.CalibratedModel]

    def release(self) -> None:
        self.split.unpersist()


def fit_on_split(
    spark: SparkSession,
    root: str,
    models=(est.LOGISTIC, est.FOREST),
    calibrate: bool = False,
    seed: int = splits.SEED,
) -> TrainingRun:
    """Split spatially, fill with training medians and fit the requested models.

    The split table is persisted once and shared by every model.
    """
    df = labelled_table(spark, root)
    with_split = est.spread_over_slots(split_rows(df, seed)).persist()
    train = with_split.where(F.col("split") == "train")
    fitted = fit_models(train, prepare.candidate_features(df), models, calibrate, seed)
    return TrainingRun(with_split, fitted.features, fitted.medians, fitted.models, fitted.calibrated)


@dataclass
class FittedModels:
    """Models that share their features and the medians for missing values."""

    features: list[str]
    medians: dict[str, float]
    models: dict[str, est.TrainedModel]
    calibrated: dict[str, est.CalibratedModel]


def fit_models(
    train: DataFrame, candidates: Sequence[str], models: Sequence[str] = (est.LOGISTIC, est.FOREST), calibrate: bool = False, seed: int = splits.SEED
) -> FittedModels:
    """Fit ``models`` on the rows of ``train`` alone: medians, scaling and class weights come from them too.

    Persist ``train`` first; every model reads it many times.
    """
    for name in models:
        if name not in (est.LOGISTIC, est.FOREST):
            raise ValueError(f"unknown model {name!r}")
    medians_all = prepare.fit_medians(train, candidates)
    kept = prepare.kept_features(medians_all)
    medians = {c: medians_all[c] for c in kept}
    train_filled = prepare.filled(train, medians, LABEL, keep=KEY)
    folded = est.in_folds(train_filled, LABEL, 3, seed) if calibrate else None

    def fit_one(name: str):
        if name == est.LOGISTIC:
            model = est.fit_logistic(train_filled, kept, medians, LABEL)
        else:
            model = est.fit_forest(train_filled, kept, medians, LABEL, seed)
        cal = est.fit_calibrated(model, folded, LABEL, 3, seed) if calibrate else None
        return name, model, cal

    # The models are independent; fitting them side by side keeps the task slots busy.
    try:
        with ThreadPoolExecutor(max_workers=len(models)) as pool:
            results = list(pool.map(fit_one, models))
    finally:
        if folded is not None:
            folded.unpersist()
    fitted = {name: model for name, model, _ in results}
    return FittedModels(kept, medians, fitted, {name: cal for name, _, cal in results if cal is not None})


def scored_split(run: TrainingRun) -> DataFrame:
    """One row per (model, variant, labelled row) with its probability ``p``."""
    base = run.split.select(*KEY, "split", LABEL, *run.features)
    parts = []
    for name, model in run.models.items():
        raw = est.score(model, base, "p").select(*KEY, "split", LABEL, "p")
        parts.append(raw.withColumns({"model": F.lit(name), "variant": F.lit("raw")}))
        if name in run.calibrated:
            cal = run.calibrated[name].transform(base, "p").select(*KEY, "split", LABEL, "p")
            parts.append(cal.withColumns({"model": F.lit(name), "variant": F.lit("calibrated")}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare(run: TrainingRun) -> DataFrame:
    """Metrics per model, variant and split; the scored rows are materialised once for all metrics."""
    scored = scored_split(run).persist()
    metrics = evaluate(scored, "p", LABEL, ["model", "variant", "split"])
    out = metrics.select("model", "variant", "split", "n", "n_positive", "roc_auc", "pr_auc", "brier", "precision_at_20")
    rows = out.collect()
    scored.unpersist()
    return run.split.sparkSession.createDataFrame(rows, out.schema)


SUMMARY_METRICS = (
    "test_roc_auc", "test_pr_auc", "test_brier_score", "test_precision_at_20", "calibrated_test_roc_auc", "calibrated_test_brier_score",
)
RUN_METADATA = "trained_at timestamp, n_features int, random_state int, cross_validation_type string"


def summarise(metrics: DataFrame, n_features: int, seed: int = splits.SEED) -> DataFrame:
    """One row for the run: a column with the test metrics of each model, and ``metadata``."""

    def pick(model: str, variant: str, metric: str):
        wanted = (F.col("model") == model) & (F.col("variant") == variant) & (F.col("split") == "test")
        return F.max(F.when(wanted, F.col(metric)))

    def entry(model: str):
        picked = [pick(model, "raw", m) for m in ("roc_auc", "pr_auc", "brier", "precision_at_20")]
        picked += [pick(model, "calibrated", m) for m in ("roc_auc", "brier")]
        return F.struct(*[value.alias(name) for name, value in zip(SUMMARY_METRICS, picked, strict=True)]).alias(model)

    metadata = F.struct(
        F.current_timestamp().alias("trained_at"),
        F.lit(n_features).alias("n_features"),
        F.lit(seed).alias("random_state"),
        F.lit("spatial_blocking").alias("cross_validation_type"),
    )
    return metrics.agg(entry(est.LOGISTIC), entry(est.FOREST)).withColumn("metadata", metadata)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """A written summary as one row per model, each with the run's metadata."""
    entry = ", ".join(f"{name}: double" for name in SUMMARY_METRICS)
    models = (est.LOGISTIC, est.FOREST)
    schema = ", ".join(f"{model} struct<{entry}>" for model in models) + f", metadata struct<{RUN_METADATA}>"
    run = spark.read.schema(schema).json(path)
    rows = [F.struct(F.lit(m).alias("model"), *[F.col(f"{m}.{c}") for c in SUMMARY_METRICS], F.col("metadata")) for m in models]
    return run.select(F.inline(F.array(*rows))).select("model", *SUMMARY_METRICS, "metadata.*")


def train_and_save(spark: SparkSession, root: str, out_dir: str) -> None:
    """Fit and calibrate both models on the spatial split and save them with their metrics.

    Writes ``models/<name>`` (pipeline and ordered features), ``metrics``
    (JSON lines per model, variant and split) and ``summary`` (one JSON object
    with an entry per model and ``metadata``) under ``out_dir``.
    """
    run = fit_on_split(spark, root, calibrate=True)
    try:
        for name, model in run.models.items():
            model.save(join_path(out_dir, "models", name))
        metrics = compare(run)
        metrics.coalesce(1).write.mode("errorifexists").json(join_path(out_dir, "metrics"))
        summary = summarise(metrics, len(run.features)).coalesce(1)
        summary.write.mode("errorifexists").option("ignoreNullFields", "false").json(join_path(out_dir, "summary"))
    finally:
        run.release()


def train_and_compare(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Job: train and save both models; returns the metrics per model, variant and split as written."""
    out_dir = out_dir or scratch_path(spark, "training")
    train_and_save(spark, root, out_dir)
    schema = "model string, variant string, split string, n long, n_positive long, roc_auc double, pr_auc double, brier double, precision_at_20 double"
    return spark.read.schema(schema).json(join_path(out_dir, "metrics"))


def metrics_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Job: train and save both models; returns the test metrics of each with the run's metadata, as written."""
    out_dir = out_dir or scratch_path(spark, "training")
    train_and_save(spark, root, out_dir)
    return read_summary(spark, join_path(out_dir, "summary"))


def calibrate_isotonic(spark: SparkSession, root: str) -> DataFrame:
    """Raw and cross-fitted isotonic probabilities of the logistic model for every export row."""
    run = fit_on_split(spark, root, models=(est.LOGISTIC,), calibrate=True)
    # The fitted models hold no reference to the split, so its cache can go now.
    run.release()
    rows = feature_table(spark, root).select(*KEY, *run.features)
    raw = est.score(run.models[est.LOGISTIC], rows, "raw_p")
    out = run.calibrated[est.LOGISTIC].transform(raw, "calibrated_p")
    return out.select("pond_id", "date", "raw_p", "calibrated_p")


def importance_table(spark: SparkSession, run: TrainingRun) -> DataFrame:
    rows = [(name, f, float(v)) for name, m in run.models.items() for f, v in m.importances.items()]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    order = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Tree importances (forest) and absolute coefficients (logistic), ranked per model."""
    run = fit_on_split(spark, root)
    try:
        return _materialised(importance_table(spark, run))
    finally:
        run.release()


def _materialised(df: DataFrame) -> DataFrame:
    """A small driver-built result re-created from its rows, free of any cached input."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def best_model(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The model with the highest raw test ROC-AUC (ties by name) and its top features."""
    run = fit_on_split(spark, root)
    try:
        metrics = compare(run).where((F.col("variant") == "raw") & (F.col("split") == "test")).collect()
        imp = importance_table(spark, run).collect()
    finally:
        run.release()
    ranked = sorted(metrics, key=lambda r: (r["roc_auc"] is None, -(r["roc_auc"] or 0.0), r["model"]))
    best = ranked[0]["model"] if ranked else min(run.models)
    auc = ranked[0]["roc_auc"] if ranked else None
    rows = [(best, auc, r["rank"], r["feature"], r["importance"]) for r in imp if r["model"] == best and r["rank"] <= top]
    return spark.createDataFrame(rows, "model string, test_roc_auc double, rank int, feature string, importance double")


def live_and_reloaded(model: est.TrainedModel, reloaded: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with both models' probabilities, ``_p_live`` and ``_p_back``; both score a row in the same pass."""
    return est.positive_probability(reloaded.transform(est.score(model, rows, "_p_live")), "_p_back")


def model_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save each model, reload it, and compare live and reloaded probabilities on every export row."""
    out_dir = out_dir or scratch_path(spark, "roundtrip")
    run = fit_on_split(spark, root)
    rows = est.spread_over_slots(feature_table(spark, root)).persist()
    parts = []
    try:
        for name, model in run.models.items():
            path = join_path(out_dir, name)
            model.save(path)
            reloaded = est.load_pipeline(path)
            meta = est.load_meta(spark, path)
            diff = live_and_reloaded(model, reloaded, rows).agg(
                F.count(F.lit(1)).alias("n_rows"), F.max(F.abs(F.col("_p_live") - F.col("_p_back"))).alias("max_abs_diff")
            ).first()
            parts.append((name, int(diff["n_rows"]), float(diff["max_abs_diff"] or 0.0), len(meta["features"])))
    finally:
        run.release()
        rows.unpersist()
    return spark.createDataFrame(parts, "model string, n_rows long, max_abs_diff double, n_features int")


def logistic_for_scoring(spark: SparkSession, root: str) -> est.TrainedModel:
    """The uncalibrated logistic model of the spatial split, used to score requests."""
    run = fit_on_split(spark, root, models=(est.LOGISTIC,))
    run.release()
    return run.models[est.LOGISTIC]
