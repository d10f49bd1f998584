"""Class weights, z-scoring, weighted logistic regression and random forest,
cross-fitted isotonic calibration, and persisted scoring pipelines.

A fitted model is saved as a ``PipelineModel`` whose first stage is a SQL
statement that fills missing values with the training medians (and z-scores
them for the logistic model), so a reloaded pipeline scores raw feature rows
exactly like the live one.
"""

from __future__ import annotations

import json
import math
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnwatch.functions.parsing import finite_or_null
from tarnwatch.functions.risk import sigmoid
from tarnwatch.models.splits import SEED, stratified_folds

LOGISTIC = "logistic"
FOREST = "random_forest"
_VEC = "_features"

# A forest keeps over 1 KB per training row in memory while it grows, so those on more rows than this take turns.
LARGE_FOREST = 500_000
_large_forests = threading.Lock()


def class_counts(rows: DataFrame, label: str) -> dict[int, int]:
    return {int(r[0]): int(r[1]) for r in rows.groupBy(label).count().where(F.col(label).isNotNull()).collect()}


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    """n / (2 x n_class) for each class present."""
    n = sum(counts.values())
    return {c: n / (2.0 * m) for c, m in counts.items() if m > 0}


def weight_column(label: str, weights: dict[int, float]) -> Column:
    expr = None
    for c, w in sorted(weights.items()):
        expr = F.when(F.col(label) == c, F.lit(w)) if expr is None else expr.when(F.col(label) == c, F.lit(w))
    return expr if expr is not None else F.lit(1.0)


def _num(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


@dataclass
class Scaler:
    """Training means and population deviations; a zero deviation scales by 1."""

    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, rows: DataFrame, features: list[str]) -> "Scaler":
        aggs = []
        for i, c in enumerate(features):
            aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
        row = rows.agg(*aggs).first()
        means = {c: float(row[f"m{i}"] or 0.0) for i, c in enumerate(features)}
        scales = {}
        for i, c in enumerate(features):
            s = row[f"s{i}"]
            scales[c] = float(s) if s is not None and s > 0 else 1.0
        return cls(means, scales)

    def column(self, name: str, source: Column | None = None) -> Column:
        src = F.col(name) if source is None else source
        return (src - F.lit(self.means[name])) / F.lit(self.scales[name])


@dataclass
class TrainedModel:
    """A fitted model with everything needed to score raw feature rows."""

    name: str
    features: list[str]
    medians: dict[str, float]
    scaler: Scaler | None
    estimator: object
    importances: dict[str, float] = field(default_factory=dict)

    def prep_sql(self) -> str:
        parts = []
        for c in self.features:
            value = f"CAST(`{c}` AS DOUBLE)"
            filled = f"CASE WHEN abs({value}) < double('infinity') THEN {value} ELSE {_num(self.medians[c])} END"
            if self.scaler is not None:
                filled = f"(({filled}) - {_num(self.scaler.means[c])}) / {_num(self.scaler.scales[c])}"
            parts.append(f"{filled} AS `_in_{c}`")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def pipeline(self) -> PipelineModel:
        prep = SQLTransformer(statement=self.prep_sql())
        assemble = VectorAssembler(inputCols=[f"_in_{c}" for c in self.features], outputCol=_VEC, handleInvalid="keep")
        return PipelineModel(stages=[prep, assemble, self.estimator])

    def save(self, path: str) -> None:
        """The pipeline under ``path/pipeline`` and the ordered feature list, medians and scaler as JSON.

        Existing output at ``path`` is never replaced; saving there again is an error.
        """
        self.pipeline().write().save(f"{path}/pipeline")
        meta = {
            "name": self.name,
            "features": self.features,
            "medians": self.medians,
            "importances": self.importances,
            "scaler": None if self.scaler is None else {"means": self.scaler.means, "scales": self.scaler.scales},
        }
        _active_session().createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("errorifexists").text(f"{path}/meta")

    @classmethod
    def load(cls, spark, path: str) -> "TrainedModel":
        """The model that ``save`` wrote to ``path``, ready to score without its training data."""
        meta = load_meta(spark, path)
        scaler = meta["scaler"] and Scaler(**meta["scaler"])
        return cls(meta["name"], meta["features"], meta["medians"], scaler, load_pipeline(path).stages[-1], meta["importances"])

    # Linear models only: the probability as a JVM expression over filled, scaled columns.
    def linear_margin(self, inputs: dict[str, Column]) -> Column:
        coef = self.estimator.coefficients.toArray()
        margin = F.lit(float(self.estimator.intercept))
        for c, b in zip(self.features, coef):
            margin = margin + F.lit(float(b)) * inputs[c]
        return margin

    def linear_probability(self, inputs: dict[str, Column]) -> Column:
        return sigmoid(self.linear_margin(inputs))


def _active_session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/pipeline")


def load_meta(spark, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/meta").first()["value"])


def positive_probability(scored: DataFrame, out: str) -> DataFrame:
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1])


def spread_over_slots(df: DataFrame) -> DataFrame:
    """Repartition an input that has fewer partitions than the session has task slots.

    A forest makes one pass over its input per tree level, each aggregating
    split statistics for up to a hundred trees, and scoring runs every tree
    for every row; an input held in one or two partitions would do that work
    in one or two tasks.  Large inputs already have many partitions and are
    left as they are.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def forest_partitions(rows: int) -> int:
    """Partitions for training a forest: one per 5,000 rows up to 24, then as many until each has 500,000 rows.

    At every level each partition sends its statistics for all nodes of all
    trees, whatever its size, so many small ones shuffle far more than the rows.
    """
    return max(1, min(math.ceil(rows / 5_000), 24), math.ceil(rows / 500_000))


def in_fixed_order(df: DataFrame, middles: dict[str, float] | None = None) -> DataFrame:
    """``df`` dealt out and sorted by its rows' hash, into a number of partitions that depends on the row count alone.

    A forest draws its samples by partition and position, so with the same
    rows it comes out the same whatever the cluster's size.

    In a large table, rows on the same side of all ``middles`` (column: value)
    follow each other.  They pass through the same nodes of most trees, whose
    statistics then stay in the processor's cache.
    """
    count = df.count()
    order = F.xxhash64(*[c for c in df.columns if c != _VEC])
    sides = [F.col(c) > F.lit(m) for c, m in (middles or {}).items()] if count > LARGE_FOREST else []
    return df.withColumn("_order", order).repartition(forest_partitions(count), "_order").sortWithinPartitions(*sides, "_order").drop("_order")


def _assembled(rows: DataFrame, model_inputs: dict[str, Column], label: str, weights: dict[int, float]) -> DataFrame:
    cols = [e.alias(f"_in_{c}") for c, e in model_inputs.items()]
    out = rows.select(*cols, F.col(label).cast("double").alias(label), weight_column(label, weights).alias("_w"))
    return VectorAssembler(inputCols=[f"_in_{c}" for c in model_inputs], outputCol=_VEC).transform(out)


def fit_logistic(
    train: DataFrame, features: list[str], medians: dict[str, float], label: str, max_iter: int = 1000, scaler: Scaler | None = None
) -> TrainedModel:
    """Balanced-weight logistic regression on z-scored features.

    Minimises 1/2 |beta|^2 + sum_i w_i logloss_i (intercept unpenalised).
    MLlib minimises sum_i w_i logloss_i / sum_i w_i + regParam |beta|^2 / 2,
    so regParam = 1 / sum_i w_i gives the same optimum.
    """
    counts = class_counts(train, label)
    weights = balanced_weights(counts)
    total_w = sum(weights[c] * m for c, m in counts.items() if c in weights) or 1.0
    scaler = scaler or Scaler.fit(train, features)
    inputs = {c: scaler.column(c) for c in features}
    data = _assembled(train, inputs, label, weights)
    lr = LogisticRegression(
        featuresCol=_VEC,
        labelCol=label,
        weightCol="_w",
        regParam=1.0 / total_w,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-10,
        family="binomial",
    )
    model = lr.fit(data)
    coef = model.coefficients.toArray()
    imp = {c: abs(float(b)) for c, b in zip(features, coef)}
    return TrainedModel(LOGISTIC, list(features), dict(medians), scaler, model, imp)


def fit_forest(
    train: DataFrame, features: list[str], medians: dict[str, float], label: str, seed: int = SEED, num_trees: int = 100, max_depth: int = 10
) -> TrainedModel:
    """Balanced-weight random forest: square-root feature subsets per split."""
    counts = class_counts(train, label)
    weights = balanced_weights(counts)
    inputs = {c: F.col(c).cast("double") for c in features}
    data = in_fixed_order(_assembled(train, inputs, label, weights), {f"_in_{c}": medians[c] for c in features})
    rf = RandomForestClassifier(
        featuresCol=_VEC,
        labelCol=label,
        weightCol="_w",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        seed=seed,
        # A pass updates the statistics of a few thousand nodes: so many stay in the processor's cache.
        maxMemoryInMB=16,
        cacheNodeIds=True,
        # Writing each row's place in every tree to the checkpoint folder would cost far more than finding it again.
        checkpointInterval=-1,
    )
    with _large_forests if sum(counts.values()) > LARGE_FOREST else nullcontext():
        model = rf.fit(data)
    imp = {c: float(v) for c, v in zip(features, model.featureImportances.toArray())}
    return TrainedModel(FOREST, list(features), dict(medians), None, model, imp)


def score(model: TrainedModel, rows: DataFrame, out: str = "p") -> DataFrame:
    """Positive-class probability of ``model`` for raw rows (missing values take the medians)."""
    scored = model.pipeline().transform(rows)
    scored = positive_probability(scored, out)
    drop = [f"_in_{c}" for c in model.features] + [_VEC, "rawPrediction", "probability", "prediction"]
    return scored.drop(*drop)


def _with_raw_score(model: TrainedModel, rows: DataFrame, col: str) -> DataFrame:
    """The input to the calibration map: the margin for logistic, the probability otherwise."""
    if model.name == LOGISTIC:
        inputs = {c: model.scaler.column(c, F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(model.medians[c]))) for c in model.features}
        return rows.withColumn(col, model.linear_margin(inputs))
    return score(model, rows, col)


@dataclass
class CalibratedModel:
    """Three fold models, each with an isotonic map from its raw score to a probability."""

    base: TrainedModel
    folds: list[tuple[TrainedModel, object]]

    def transform(self, rows: DataFrame, out: str = "calibrated_p") -> DataFrame:
        cur = rows
        names = []
        for i, (fold_model, iso) in enumerate(self.folds):
            raw, cal = f"_raw{i}", f"_cal{i}"
            cur = _with_raw_score(fold_model, cur, raw)
            cur = iso.copy({iso.featuresCol: raw, iso.predictionCol: cal}).transform(cur)
            names.append(cal)
        mean = sum((F.col(n) for n in names), F.lit(0.0)) / F.lit(float(len(names)))
        return cur.withColumn(out, mean).drop(*names, *[f"_raw{i}" for i in range(len(self.folds))])


def in_folds(train: DataFrame, label: str, k: int = 3, seed: int = SEED) -> DataFrame:
    """``train`` with the ``fold`` of every row, persisted; models that are calibrated on the same rows share it."""
    return stratified_folds(train, label, k, seed).persist()


def fit_calibrated(base: TrainedModel, train: DataFrame, label: str, k: int = 3, seed: int = SEED, parallel: int = 3) -> CalibratedModel:
    """Cross-fitted isotonic calibration with ``k`` stratified folds.

    Each fold's model is refit on the other folds (weights recomputed, the
    training scaler kept) and an isotonic map from its raw score to the label
    is fit on the held fold; predictions average the ``k`` maps.  The folds
    are independent, so up to ``parallel`` of them are fitted at once; their
    Spark jobs share the cluster's task slots.  ``train`` may come from
    ``in_folds``, with the same ``k``.
    """
    shared = "fold" in train.columns
    folded = train if shared else in_folds(train, label, k, seed)

    def one_fold(f: int):
        fit_rows = folded.where(F.col("fold") != f)
        held = folded.where(F.col("fold") == f)
        if base.name == LOGISTIC:
            m = fit_logistic(fit_rows, base.features, base.medians, label, scaler=base.scaler)
        else:
            m = fit_forest(fit_rows, base.features, base.medians, label)
        raw = _with_raw_score(m, held, "_s")
        iso = IsotonicRegression(featuresCol="_s", labelCol=label, predictionCol="_c", isotonic=True).fit(
            raw.select(F.col("_s"), F.col(label).cast("double").alias(label))
        )
        return m, iso

    try:
        folded.count()
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, k))) as pool:
            folds = list(pool.map(one_fold, range(k)))
        return CalibratedModel(base, folds)
    finally:
        if not shared:
            folded.unpersist()
