"""From raw landings to a sampling list in one run, as it would have come out on any day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwatch.functions import risk
from tarnwatch.functions.calendar import warn_if_future
from tarnwatch.functions.parsing import finite_or_null
from tarnwatch.models import estimators as est
from tarnwatch.models import prepare
from tarnwatch.operators.ranking import numbered
from tarnwatch.plans import quality
from tarnwatch.plans.features import assemble_features
from tarnwatch.plans.scoring import MIN_PRIORITY, RANK_DATE, TOP
from tarnwatch.plans.training import KEY, fit_models
from tarnwatch.session import join_path, scratch_path
from tarnwatch.sources.catalog import read_table
from tarnwatch.sources.features import LABEL

COLUMNS = ("rank", "pond_id", "p_toxin", "priority_score", "listed", "latitude", "longitude", "area_m2")


def train_on_observations(rows: DataFrame) -> est.TrainedModel:
    """The logistic model, fitted on all labelled observations and their features."""
    clean = quality.without_infinities(rows.where(F.col(LABEL).isNotNull())).persist()
    try:
        counts = est.class_counts(clean, LABEL)
        if len(counts) < 2:
            raise ValueError(f"training needs visits with and without toxin; found {counts}")
        constant = quality.constant_columns(clean, (*KEY, LABEL))
        candidates = [c for c in prepare.candidate_features(clean) if c not in constant]
        return fit_models(clean, candidates, (est.LOGISTIC,)).models[est.LOGISTIC]
    finally:
        clean.unpersist()


def rank_from_raw(
    spark: SparkSession, root: str, on_date: str = RANK_DATE, top: int = TOP, min_priority: float = MIN_PRIORITY, out_dir: str | None = None
) -> DataFrame:
    """Job: rank every registered pond for ``on_date`` from the landed tables, with what was known at the end of that day.

    Builds the features of all observations and of each pond on the date,
    trains the logistic model on the labelled ones and scores the ponds.
    ``out_dir`` gets ``model`` (with scaler and feature order) and ``ranking``,
    which is returned; ``listed`` marks the ponds to sample.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    day = dt.date.fromisoformat(on_date)
    warn_if_future(day)
    out_dir = out_dir or scratch_path(spark, "raw-ranking")
    features = join_path(out_dir, "features")
    assemble_features(spark, root, out_dir, day, with_all_ponds=True).write.mode("errorifexists").parquet(features)
    rows = spark.read.parquet(features)
    model = train_on_observations(rows)
    model.save(join_path(out_dir, "model"))
    scores = est.score(model, rows.where(F.col("date") == F.lit(day)), "p_toxin").select("pond_id", "p_toxin")
    ponds = read_table(spark, root, "pond_sites").select("pond_id", "latitude", "longitude", "area_m2").join(scores, "pond_id")
    scored = ponds.withColumn("priority_score", risk.priority_score(F.col("p_toxin"), finite_or_null("area_m2")))
    ranked = numbered(scored, [F.col("priority_score").desc(), F.col("pond_id").asc()])
    listed = (F.col("rank") <= top) & (F.col("priority_score") >= 100.0 * min_priority)
    path = join_path(out_dir, "ranking")
    ranked.withColumn("listed", listed).select(*COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
