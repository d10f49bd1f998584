"""Results of training and quality queries, worked out again with pandas from the same rows."""

import os

import numpy as np
import pytest

from tarnwatch.plans import intake, quality, training
from tarnwatch.sources.features import LABEL, feature_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def medians(spark, root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("training") / "out")
    return {r.feature: r for r in training.prepare_training_data(spark, root, out).collect()}, out


def test_training_table_is_filled_with_medians(spark, root, medians):
    found, out = medians
    rows = training.labelled_table(spark, root).toPandas()
    for name, row in found.items():
        assert row.kept == (row.median is not None)
        np.testing.assert_allclose(np.nan if row.median is None else row.median, rows[name].astype(float).median())
    written = spark.read.parquet(os.path.join(out, "training")).toPandas()
    assert len(written) == len(rows)
    assert not written[[c for c, r in found.items() if r.kept]].isna().any(axis=None)


def test_scales_and_class_weights(spark, root, medians):
    rows = training.labelled_table(spark, root).toPandas()
    for r in training.standard_scale(spark, root).collect():
        filled = rows[r.feature].astype(float).fillna(medians[0][r.feature].median)
        np.testing.assert_allclose([r.mean, r.scale], [filled.mean(), filled.std(ddof=0) or 1.0], rtol=1e-9)
    counts = rows[LABEL].value_counts()
    weights = {r[LABEL]: (r.n_class, r.weight) for r in training.class_weights(spark, root).collect()}
    assert weights == {k: (n, pytest.approx(len(rows) / (2 * n))) for k, n in counts.items()}


def test_preprocessing_advice_follows_the_table(spark, root):
    rows = feature_table(spark, root).toPandas()
    finite = rows.replace([np.inf, -np.inf], np.nan)
    outliers = {r.column: r.outlier_share for r in quality.iqr_outliers(spark, root).collect()}
    spans = (finite[list(outliers)].max() - finite[list(outliers)].min()).dropna().astype(float)
    expected = {
        "high_missing": (rows.isna().mean().max(), 0.10),
        "outliers": (max(s for s in outliers.values() if s is not None), 0.05),
        "scale": (spans.max() / spans[spans > 0].min(), 100),
    }
    advice = {r.rule: r for r in quality.preprocessing_advice(spark, root).collect()}
    for rule, (value, limit) in expected.items():
        assert advice[rule].value == pytest.approx(value)
        assert advice[rule].fired == (value > limit)
    positive = rows[LABEL].mean()
    assert advice["imbalance"].value == pytest.approx(positive)
    assert advice["imbalance"].fired == (not 0.2 <= positive <= 0.8)


def test_rejected_results_are_counted_by_file_and_reason(spark, root, tmp_path):
    landed = spark.read.parquet(os.path.join(root, "wq_results.parquet"))
    good = {
        "ActivityStartDate": "2024-07-01", "ResultMeasureValue": "7", "LatitudeMeasure": "40.1", "LongitudeMeasure": "-74.2",
        "CharacteristicName": "pH",
    }
    # Made-up faults, one a row.
    faults = [
        ("a", {}), ("a", {"ActivityStartDate": "soon"}), ("a", {"ActivityStartDate": None}), ("b", {"ResultMeasureValue": "low"}),
        ("b", {"LatitudeMeasure": ""}), ("b", {"CharacteristicName": "Colour"}),
    ]
    base = landed.first().asDict()
    rows = [base | good | fault | {"ResultIdentifier": f"R{k}", "source_file": file} for k, (file, fault) in enumerate(faults)]
    spark.createDataFrame([tuple(r[c] for c in landed.columns) for r in rows], landed.schema).write.parquet(
        str(tmp_path / "wq_results.parquet")
    )
    found = {(r.source_file, r.reject_reason): r.n_rows for r in intake.chemistry_rejects(spark, str(tmp_path)).collect()}
    assert found == {
        ("a", "bad_date"): 2, ("b", "bad_value"): 1, ("b", "bad_coordinates"): 1, ("b", "unrecognised_parameter"): 1,
    }


def test_importances_are_ranked_and_the_best_model_shows_its_own(spark, root):
    ranked = training.feature_importance(spark, root).orderBy("model", "rank").collect()
    by_model = {m: [r for r in ranked if r.model == m] for m in {r.model for r in ranked}}
    assert set(by_model) == {"logistic", "random_forest"}
    for rows in by_model.values():
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)
    best = training.best_model(spark, root).orderBy("rank").collect()
    assert [r.feature for r in best] == [r.feature for r in by_model[best[0].model][:10]]
