"""Model preparation, splits, fitting, calibration and scoring laws."""

import math
import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tarnwatch.functions import risk
from tarnwatch.models import estimators as est
from tarnwatch.models import splits
from tarnwatch.plans import training
from tarnwatch.sources.features import feature_table


def planted(spark, n=400, seed=1):
    """Made-up rows: the label depends on x1 and x2, x3 is noise."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * np.array([1.0, 5.0, 2.0]) + np.array([0.0, 10.0, -3.0])
    logit = 1.5 * (x[:, 0]) - 0.4 * (x[:, 1] - 10.0) - 0.5
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(f"p{i % 37}", float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "pond_id string, x1 double, x2 double, x3 double, y int"), x, y


def numpy_logistic(x, y):
    """Newton's method on 1/2 |beta|^2 + sum w_i logloss_i with balanced weights and z-scored x."""
    mu, sd = x.mean(axis=0), x.std(axis=0)
    z = np.hstack([np.ones((len(x), 1)), (x - mu) / sd])
    n1 = y.sum()
    w = np.where(y == 1, len(y) / (2.0 * n1), len(y) / (2.0 * (len(y) - n1)))
    beta = np.zeros(z.shape[1])
    pen = np.eye(z.shape[1])
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ beta))
        grad = z.T @ (w * (p - y)) + pen @ beta
        hess = (z * (w * p * (1 - p))[:, None]).T @ z + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_logistic_matches_the_objective_optimum(spark):
    df, x, y = planted(spark)
    feats = ["x1", "x2", "x3"]
    model = est.fit_logistic(df, feats, {f: 0.0 for f in feats}, "y")
    want = numpy_logistic(x, y)
    got = np.concatenate([[model.estimator.intercept], model.estimator.coefficients.toArray()])
    assert np.allclose(got, want, rtol=1e-4, atol=1e-6)
    # The JVM expression used for scoring equals the fitted pipeline.
    scored = est.score(model, df, "p").select("x1", "x2", "x3", "p")
    inputs = {c: model.scaler.column(c) for c in feats}
    diff = scored.select(F.max(F.abs(F.col("p") - model.linear_probability(inputs)))).first()[0]
    assert diff < 1e-12


def test_forest_importances_favour_the_signal(spark):
    df, _x, _y = planted(spark)
    model = est.fit_forest(df, ["x1", "x2", "x3"], {"x1": 0.0, "x2": 0.0, "x3": 0.0}, "y", num_trees=30, max_depth=5)
    imp = model.importances
    assert all(v >= 0 for v in imp.values())
    assert math.isclose(sum(imp.values()), 1.0, rel_tol=1e-9)
    assert imp["x3"] < max(imp["x1"], imp["x2"])


def test_isotonic_calibration_laws(spark):
    df, _x, y = planted(spark)
    feats = ["x1", "x2", "x3"]
    base = est.fit_logistic(df, feats, {f: 0.0 for f in feats}, "y")
    cal = est.fit_calibrated(base, df, "y", 3, 42)
    out = cal.transform(df, "c").select("c").collect()
    values = [r.c for r in out]
    assert all(0.0 <= v <= 1.0 for v in values)
    assert abs(sum(values) / len(values) - y.mean()) <= 0.02
    for _fold_model, iso in cal.folds:
        assert list(iso.boundaries.toArray()) == sorted(iso.boundaries.toArray())
        preds = list(iso.predictions.toArray())
        assert preds == sorted(preds)


def test_stratified_split_and_folds_have_exact_sizes(spark):
    df, _x, y = planted(spark)
    counts = {int(c): int((y == c).sum()) for c in (0, 1)}
    split = splits.stratified_split(df, "y", 0.2, 7)
    got = {(r.y, r.split): r["count"] for r in split.groupBy("y", "split").count().collect()}
    for c, m in counts.items():
        assert got[(c, "test")] == math.floor(0.2 * m)
        assert got[(c, "train")] == m - math.floor(0.2 * m)
    folds = splits.stratified_folds(df, "y", 3, 7).groupBy("y", "fold").count().collect()
    for c, m in counts.items():
        sizes = sorted(r["count"] for r in folds if r.y == c)
        assert sum(sizes) == m and sizes[-1] - sizes[0] <= 1


def test_spatial_split_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = training.spatial_split(spark, folder)
    rows = out.collect()
    assert len(rows) == feature_table(spark, folder).count()
    by_cluster, by_pond = {}, {}
    for r in rows:
        by_cluster.setdefault(r.cluster, set()).add(r.split)
        by_pond.setdefault(r.pond_id, set()).add(r.split)
    assert all(len(s) == 1 for s in by_cluster.values())
    assert all(len(s) == 1 for s in by_pond.values())
    assert {r.split for r in rows} == {"train", "test"}


def test_cluster_centres_are_means_of_their_ponds(spark, data_dir):
    clusters = training.spatial_clusters(spark, os.path.join(data_dir, "sf0.001")).collect()
    pts = np.array([(r.lat, r.lon) for r in clusters])
    labels = np.array([r.cluster for r in clusters])
    centres = {c: pts[labels == c].mean(axis=0) for c in set(labels)}
    for p, c in zip(pts, labels):
        nearest = min(centres, key=lambda k: np.sum((p - centres[k]) ** 2))
        assert np.sum((p - centres[c]) ** 2) <= np.sum((p - centres[nearest]) ** 2) + 1e-12


def test_many_clusters_are_found_without_comparing_all_ponds_with_all_centres(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # A crowded corner, a sparse area, one far pond and ponds that share a place.
    xy = np.vstack([rng.normal(40, 0.001, (60, 2)), rng.uniform(38, 42, (60, 2)), [[60.0, -60.0]], np.repeat([[39.0, 39.5]], 9, axis=0)])
    points = spark.createDataFrame([(f"p{i}", float(a), float(b)) for i, (a, b) in enumerate(xy)], "pond_id string, lat double, lon double")
    monkeypatch.setattr(splits, "COMPARED_CENTRES", 10)
    monkeypatch.setattr(splits, "KMeans", None)
    found = splits.spatial_clusters(points).toPandas()
    assert sorted(found["pond_id"]) == sorted(f"p{i}" for i in range(len(xy)))
    assert found["cluster"].between(0, 38).all() and found["cluster"].nunique() > 30
    centres = found.groupby("cluster")[["lat", "lon"]].mean()
    places = found[["lat", "lon"]].to_numpy()
    away = np.linalg.norm(places[:, None] - centres.to_numpy()[None], axis=2)
    own = np.linalg.norm(places - centres.loc[found["cluster"]].to_numpy(), axis=1)
    assert (own <= away.min(axis=1) + 1e-6).all()


def test_forest_partitions_do_not_grow_with_every_row():
    assert [est.forest_partitions(n) for n in (0, 5_000, 25_250, 2_500_000, 15_000_000)] == [1, 1, 6, 24, 30]


def test_rows_alike_follow_each_other_in_large_forests(spark, monkeypatch):
    df, _x, _y = planted(spark)
    middles = {"x1": 0.0, "x2": 10.0}

    def dealt():
        ordered = est.in_fixed_order(df, middles)
        return ordered.columns, [tuple(r) for r in ordered.collect()]

    columns, by_hash = dealt()
    monkeypatch.setattr(est, "LARGE_FOREST", 10)
    assert dealt()[0] == columns == df.columns
    alike = dealt()[1]
    sides = [(x1 > 0.0, x2 > 10.0) for _pond, x1, x2, _x3, _y in alike]
    assert sorted(alike) == sorted(by_hash)
    assert sides == sorted(sides) and len(set(sides)) == 4
    assert dealt()[1] == alike


def test_large_forests_take_turns(spark, monkeypatch):
    df, _x, _y = planted(spark, n=40)
    growing, most, guard = [], [], threading.Lock()

    def fit(_data):
        with guard:
            growing.append(1)
            most.append(len(growing))
        time.sleep(1)
        growing.pop()
        return SimpleNamespace(featureImportances=Vectors.dense(1.0))

    monkeypatch.setattr(est, "LARGE_FOREST", 10, raising=False)
    monkeypatch.setattr(est, "RandomForestClassifier", lambda **_settings: SimpleNamespace(fit=fit))
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda seed: est.fit_forest(df, ["x1"], {"x1": 0.0}, "y", seed), range(3)))
    assert most == [1, 1, 1]


def test_clusters_read_the_rows_behind_the_ponds_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def place(i):
        read.add(1)
        return float(i * i % 17)

    points = spark.range(0, 60, 1, 2).select(F.col("id").cast("string").alias("pond_id"), place("id").alias("lat"), F.col("id").cast("double").alias("lon"))
    assert splits.spatial_clusters(points.repartition(2)).count() == 60
    assert read.value <= 2 * 60


def test_calibrated_models_share_their_folds(spark, monkeypatch):
    df, _x, _y = planted(spark, n=60)
    rows = df.select("pond_id", F.lit("2024-05-01").cast("date").alias("date"), "x1", "x2", F.col("y").alias(training.LABEL))
    dealt = []
    monkeypatch.setattr(est, "stratified_folds", lambda *a: dealt.append(1) or splits.stratified_folds(*a))
    forest = est.fit_forest
    monkeypatch.setattr(est, "fit_forest", lambda *a: forest(*a[:4], num_trees=3, max_depth=2))
    fitted = training.fit_models(rows, ["x1", "x2"], calibrate=True)
    assert set(fitted.calibrated) == {"logistic", "random_forest"}
    assert len(dealt) == 1


def test_reloaded_model_scores_in_the_same_pass(spark, tmp_path, capsys):
    df, _x, _y = planted(spark, n=60)
    model = est.fit_logistic(df, ["x1", "x2"], {"x1": 0.0, "x2": 0.0}, "y")
    model.save(str(tmp_path / "model"))
    both = training.live_and_reloaded(model, est.load_pipeline(str(tmp_path / "model")), df)
    assert both.where("_p_live = _p_back").count() == 60
    both.explain()
    assert "Join" not in capsys.readouterr().out


def test_model_roundtrip_gives_identical_predictions(spark, data_dir):
    out = training.model_roundtrip(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert {r.model for r in out} == {"logistic", "random_forest"}
    assert all(r.max_abs_diff == 0.0 and r.n_rows > 0 and r.n_features > 0 for r in out)


def test_risk_formulas_on_edges(spark):
    df = spark.createDataFrame([(0.7, None), (0.4, 0.0), (0.95, 50000.0), (None, 10.0)], "p double, a double")
    got = df.select(
        risk.priority_score("p", "a").alias("s"), risk.risk_tier("p").alias("t"), risk.risk_band("p").alias("b")
    ).collect()
    assert [r.t for r in got] == ["high", "medium", "high", None]
    assert [r.b for r in got] == ["medium", "medium", "high", None]
    assert math.isclose(got[0].s, 70.0) and math.isclose(got[1].s, 40.0) and got[2].s == 100.0 and got[3].s is None


def test_forest_ranks_a_water_quality_driver_in_its_top_three(spark, data_dir):
    rows = training.train_random_forest(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert math.isclose(sum(r.importance for r in rows), 1.0, rel_tol=1e-9)
    top = [r.feature for r in sorted(rows, key=lambda r: (-r.importance, r.feature))[:3]]
    assert {"chlorophyll_proxy_14d", "phosphate_mean_7d", "nitrate_mean_7d"} & set(top)
