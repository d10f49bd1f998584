"""Run one job from the command line, e.g. with spark-submit.

    spark-submit --master yarn -m tarnwatch rank_ponds s3://bucket/landed --out s3://bucket/rankings

(or ``python -m tarnwatch ...`` locally).  The job's result is written to
``--out`` as Parquet (or CSV with ``--format csv``); without ``--out`` the
first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from tarnwatch.plans import eda, evaluation, explain, features, intake, monitoring, operations, point_in_time, quality, scoring, training, validation
from tarnwatch.session import cluster_settings
from tarnwatch.sources import chemistry, gauge, satellite, visits
from tarnwatch.sources.sinks import write_table

JOBS = {
    "ingest_chemistry": chemistry.ingest_chemistry,
    "ingest_gauge_daily": gauge.ingest_gauge_daily,
    "ingest_gauge_sites": gauge.gauge_stations,
    "ingest_visits": visits.ingest_visits,
    "satellite_series": satellite.satellite_series,
    "build_features": features.build_features,
    "validate_features": quality.validate_features,
    "dataset_overview": quality.dataset_overview,
    "preprocessing_advice": quality.preprocessing_advice,
    "train_and_compare": training.train_and_compare,
    "metrics_by_version": evaluation.metrics_by_version,
    "rank_ponds": scoring.rank_ponds,
    "rank_from_raw": operations.rank_from_raw,
    "spatial_cv": validation.spatial_cv,
    "ranking_backtest": validation.ranking_backtest,
    "predict_risk": scoring.predict_risk,
    "explain_prediction": explain.explain_prediction,
    "water_quality_trends": monitoring.water_quality_trends,
    "warning_lead": monitoring.warning_lead,
    "bloom_spread": monitoring.bloom_spread,
    "bloom_frequency": monitoring.bloom_frequency,
    "point_in_time_features": point_in_time.point_in_time_features,
    "export_rankings": scoring.export_rankings,
    "nearest_station": features.nearest_station,
    "pond_profile": eda.pond_profile,
    "chemistry_rejects": intake.chemistry_rejects,
    "scene_usability": intake.scene_usability,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tarnwatch", description="Run a tarnwatch job over a folder of landed tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--date", default=dt.date.today().isoformat(), help="rank_ponds, rank_from_raw: the day to rank for; today by default")
    parser.add_argument("--top", type=int, default=scoring.TOP, help="rank_ponds, rank_from_raw: how many ponds to list")
    parser.add_argument("--min-priority", type=float, default=scoring.MIN_PRIORITY, help="rank_ponds, rank_from_raw: the lowest priority to list, 0 to 1")
    parser.add_argument("--model", help="rank_ponds, predict_risk: folder of a saved model, instead of training one")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"tarnwatch-{args.job}")
    for key, value in cluster_settings().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    options = {}
    if args.job in ("rank_ponds", "predict_risk"):
        options["model_dir"] = args.model
    if args.job in ("rank_ponds", "rank_from_raw"):
        options |= {"on_date": args.date, "top": args.top, "min_priority": args.min_priority}
    result = JOBS[args.job](spark, args.tables, **options)
    if args.out:
        write_table(result, args.out, args.format)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
