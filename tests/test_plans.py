"""Physical plans: JVM-side expressions, partitioned windows, pruned and filtered scans."""

import os

import pytest
from tarnwatch.plans import features, monitoring
from tarnwatch.sources import chemistry


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# The all-pairs distance statistics reduce block pairs with NumPy by design.
PANDAS_KERNELS = {"pairwise_distance_stats"}


@pytest.mark.parametrize("query", [features.asof_nearest, features.rolling_ndvi, features.ndvi_anomaly, features.high_chlorophyll_count, features.ndvi_trend])
def test_per_pond_windows_are_partitioned(spark, data_dir, query):
    plan = plan_of(query(spark, os.path.join(data_dir, "sf0.001")))
    assert "Window" in plan
    assert "SinglePartition" not in plan


def test_cleaning_chemistry_reads_only_the_columns_in_use(spark, data_dir):
    plan = plan_of(chemistry.chemistry(spark, os.path.join(data_dir, "sf0.001")).select("station_id", "value"))
    assert "ResultMeasureValue" in plan
    for unused in ("ActivityStartTime_Time", "ResultMeasure_MeasureUnitCode", "source_file"):
        assert unused not in plan


def test_pooled_nutrients_scan_the_results_once(spark, data_dir):
    plan = plan_of(features.rolling_nutrients(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("FileScan parquet [ResultIdentifier") == 1


def test_station_nutrients_clean_the_results_once(spark, data_dir):
    plan = plan_of(features.station_nutrients(spark, os.path.join(data_dir, "sf0.001")))
    assert "station-results" in plan
    assert "ResultIdentifier" not in plan


def test_trends_shuffle_results_monthly_values_and_series(spark, data_dir):
    plan = plan_of(monitoring.water_quality_trends(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 3
