"""Every query with a DuckDB statement of its result returns exactly those rows."""

import os

import pytest

from compare import assert_same_rows, duck
from tarnwatch.plans import features, quality
from tarnwatch.sources import chemistry, visits
from tarnwatch.sources import features as export


def test_validation_report_matches_reference_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    report = quality.validation_report(export.feature_table(spark, folder))
    assert_same_rows(report, duck(folder), quality.VALIDATE_FEATURES_SQL)
