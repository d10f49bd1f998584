"""Landed files with odd headers, several snapshots, broken sensors, saved models and large partitions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarnwatch.functions.geo import validate_bbox
from tarnwatch.functions.parsing import parse_number
from tarnwatch.sources.chemistry import read_result_files, validate_date_range
from tarnwatch.sources.sinks import write_table
from tarnwatch.sources.visits import visits_panel

HEADER = [
    "ResultIdentifier", "MonitoringLocationIdentifier", "ActivityStartDate", "ActivityStartTime/Time", "CharacteristicName",
    "ResultMeasureValue", "ResultMeasure/MeasureUnitCode", "LatitudeMeasure", "LongitudeMeasure",
]


def test_result_files_with_odd_headers_line_up(spark, tmp_path):
    values = dict(zip(HEADER, ["R1", "S1", "2024-07-01", "10:00", "pH", "7", "std", "40.1", "-74.2"], strict=True))
    wide = [f"Extra{k}" for k in range(300)]
    # Made-up files: an empty header cell, the same name in another folder with another order, and 300 more columns.
    for folder, header in (("x", ["", *HEADER]), ("y", HEADER[::-1]), ("z", wide + HEADER)):
        os.makedirs(tmp_path / folder)
        row = [values.get(h, "other").replace("R1", f"R-{folder}") for h in header]
        (tmp_path / folder / "result 1.csv").write_text(",".join(header) + "\n" + ",".join(row) + "\n")
    raw = read_result_files(spark, [str(tmp_path / f) for f in "xyz"])
    got = {r.ResultIdentifier: (r.CharacteristicName, r.ResultMeasureValue, r.LongitudeMeasure) for r in raw.collect()}
    assert got == {f"R-{f}": ("pH", "7", "-74.2") for f in "xyz"}


@pytest.mark.parametrize("day", ["20220401", "2022-W39-5", "2022-4-1", None])
def test_only_full_iso_dates_are_taken(day):
    with pytest.raises((ValueError, TypeError)):
        validate_date_range(day, "2022-12-31")


@pytest.mark.parametrize("box", [(1, 1, 1, 2), (-181, 0, 1, 1), (0, 5, 1, 4), (0, 0, 1, 91), (float("nan"), 0, 1, 1), (0, 0, 1)])
def test_boxes_without_an_area_are_errors(box):
    with pytest.raises(ValueError):
        validate_bbox(box)


def test_numbers_between_any_white_space(spark):
    rows = spark.createDataFrame([("\t1.5\r\n",), (" 2 ",), ("1 5",)], "t string")
    assert [r[0] for r in rows.select(parse_number("t")).collect()] == [1.5, 2.0, None]


def test_a_large_partition_value_is_written_by_several_tasks(spark, tmp_path):
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.lit(2024).alias("year"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
        write_table(rows, str(tmp_path / "out"), partition_by=["year"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len([f for f in os.listdir(tmp_path / "out" / "year=2024") if f.endswith(".parquet")]) > 1
