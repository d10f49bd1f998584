"""Jobs without a SQL statement, checked against plain-Python brute force over the test tables."""

import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from tarnwatch.plans import eda, features, quality
from tarnwatch.sources import chemistry, visits
from tarnwatch.sources.catalog import read_table
from tarnwatch.sources.features import feature_table

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
CODES = {"00060": "streamflow", "00065": "gauge_height", "00010": "temperature", "00400": "ph", "00300": "dissolved_oxygen", "63680": "turbidity"}


def parse_rdb(text):
    """Line-by-line reading of a daily-value file, every header block honoured."""
    out = []
    header, skip_format = None, False
    for line in text.replace("\r", "").split("\n"):
        if line.startswith("agency_cd") and "site_no" in line:
            header, skip_format = line.split("\t"), True
            continue
        if header is None or line.startswith("#") or line == "":
            continue
        if skip_format:
            skip_format = False
            continue
        fields = line.split("\t")
        row = {h: (fields[i] if i < len(fields) else None) for i, h in enumerate(header)}
        for h in header:
            if not h.endswith("_00003"):
                continue
            value, date = row.get(h), row.get("datetime")
            if value is None or not NUMBER.match(value.strip()) or date is None:
                continue
            try:
                day = dt.date.fromisoformat(date) if len(date) == 10 else None
            except ValueError:
                day = None
            if day is None or row.get("site_no") is None:
                continue
            code = h[: -len("_00003")].rsplit("_", 1)[-1]
            out.append((row["site_no"], day, code, float(value.strip())))
    return out


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_ingest_chemistry_writes_the_clean_table(spark, data_dir, tmp_path, table_set):
    folder = os.path.join(data_dir, table_set)
    out = chemistry.ingest_chemistry(spark, folder, str(tmp_path / "chem"))
    assert out.columns == list(chemistry.CLEAN_COLUMNS)
    assert_same_rows(out.drop("ingested_at"), duck(folder), chemistry.CLEAN_CHEMISTRY_SQL)
    assert os.path.isdir(tmp_path / "chem" / "quarantine")
    assert any(p.startswith("year=") for p in os.listdir(tmp_path / "chem" / "clean"))


def test_manifest_describes_the_written_table(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    m = chemistry.write_manifest(spark, folder, str(tmp_path / "m")).first()
    assert m.n_records == chemistry.chemistry(spark, folder).count()
    assert m.columns == list(chemistry.CLEAN_COLUMNS) and m.format == "parquet" and m.ingestion_source == "WQP"
    with pytest.raises(ValueError):
        chemistry.write_manifest(spark, folder, str(tmp_path / "bad"), fmt="feather")
    assert not os.path.exists(tmp_path / "bad")


def test_filter_rejects_bad_requests_before_reading(spark):
    with pytest.raises(ValueError):
        chemistry.filter_chemistry_request(spark, "/nonexistent", start="2022-09-30", end="2022-04-01")
    with pytest.raises(ValueError):
        chemistry.filter_chemistry_request(spark, "/nonexistent", bbox=(-73.0, 38.0, -74.0, 39.0))
    with pytest.raises(ValueError):
        chemistry.filter_chemistry_request(spark, "/nonexistent", start="2022/04/01")


def test_pond_history_numbers_rows_by_date(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = eda.pond_history(spark, folder).collect()
    want = [r for r in feature_table(spark, folder).collect() if r.pond_id == "NP000000000"]
    assert sorted(r.seq for r in rows) == list(range(1, len(want) + 1))
    ordered = sorted(rows, key=lambda r: r.seq)
    assert [r.date for r in ordered] == sorted(r.date for r in want)


def test_approx_pairwise_distance_within_two_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = eda.pairwise_distance_stats(spark, folder).first()
    approx = eda.approx_pairwise_distance(spark, folder).first()
    assert (approx.n_ponds, approx.n_pairs) == (exact.n_ponds, exact.n_pairs)
    assert abs(approx.mean_distance_km - exact.mean_distance_km) <= 0.02 * exact.mean_distance_km
    assert math.isclose(approx.min_distance_km, exact.min_distance_km, rel_tol=1e-12)


def test_validate_features_writes_cleaned_table(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    report = quality.validate_features(spark, folder, str(tmp_path / "v")).collect()
    dropped = {r.column for r in report if r.dropped}
    assert "eDNA_mcy_rel_abund" in dropped
    written = spark.read.parquet(str(tmp_path / "v" / "features"))
    assert not dropped & set(written.columns)
    assert written.where("abs(turbidity_latest) = double('inf')").count() == 0


def test_build_features_has_one_row_per_observation(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    table = features.build_features(spark, folder, str(tmp_path / "f"))
    panel = features.visits.panel(spark, folder)
    assert table.count() == panel.count()
    assert table.select("pond_id", "date").distinct().count() == panel.count()
    for c in ("day_of_year", "ndvi_mean_14d", "chlorophyll_proxy_14d", "phosphate_mean_7d", "phosphate_latest", "agriculture_pct", "high_chlor_days_30d", "flow_nearest_station_mean_7d"):
        assert c in table.columns
    # Gene flags without measurements are constant, so validation drops them.
    assert "edna_sxt_detected" not in table.columns
    # Each pond's rows lie together in the files, and in order of their dates.
    files = table.groupBy(F.input_file_name().alias("file")).agg(F.min(F.struct("pond_id", "date")).alias("first"), F.max(F.struct("pond_id", "date")).alias("last"))
    spans = sorted((tuple(r["first"]), tuple(r["last"])) for r in files.collect())
    assert all(before[1] < after[0] for before, after in zip(spans, spans[1:]))


def test_feature_csv_round_trip(spark, data_dir, tmp_path):
    from tarnwatch.sources.features import read_feature_csv

    folder = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(os.path.join(folder, "feature_rows.parquet"))
    raw.write.option("header", True).csv(str(tmp_path / "export"))
    from_csv = read_feature_csv(spark, str(tmp_path / "export"))
    typed = feature_table(spark, folder)
    assert from_csv.schema == typed.schema
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(from_csv.collect(), key=key) == sorted(typed.collect(), key=key)


def test_trailing_lookup_fills_days_without_readings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {(r.pond_id, r.date): r.ndvi_mean_14d for r in features.rolling_ndvi(spark, folder).collect()}
    trailing = {(r.pond_id, r.date): r.ndvi_mean_14d for r in features.rolling_ndvi(spark, folder, lookup="trailing").collect()}
    assert exact.keys() == trailing.keys()
    # Where a same-day reading exists both lookups agree; elsewhere trailing may find earlier readings.
    for k, v in exact.items():
        if v is not None:
            assert math.isclose(trailing[k], v, rel_tol=1e-12)
    assert sum(v is not None for v in trailing.values()) > sum(v is not None for v in exact.values())


def test_forward_fill_can_skip_missing_values(spark):
    rows = [(d, p, n) for d, p, n in [
        (dt.date(2024, 1, 1), 1.0, 5.0),
        (dt.date(2024, 1, 3), None, 6.0),
        (dt.date(2024, 1, 5), 2.0, None),
    ]]
    pivot = spark.createDataFrame(rows, "date date, phosphate double, nitrate double")
    plain = {r.date: (r.phosphate_latest, r.nitrate_latest) for r in features.carried_forward_nutrients(pivot).collect()}
    skip = {r.date: (r.phosphate_latest, r.nitrate_latest) for r in features.carried_forward_nutrients(pivot, skip_nulls=True).collect()}
    assert plain[dt.date(2024, 1, 4)] == (None, 6.0) and skip[dt.date(2024, 1, 4)] == (1.0, 6.0)
    assert plain[dt.date(2024, 1, 5)] == (2.0, None) and skip[dt.date(2024, 1, 5)] == (2.0, 6.0)
    assert sorted(skip) == [dt.date(2024, 1, d) for d in range(1, 6)]


def test_station_nutrients_in_the_feature_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ins = {
        "obs": visits.panel(spark, folder),
        "chemistry_clean": chemistry.chemistry(spark, folder),
        "ponds": read_table(spark, folder, "pond_sites"),
    }
    base = features.assemble_base(**ins, nutrients="station").collect()
    assert len(base) == ins["obs"].count()
    links = {r.pond_id: r.nearest_station_id for r in features.link_ponds_to_stations(ins["ponds"], features.chemistry_stations(ins["chemistry_clean"])).collect()}
    pivot = features.pivot_chemistry(ins["chemistry_clean"]).collect()
    for r in base:
        station = links.get(r.pond_id)
        vals = [p.phosphate for p in pivot if p.station_id == station and p.phosphate is not None and 0 <= (r.date - p.date).days < 30]
        want = sum(vals) / len(vals) if vals else None
        assert (want is None and r.phosphate_mean_30d is None) or math.isclose(want, r.phosphate_mean_30d, rel_tol=1e-9)
