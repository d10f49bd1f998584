"""Operators checked against brute force on small inputs the tests build.

All rows here are made up for the tests.
"""

import datetime as dt
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnwatch.functions.chemistry import standardize_parameter
from tarnwatch.functions.parsing import parse_iso_date, parse_number, parse_visit_date
from tarnwatch.operators import quantiles as quantile_steps
from tarnwatch.operators.quantiles import quantiles
from tarnwatch.operators.ranking import rank_within_groups, seeded_hash
from tarnwatch.operators.spatial import _nearest_candidates, closest_pair_distance, nearest_within_degrees, pair_distance_stats, within_radius
from tarnwatch.plans.eda import approx_mean_distance, equal_width_histogram
from tarnwatch.sources.chemistry import chunk_spans


def d(s):
    return dt.date.fromisoformat(s)


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371000.0 * math.asin(min(math.sqrt(a), 1.0))


def test_within_radius_equals_brute_force(spark):
    rng = random.Random(7)
    centres = [(f"c{i}", 40 + rng.uniform(-0.01, 0.01), -74 + rng.uniform(-0.01, 0.01)) for i in range(15)]
    points = [(i, 40 + rng.uniform(-0.012, 0.012), -74 + rng.uniform(-0.012, 0.012)) for i in range(600)]
    c = spark.createDataFrame(centres, "cid string, latitude double, longitude double")
    p = spark.createDataFrame(points, "pid int, lat double, lon double")
    got = {(r.cid, r.pid) for r in within_radius(c, p, 300.0).collect()}
    want = {(cid, pid) for cid, la, lo in centres for pid, pla, plo in points if haversine(la, lo, pla, plo) <= 300.0}
    assert got == want


def test_nearest_within_degrees_breaks_ties_by_id(spark):
    ponds = spark.createDataFrame([("p1", 40.0, -74.0), ("p2", 45.0, -60.0)], "pond_id string, latitude double, longitude double")
    # s1 and s0 are equally far from p1; s0 wins by id.  Nothing lies within 50 km of p2.
    stations = spark.createDataFrame(
        [("s1", 40.1, -74.0), ("s0", 39.9, -74.0), ("s2", 40.3, -74.0)], "sid string, slat double, slon double"
    )
    got = nearest_within_degrees(ponds, stations, 50.0, "pond_id", "sid", "latitude", "longitude", "slat", "slon", []).collect()
    assert [(r.pond_id, r.sid) for r in got] == [("p1", "s0")]
    assert math.isclose(got[0].distance_km, 11.1, rel_tol=1e-9)


def test_pair_distance_stats_and_closest_pair(spark):
    rng = random.Random(11)
    pts = [(rng.uniform(0, 1), rng.uniform(0, 1)) for _ in range(120)]
    df = spark.createDataFrame(pts, "x double, y double")
    dists = [math.dist(a, b) for i, a in enumerate(pts) for b in pts[i + 1 :]]
    row = pair_distance_stats(df, "x", "y", block_rows=16).first()
    assert math.isclose(row.sum_d / row.n_pairs, sum(dists) / len(dists), rel_tol=1e-9)
    assert math.isclose(row.min_d, min(dists), rel_tol=1e-9)
    assert math.isclose(closest_pair_distance(df, "x", "y", 0.001), min(dists), rel_tol=1e-9)
    est, _bound = approx_mean_distance(df, "x", "y", 0.02)
    assert abs(est - sum(dists) / len(dists)) <= 0.02 * sum(dists) / len(dists)


@pytest.mark.parametrize("max_bracket", [5, 2_000_000])
def test_quantiles_equal_numpy_linear(spark, max_bracket):
    rng = np.random.default_rng(5)
    xs = rng.normal(size=500).round(2)
    ys = np.array([1.0, 2.0, 3.0, 10.0])
    rows = [(float(x), float(ys[i]) if i < len(ys) else None, None) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    q = quantiles(df, ["x", "y", "z"], [0.25, 0.5, 0.8], max_bracket=max_bracket, accuracy=100)
    for p in (0.25, 0.5, 0.8):
        assert math.isclose(q[("x", p)], float(np.quantile(xs, p)), abs_tol=1e-12)
        assert math.isclose(q[("y", p)], float(np.quantile(ys, p)), abs_tol=1e-12)
        assert q[("z", p)] is None
    assert q[("y", 0.5)] == 2.5


def test_quantile_jobs_do_not_grow_with_the_columns(spark):
    rng = np.random.default_rng(6)
    df = spark.createDataFrame(rng.normal(size=(400, 6)).tolist(), ", ".join(f"c{k} double" for k in range(6)))
    jobs = []
    for cols in (df.columns[:1], df.columns):
        group = f"quantiles of {len(cols)}"
        spark.sparkContext.setJobGroup(group, group)
        quantiles(df, cols, [0.1, 0.5, 0.9], max_bracket=20, accuracy=100)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0] + 6


def test_quantiles_of_one_column_share_a_sketch(spark, monkeypatch):
    df = spark.range(1000).selectExpr("cast(id AS double) AS v")
    sketches = []
    approx = F.percentile_approx
    monkeypatch.setattr(F, "percentile_approx", lambda *args: sketches.append(args) or approx(*args))
    q = quantiles(df, ["v"], [0.25, 0.5, 0.75], max_bracket=400, accuracy=100)
    assert q == {("v", 0.25): 249.75, ("v", 0.5): 499.5, ("v", 0.75): 749.25}
    assert len(sketches) == 1


def test_long_columns_are_narrowed_before_values_are_ranked(spark, monkeypatch):
    n = 150_000
    df = spark.range(n).select((F.pmod(F.col("id") * 7919, F.lit(n)) / 3.0).alias("v"))
    ranked = []
    rank = quantile_steps._rank_in_brackets
    monkeypatch.setattr(quantile_steps, "_rank_in_brackets", lambda numbers, items: ranked.extend(items) or rank(numbers, items))
    q = quantiles(df, ["v"], [0.1, 0.5])
    values = np.arange(n) / 3.0
    assert [q[("v", p)] for p in (0.1, 0.5)] == pytest.approx([np.quantile(values, p) for p in (0.1, 0.5)], abs=1e-9)
    assert ranked and all(((values >= lo) & (values <= hi)).sum() < n / 100 for _c, _r, lo, hi, _below in ranked)


def test_quantiles_between_two_values_with_many_copies(spark):
    df = spark.range(2000).selectExpr("double(id % 2) v")
    q = quantiles(df, ["v"], [0.25, 0.5, 0.75], max_bracket=10, accuracy=100)
    assert [q[("v", p)] for p in (0.25, 0.5, 0.75)] == [0.0, 0.5, 1.0]


def test_rank_within_groups_is_exact_across_buckets(spark):
    rows = [(i % 3 if i % 10 else None, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v long")
    ranked = rank_within_groups(df, "g", seeded_hash(["v"], 1), "r", "n", rows_per_bucket=50).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append(r.r)
    for g, ranks in by_group.items():
        assert sorted(ranks) == list(range(len(ranks)))
        assert {r.n for r in ranked if r.g == g} == {len(ranks)}


def test_parameter_names_follow_first_matching_rule(spark):
    names = ["Chlorophyll a", "Chlorophyll b", "Pheophytin a", "Phosphorus", "Nitrate", "  TURBIDITY ", "pH", "Dissolved oxygen (DO)", "Salinity"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(standardize_parameter("n")).collect()]
    assert got == ["chlorophyll_a", "ph", "ph", "phosphate", "nitrate", "turbidity", "ph", "dissolved_oxygen", None]


def test_text_parsing(spark):
    df = spark.createDataFrame(
        [(" 1.5 ", "2022-02-31", " 06/30/2023"), ("<0.01", "2022-02-28", "13/01/2023"), ("ND", None, ""), ("-999", "not recorded", "2023-07-01"), ("NaN", "2022-2-1", None)],
        "v string, d string, s string",
    )
    got = df.select(parse_number("v").alias("v"), parse_iso_date("d").alias("d"), parse_visit_date("s").alias("s")).collect()
    assert [r.v for r in got] == [1.5, None, None, -999.0, None]
    assert [r.d for r in got] == [None, d("2022-02-28"), None, None, None]
    assert [r.s for r in got] == [d("2023-06-30"), None, None, d("2023-07-01"), None]


def test_date_chunks_cover_the_end(spark):
    files = spark.createDataFrame(
        [("wqp_2024-01-01_2024-01-01.csv",), ("wqp_2024-01-01_2024-02-01.csv",), ("wqp_2024-03-01_2024-01-01.csv",), ("other.csv",)],
        "source_file string",
    )
    got = sorted((r.source_file, r.chunk_no, r.chunk_start, r.chunk_end) for r in chunk_spans(files).collect())
    assert got == [
        ("wqp_2024-01-01_2024-01-01.csv", 0, d("2024-01-01"), d("2024-01-01")),
        ("wqp_2024-01-01_2024-02-01.csv", 0, d("2024-01-01"), d("2024-01-31")),
        ("wqp_2024-01-01_2024-02-01.csv", 1, d("2024-02-01"), d("2024-02-01")),
    ]


# A made-up daily-value file: two header blocks with different value columns,
# a truncated line, an 'Ice' value, a maximum column and qualifier columns.
RDB = "\n".join(
    [
        "# comment line",
        "agency_cd\tsite_no\tdatetime\t11_00060_00003\t11_00060_00003_cd\t12_00010_00001",
        "5s\t15s\t20d\t14n\t10s\t14n",
        "USGS\t010300042\t2024-07-01\t12.5\tA\t20.1",
        "USGS\t010300042\t2024-07-02\tIce\tA\t19.0",
        "USGS\t010300042\t2024-07-03",
        "agency_cd\tsite_no\tdatetime\ttz_cd\t21_00065_00003\t21_00065_00003_cd\t22_99133_00003",
        "5s\t15s\t20d\t6s\t14n\t10s\t14n",
        "USGS\t010300099\t2024-07-01\tEST\t3.2\tP\t0.7",
    ]
)


def test_histogram_puts_constant_group_in_first_bin(spark):
    df = spark.createDataFrame([(0, 5.0), (0, 5.0), (1, 0.0), (1, 1.0), (1, None)], "y int, v double")
    got = {(r.y, r.bin): r["count"] for r in equal_width_histogram(df, "v", "y", 10).collect()}
    assert got[(0, 1)] == 2 and sum(v for (y, _), v in got.items() if y == 0) == 2
    assert got[(1, 1)] == 1 and got[(1, 10)] == 1


def test_spatial_joins_plan_without_nested_loops(spark):
    c = spark.createDataFrame([("c", 40.0, -74.0)], "cid string, latitude double, longitude double")
    p = spark.createDataFrame([(1, 40.0, -74.0)], "pid int, lat double, lon double")
    plan = within_radius(c, p, 100.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    ponds = c.select(F.col("cid").alias("pond_id"), "latitude", "longitude")
    st = p.select(F.col("pid").cast("string").alias("sid"), F.col("lat").alias("slat"), F.col("lon").alias("slon"))
    plan = nearest_within_degrees(ponds, st, 50.0, "pond_id", "sid", "latitude", "longitude", "slat", "slon", [])._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_gauge_file_report_counts_blocks_and_readings(spark, tmp_path):
    from tarnwatch.plans.intake import gauge_file_report

    files = spark.createDataFrame(
        [("a.rdb", dt.datetime(2024, 8, 1), RDB), ("b.rdb", dt.datetime(2024, 8, 1), "# only comments\n")],
        "file_name string, fetched_at timestamp, content string",
    )
    folder = str(tmp_path / "tables")
    files.write.parquet(folder + "/gauge_rdb.parquet")
    got = {r.file_name: (r.n_blocks, r.n_sites, r.n_daily_means) for r in gauge_file_report(spark, folder).collect()}
    assert got == {"a.rdb": (2, 2, 3), "b.rdb": (0, 0, 0)}


def test_result_files_line_up_by_header(spark, tmp_path):
    from tarnwatch.sources.chemistry import clean_chemistry, read_result_files

    cols = [
        "ResultIdentifier", "MonitoringLocationIdentifier", "ActivityStartDate", "ActivityStartTime/Time", "CharacteristicName",
        "ResultMeasureValue", "ResultMeasure/MeasureUnitCode", "LatitudeMeasure", "LongitudeMeasure",
    ]
    # Made-up result files: one in the usual order, one reordered with an extra column, one empty, one lacking a column.
    a = [cols, ["R1", "S1", "2024-07-01", "10:00:00", "Phosphorus", "0.12", "mg/L", "40.1", "-74.2"]]
    order = [4, 0, 8, 7, 2, 1, 3, 6, 5]
    b_header = [cols[i] for i in order] + ["Remark"]
    b_row = ["Nitrate", "R2", "-74.3", "40.2", "2024-07-02", "S2", "", "mg/L", "1.5", "a, quoted remark"]
    c = []
    d = [cols[:-1], ["R4", "S4", "2024-07-03", "", "pH", "7.1", "std units", "40.3"]]
    for name, rows in (("a.csv", a), ("b.csv", [b_header, b_row]), ("c.csv", c), ("d.csv", d)):
        with open(tmp_path / name, "w") as fh:
            for r in rows:
                fh.write(",".join(f'"{x}"' if "," in x else x for x in r) + "\n")
    raw = read_result_files(spark, str(tmp_path))
    got = {r.ResultIdentifier: r for r in raw.collect()}
    assert set(got) == {"R1", "R2"}
    assert (got["R2"].CharacteristicName, got["R2"].ResultMeasureValue, got["R2"].LongitudeMeasure) == ("Nitrate", "1.5", "-74.3")
    clean = {r.result_id: (r.parameter_standardized, r.value) for r in clean_chemistry(raw).collect()}
    assert clean == {"R1": ("phosphate", 0.12), "R2": ("nitrate", 1.5)}


def test_seasonal_trends_of_ties_gaps_and_single_months(spark):
    from tarnwatch.plans.monitoring import seasonal_trends

    values = [
        ("a", "mg/l", "2020-01-05", 0.5), ("a", "mg/l", "2020-01-20", 1.5), ("a", "mg/l", "2021-01-05", 2.0), ("a", "mg/l", "2023-01-05", 2.0),
        ("a", "mg/l", "2020-02-05", 9.0), ("a", None, "2020-01-05", 1.0), (None, "mg/l", "2020-01-05", 3.0), (None, "mg/l", "2022-01-05", 1.0),
    ]
    results = spark.createDataFrame([(s, "ph", u, d(day), v) for s, u, day, v in values], "station_id string, parameter_standardized string, unit string, date date, value double")
    got = {(r.station_id, r.unit): (r.n_months, r.n_pairs, r.s, r.z, r.slope_per_year) for r in seasonal_trends(results).collect()}
    assert got == {
        ("a", "mg/l"): (4, 3, 2, pytest.approx(1 / math.sqrt(48 / 18)), pytest.approx(1 / 3)),
        ("a", None): (1, 0, 0, None, None),
        (None, "mg/l"): (2, 1, -1, 0.0, -1.0),
    }
    assert seasonal_trends(results.limit(0)).count() == 0


def test_the_latest_landing_of_a_result_counts(spark):
    from tarnwatch.sources.chemistry import RESULT_ID, clean_chemistry, rejected_chemistry

    first, second = dt.datetime(2024, 7, 1), dt.datetime(2024, 8, 1)
    landings = [
        ("revised", "1", "a", first), ("revised", "2", "b", second),
        ("withdrawn", "1", "a", first), ("withdrawn", "ND", "b", second),
        ("copied", "3", "b", second), ("copied", "3", "b", second),
        ("partly undated", "4", "a", first), ("partly undated", "5", "b", None),
        ("undated", "6", "a", None),
        (None, "7", "a", first), (None, "8", "b", second),
    ]
    raw = spark.createDataFrame(landings, f"{RESULT_ID} string, ResultMeasureValue string, source_file string, fetched_at timestamp").selectExpr(
        "*", "'S' AS MonitoringLocationIdentifier", "'2024-06-30' AS ActivityStartDate", "CAST(NULL AS string) AS ActivityStartTime_Time",
        "'pH' AS CharacteristicName", "'std' AS ResultMeasure_MeasureUnitCode", "'40.1' AS LatitudeMeasure", "'-74.2' AS LongitudeMeasure",
    )
    clean = sorted(((r.result_id, r.value) for r in clean_chemistry(raw).collect()), key=str)
    assert clean == [("copied", 3.0), ("partly undated", 4.0), ("revised", 2.0), (None, 8.0)]
    rejected = {r.result_id: (r.reject_reason, r.source_file) for r in rejected_chemistry(raw).collect()}
    assert rejected == {"withdrawn": ("bad_value", "b"), "undated": ("bad_date", None)}
    assert clean_chemistry(raw.limit(0)).count() == 0


_coord = st.tuples(st.floats(39.0, 39.6), st.floats(-74.6, -74.0))


@settings(max_examples=6, deadline=None)
@given(ponds=st.lists(_coord, min_size=1, max_size=25), stations=st.lists(_coord, min_size=0, max_size=12), km=st.sampled_from([5.0, 20.0, 50.0]))
def test_nearest_within_degrees_equals_brute_force(spark, ponds, stations, km):
    left = spark.createDataFrame([(f"p{i}", a, b) for i, (a, b) in enumerate(ponds)], "pond_id string, latitude double, longitude double")
    right = spark.createDataFrame([(f"s{i:02d}", a, b) for i, (a, b) in enumerate(stations)], "sid string, slat double, slon double")
    got = {r.pond_id: r.sid for r in nearest_within_degrees(left, right, km, "pond_id", "sid", "latitude", "longitude", "slat", "slon", []).collect()}
    want = {}
    for i, (a, b) in enumerate(ponds):
        best = min(((111.0 * math.sqrt((a - c) ** 2 + (b - e) ** 2), f"s{j:02d}") for j, (c, e) in enumerate(stations)), default=None)
        if best is not None and best[0] <= km:
            want[f"p{i}"] = best[1]
    assert got == want


def test_copies_are_ranked_and_quantiled_without_one_big_sort(spark):
    # Made-up rows where one repeated row is a third of the table.
    rows = [(1, 7.0)] * 400 + [(1, float(i)) for i in range(400)] + [(0, float(i)) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, v double")
    ranked = rank_within_groups(df, "g", seeded_hash(["g", "v"], 3), "r", "n", rows_per_bucket=20).collect()
    for g in (0, 1):
        ranks = sorted(r.r for r in ranked if r.g == g)
        assert ranks == list(range(len(ranks)))
    q = quantiles(df, ["v"], [0.5, 0.25], max_bracket=50, accuracy=100)
    vals = np.array([v for _, v in rows])
    assert q[("v", 0.5)] == float(np.quantile(vals, 0.5))
    assert math.isclose(q[("v", 0.25)], float(np.quantile(vals, 0.25)), abs_tol=1e-12)


@settings(max_examples=4, deadline=None)
@given(ponds=st.lists(_coord, min_size=1, max_size=20), stations=st.lists(_coord, min_size=0, max_size=10))
def test_nearest_by_great_circle_equals_brute_force(spark, ponds, stations):
    from tarnwatch.operators.spatial import nearest_within_meters

    left = spark.createDataFrame([(f"p{i}", a, b) for i, (a, b) in enumerate(ponds)], "pond_id string, latitude double, longitude double")
    right = spark.createDataFrame([(f"s{i:02d}", a, b) for i, (a, b) in enumerate(stations)], "sid string, slat double, slon double")
    got = {r.pond_id: r.sid for r in nearest_within_meters(left, right, 20000.0, "pond_id", "sid", "latitude", "longitude", "slat", "slon", []).collect()}
    want = {}
    for i, (a, b) in enumerate(ponds):
        best = min(((haversine(a, b, c, e), f"s{j:02d}") for j, (c, e) in enumerate(stations)), default=None)
        if best is not None and best[0] <= 20000.0:
            want[f"p{i}"] = best[1]
    assert got == want


def test_nearest_candidates_stay_few_as_stations_grow(spark):
    rng = random.Random(14)
    # A town with half of all stations, and the country around it.
    per_pond = []
    for n in (400, 4_000):
        stations = [(k, *((rng.gauss(40, 0.02), rng.gauss(-74, 0.02)) if k % 2 else (rng.uniform(39, 41), rng.uniform(-75, -73)))) for k in range(n)]
        ponds = [(k, *((rng.gauss(40, 0.02), rng.gauss(-74, 0.02)) if k % 2 else (rng.uniform(39, 41), rng.uniform(-75, -73)))) for k in range(300)]
        left = spark.createDataFrame(ponds, "_lk long, _lat double, _lon double")
        right = spark.createDataFrame(stations, "_rk long, _rlat double, _rlon double")
        per_pond.append(_nearest_candidates(left, right, 0.45).count() / 300)
        got = nearest_within_degrees(left, right, 49.95, "_lk", "_rk", "_lat", "_lon", "_rlat", "_rlon", []).collect()
        assert len(got) == 300
        for r in got:
            _, y, x = ponds[r._lk]
            assert math.isclose(r.distance_km, 111 * min(math.dist((y, x), s[1:]) for s in stations), rel_tol=1e-9)
    assert per_pond[1] < 1.5 * per_pond[0] and per_pond[1] < 30, per_pond
