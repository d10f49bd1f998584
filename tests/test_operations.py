"""A ranking from raw landings knows nothing that came later; monitoring queries on made-up tables, pair by pair."""

import datetime as dt
import os
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tarnwatch.functions.calendar import warn_if_future
from tarnwatch.operators.ranking import numbered
from tarnwatch.plans import monitoring, operations
from tarnwatch.plans.eda import approx_mean_distance
from tarnwatch.sources.catalog import read_table

DAY = "2024-08-15"


def test_later_arrivals_change_no_ranking(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    late = F.timestamp_seconds(F.unix_seconds(F.lit("2024-09-01 00:00:00").cast("timestamp")))
    # Made-up late news: every visit toxic, every result and pixel tenfold, all of it after the day.
    changes = {
        "pond_visits": lambda t: t.withColumns({"toxin_detected": F.lit(1), "received_at": late}),
        "wq_results": lambda t: t.withColumns({"ResultMeasureValue": F.lit("77"), "fetched_at": late}),
        "gauge_rdb": lambda t: t.withColumns({"content": F.regexp_replace("content", r"\t(\d+)\.", "\t9$1."), "fetched_at": late}),
        "s2_pixels": lambda t: t.withColumns({"B8": F.col("B8") * 10, "date": F.lit(DAY).cast("date") + 1}),
        "landsat_pixels": lambda t: t.withColumns({"SR_B5": F.col("SR_B5") * 10, "date": F.lit(DAY).cast("date") + 1}),
    }
    for name in (*changes, "pond_sites", "gauge_sites"):
        table = read_table(spark, folder, name)
        more = table.unionByName(changes[name](table).select(table.columns)) if name in changes else table
        if name in ("pond_visits", "wq_results"):
            more = more.unionByName(table)
        more.write.parquet(str(tmp_path / f"{name}.parquet"))
    plain = {r.pond_id: r for r in operations.rank_from_raw(spark, folder, DAY, out_dir=str(tmp_path / "out")).collect()}
    later = {r.pond_id: r for r in operations.rank_from_raw(spark, str(tmp_path), DAY).collect()}
    assert plain.keys() == later.keys() and len(plain) == read_table(spark, folder, "pond_sites").count()
    assert len({round(r.p_toxin, 6) for r in plain.values()}) > 1
    for pond, row in plain.items():
        assert abs(row.p_toxin - later[pond].p_toxin) < 1e-6 and 0 <= row.p_toxin <= 1
    assert sorted(r.rank for r in plain.values()) == list(range(1, len(plain) + 1))
    assert (tmp_path / "out" / "model" / "meta").exists() and (tmp_path / "out" / "ranking").exists()


def test_days_to_come_raise_a_warning():
    with pytest.warns(UserWarning, match="future"):
        warn_if_future(dt.date(9999, 1, 1))


def test_rows_are_numbered_across_ranges(spark):
    df = spark.range(5_000).select((F.hash("id") % 100).alias("v"), "id").repartition(7)
    rows = numbered(df, [F.col("v").desc(), F.col("id").asc()]).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 5_001))
    assert [(r.v, r.id) for r in rows] == sorted(((r.v, r.id) for r in rows), key=lambda p: (-p[0], p[1]))


def test_spread_counts_every_pair_once(spark):
    random.seed(11)
    ponds = [(f"P{k}", 40 + random.random() / 5, -75 + random.random() / 5) for k in range(25)] + [("far", 42.0, -70.0), ("lost", None, None)]
    start = dt.date(2024, 1, 1)
    visits = sorted({(random.choice(ponds)[0], start + dt.timedelta(random.randrange(120))) for _ in range(400)})
    visits = [(p, d, random.choice([0, 1, None])) for p, d in visits]
    found = monitoring.spread_by_distance(
        spark.createDataFrame(visits, "pond_id string, date date, toxin_detected int"),
        spark.createDataFrame(ponds, "pond_id string, latitude double, longitude double"),
    )
    where = {p: (y, x) for p, y, x in ponds if y is not None}
    want = {km: [0, 0, 0, 0] for km in range(10)}
    for p, d, toxic in visits:
        for q, e, after in visits:
            if p != q and p in where and q in where and 1 <= (e - d).days <= 30 and toxic is not None and after is not None:
                km = 111 * ((where[p][0] - where[q][0]) ** 2 + (where[p][1] - where[q][1]) ** 2) ** 0.5
                if km < 10:
                    want[int(km)][0 if toxic else 2] += 1
                    want[int(km)][1 if toxic else 3] += after
    assert {r.distance_km: [r.n_after_toxic, r.toxic_after_toxic, r.n_after_clean, r.toxic_after_clean] for r in found.collect()} == want
    assert sum(map(sum, want.values())) > 1_000


def test_trends_compare_equal_months_only(spark):
    random.seed(12)
    rows = [(s, "ph", "std", dt.date(random.randint(2015, 2024), random.choice([1, 2, 7]), random.randint(1, 28)), float(random.randint(0, 4))) for s in "abc" for _ in range(60)]
    rows.append(("single", "ph", "std", dt.date(2020, 1, 1), 5.0))
    found = {r.station_id: r for r in monitoring.seasonal_trends(spark.createDataFrame(rows, "station_id string, parameter_standardized string, unit string, date date, value double")).collect()}
    for station in ("a", "b", "c", "single"):
        months = {}
        for s, _, _, d, v in rows:
            if s == station:
                months.setdefault((d.year, d.month), []).append(v)
        values = {k: median(v) for k, v in months.items()}
        pairs = [(v - u, y - x) for (x, m), u in values.items() for (y, n), v in values.items() if m == n and x < y]
        s = sum((c > 0) - (c < 0) for c, _ in pairs)
        spread = 0
        for month in {m for _, m in values}:
            own = [v for (_, m), v in values.items() if m == month]
            spread += len(own) * (len(own) - 1) * (2 * len(own) + 5) - sum(own.count(v) * (own.count(v) - 1) * (2 * own.count(v) + 5) for v in set(own))
        row = found[station]
        assert (row.n_months, row.n_pairs, row.s) == (len(values), len(pairs), s)
        assert row.slope_per_year == (pytest.approx(median(c / y for c, y in pairs)) if pairs else None)
        assert row.z == (pytest.approx((s - (s > 0) + (s < 0)) / (spread / 18) ** 0.5) if spread else None)


def test_mean_distance_of_one_place_is_found_at_once(spark):
    points = spark.createDataFrame([(40.00685, -74.01055)] * 6, "latitude double, longitude double")
    assert approx_mean_distance(points, "latitude", "longitude") == (0.0, 0.0)
