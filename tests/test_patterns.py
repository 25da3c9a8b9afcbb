"""Level shifts, followed roads, weekly shapes and speed sketches on made-up series with planted answers."""

import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcast.operators import patterns, summaries
from roadcast.plans import tables
from tests.conftest import data_root

SPEEDS = "road_id string, slot bigint, speed double"
START = 1748822400  # Monday, 2 June 2025


def test_shifts_are_the_best_split():
    draw = random.Random(6)

    def total(x, starts):
        spread = np.square(np.diff(x)).mean() / 2 if len(x) > 1 else 0
        parts = [x[i:j] for i, j in zip(starts, [*starts[1:], len(x)])]
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + 4 * np.log(len(x)) * max(1, spread) * (len(parts) - 1)

    for _ in range(60):
        n = draw.randint(1, 10)
        x = np.array([draw.choice([0, 0, 8, 20]) + draw.gauss(0, draw.choice([0, 1, 4])) for _ in range(n)])
        every = [(0, *inner) for k in range(n) for inner in combinations(range(1, n), k)]
        assert total(x, patterns.split_levels(x)) == pytest.approx(min(total(x, s) for s in every))
    assert patterns.split_levels(np.ones(30)) == [0]


def test_a_lasting_shift_is_found_and_noise_is_not(spark):
    draw = random.Random(1)
    rows = [(road, START + 86400 * day + 900 * k, 60 + 5 * (k % 7) + draw.gauss(0, 2) - (15 if road == "works" and day >= 9 else 0))
            for road in ("works", "calm") for day in range(20) if day != 4 for k in range(0, 96, 3)]
    found = patterns.level_shifts(spark.createDataFrame(rows, SPEEDS)).orderBy("road_id", "first_day").collect()
    day = lambda n: date(2025, 6, 2) + timedelta(days=n)
    assert [tuple(r)[:4] for r in found] == [("calm", day(0), day(19), 19), ("works", day(0), day(8), 8), ("works", day(9), day(19), 11)]
    assert found[1].level - found[2].level == pytest.approx(15, abs=1)


def test_a_planted_delay_is_found(spark, monkeypatch):
    monkeypatch.setattr(patterns, "ROADS_PER_BLOCK", 2)
    draw = random.Random(2)
    wave = [draw.gauss(0, 5) for _ in range(1000)]
    series = {"up": wave, "down": [0, 0, *wave], "far": wave[1:], "other": [draw.gauss(0, 5) for _ in wave], "flat": [0] * 1000}
    rows = [(road, START + 900 * k, 50.0 + v) for road, values in series.items() for k, v in enumerate(values[:900])]
    cities = spark.createDataFrame([(r, "B" if r == "far" else "A") for r in series] + [("up", "C"), ("down", "C"), ("up", None), ("far", None)],
                                   "road_id string, city string")
    found = {(r.road_id, r.source_id): r for r in patterns.congestion_spread(spark.createDataFrame(rows, SPEEDS), cities).collect()}
    assert found["down", "up"].lag_minutes == 30 and found["down", "up"].correlation > 0.9
    assert ("up", "down") not in found or found["up", "down"].correlation < 0.2
    assert not any("far" in pair or "flat" in pair for pair in found)


def test_roads_with_one_shape_share_a_cluster(spark):
    draw, dips = random.Random(3), {"a": (7, 9), "b": (17, 19), "c": (11, 13), "d": (0, 0)}
    rows = [(f"{kind}{i}", START + 3600 * h, (20 + 10 * i) * (0.4 if first <= h % 24 < last and h % 168 < 120 else 1) * draw.uniform(0.999, 1.001))
            for kind, (first, last) in dips.items() for i in range(5) for h in range(0, 336)]
    speeds = spark.createDataFrame([*rows, ("still", START, 0.0)], SPEEDS)
    found = {r.road_id: r for r in patterns.daily_shapes(speeds).collect()}
    groups = [{found[f"{kind}{i}"].cluster for i in range(5)} for kind in dips]
    assert len(found) == 21 and all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 4
    assert all(r.distance < 0.1 for r in found.values())
    assert patterns.daily_shapes(speeds.filter("road_id = 'still'")).collect()[0].distance == 0
    assert patterns.daily_shapes(speeds.limit(0)).collect() == []


def test_sketches_of_joined_days_stay_within_the_error(spark, scratch):
    draw, path = random.Random(4), str(scratch / "sketches")
    rows = [("r", datetime(2025, 6, 2 + day, 8, m % 60), draw.choice([draw.gauss(50, 9), 30.0])) for day in range(5) for m in range(900)]
    log = spark.createDataFrame([*rows, ("r", datetime(2025, 6, 2, 8), None), ("s", datetime(2025, 6, 2, 9), 7.0)],
                                "road_id string, ts timestamp, avg_speed double")
    summaries.write_speed_sketches(log.filter("ts < '2025-06-05'"), path)
    kept = {f: f.stat().st_mtime_ns for f in (scratch / "sketches").rglob("day=*/*.parquet")}
    summaries.write_speed_sketches(log.filter("ts >= '2025-06-05'"), path)
    assert all(f.stat().st_mtime_ns == t for f, t in kept.items())
    found = {r.road_id: r for r in summaries.speed_quantiles(spark, path).collect()}
    speeds = np.array([r[2] for r in rows])
    assert found["r"].observations == len(speeds) and tuple(found["s"])[1:] == (9, 1, 7.0, 7.0, 7.0)
    for q, v in ((0.1, found["r"].p10), (0.5, found["r"].p50), (0.9, found["r"].p90)):
        assert v in speeds and (speeds < v).mean() <= q + 0.02 and (speeds <= v).mean() >= q - 0.02
    assert summaries.speed_quantiles(spark, path, "2025-06-03", "2025-06-03").first().observations == 900


@pytest.mark.parametrize("job", [tables.speed_level_shifts, tables.road_daily_shapes, tables.speed_quantile_sketches])
def test_pattern_jobs_cover_every_road(spark, job):
    tables_dir = str(data_root() / "odd")
    roads = {r[0] for r in tables.series_resample(spark, tables_dir).filter("speed is not null").select("road_id").distinct().collect()}
    assert {r[0] for r in job(spark, tables_dir).select("road_id").distinct().collect()} >= roads
