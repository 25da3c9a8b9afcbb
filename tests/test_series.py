"""Series preparation against a pandas brute force, plus worked edge cases."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from roadcast.operators.series import fill_interpolate, series_fill, series_profile, series_resample
from roadcast.sources.history import history_from_log

HISTORY = "road_id string, road_name string, ts timestamp, avg_speed double, free_flow_speed double"
T0 = datetime(2026, 3, 1, 0, 0)


def _pandas_fill(hist: pd.DataFrame, step_min: int) -> pd.DataFrame:
    """Straightforward single-machine statement of resample -> grid -> seasonal -> interpolate -> 0."""
    out = []
    for road, g in hist.groupby("road_id"):
        v = g["avg_speed"].clip(0, 150)
        per_ts = v.groupby(g["ts"]).mean()
        buckets = per_ts.groupby(per_ts.index.floor(f"{step_min}min")).mean()
        grid = buckets.reindex(pd.date_range(buckets.index.min(), buckets.index.max(), freq=f"{step_min}min"))
        day = grid.shift(freq="1D").reindex(grid.index)
        week = grid.shift(freq="7D").reindex(grid.index)
        seasonal = grid.fillna(day).fillna(week)
        filled = seasonal.reset_index(drop=True).interpolate(method="linear", limit_direction="both")
        filled.index = grid.index
        out.append(pd.DataFrame({"road_id": road, "ts": grid.index, "speed": filled.fillna(0.0).values,
                                 "observed": grid.notna().values}))
    return pd.concat(out, ignore_index=True)


def _random_history(seed: int) -> list:
    rng = np.random.default_rng(seed)
    rows = []
    for road, keep in (("a", 0.5), ("b", 0.05)):
        minutes = np.arange(9 * 1440)
        minutes = minutes[rng.random(len(minutes)) < keep]
        # a long outage in the middle, and some nulls and out-of-range speeds
        minutes = minutes[(minutes < 3000) | (minutes > 5200)]
        for m in minutes:
            v = float(rng.normal(50, 15))
            if rng.random() < 0.03:
                v = None
            elif rng.random() < 0.02:
                v = 400.0
            rows.append((road, "n", T0 + timedelta(minutes=int(m)), v, None))
            if rng.random() < 0.05:  # a second record at the same minute
                rows.append((road, "n2", T0 + timedelta(minutes=int(m)), float(rng.normal(50, 15)), None))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_series_fill_matches_pandas(spark, seed):
    rows = _random_history(seed)
    df = spark.createDataFrame(rows, HISTORY)
    hist = pd.DataFrame(rows, columns=["road_id", "road_name", "ts", "avg_speed", "free_flow_speed"])
    hist["avg_speed"] = hist["avg_speed"].astype(float)
    got = series_fill(df).toPandas()
    for g, step in (("15m", 15), ("1m", 1)):
        want = _pandas_fill(hist, step).sort_values(["road_id", "ts"]).reset_index(drop=True)
        mine = got[got.granularity == g].sort_values(["road_id", "ts"]).reset_index(drop=True)
        assert len(mine) == len(want)
        assert (mine["ts"].values == want["ts"].values).all()
        assert np.allclose(mine["speed"].values, want["speed"].values, atol=1e-9)
        assert (mine["observed"].values == want["observed"].values).all()


def test_resample_clips_then_means_of_means(spark):
    rows = [("r", "n", datetime(2026, 3, 2, 8, 0), 10.0, None), ("r", "n", datetime(2026, 3, 2, 8, 0), 30.0, None),
            ("r", "n", datetime(2026, 3, 2, 8, 1), 200.0, None)]
    out = series_resample(spark.createDataFrame(rows, HISTORY), ["15m"]).collect()
    assert len(out) == 1 and out[0].speed == pytest.approx(85.0)


def test_interpolation_edges_take_nearest(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    df = spark.createDataFrame([("r", "15m", i, v) for i, v in enumerate(vals)],
                               "road_id string, granularity string, slot long, seasonal double")
    got = [r.interpolated for r in fill_interpolate(df).orderBy("slot").collect()]
    assert got == pytest.approx([1, 1, 2, 3, 4, 4])


def test_profile_missing_rate_and_median(spark):
    rows = [("r", "n", datetime(2026, 3, 2, 8, 0) + timedelta(minutes=15 * i), v, None)
            for i, v in enumerate([10.0, None, None, 40.0])]
    prof = series_profile(series_fill(spark.createDataFrame(rows, HISTORY), ["15m"])).collect()[0]
    # slot 3 is unobserved (null speed) and interpolated; slots 1 and 2 have no rows at all
    assert prof.slots == 4 and prof.missing_rate == pytest.approx(0.5)
    assert prof.median_speed == pytest.approx(25.0)


def test_latest_snapshot_against_mean(spark):
    # one road and minute written twice: after [10], then after [20, 30]
    rows = [("2026-03-02", "2026-03-02 08:00:00", "C", None, "r", "n", 10.0, 1, 1, 0),
            ("2026-03-02", "2026-03-02 08:00:00", "C", None, "r", "n", 20.0, 3, 3, 0)]
    log = spark.createDataFrame(rows, "dt string, minute_bucket string, city string, district string, road_id string, "
                                      "road_name string, avg_speed double, record_count long, api_count long, "
                                      "estimated_count long")
    now = "2026-03-02 09:00:00"
    latest = series_resample(history_from_log(log, now), ["1m"]).collect()
    mean = series_resample(history_from_log(log, now, snapshots="mean"), ["1m"]).collect()
    assert latest[0].speed == pytest.approx(20.0) and mean[0].speed == pytest.approx(15.0)


def test_interpolation_matches_numpy_on_random_gaps(spark):
    rng = np.random.default_rng(4)
    rows, want = [], {}
    for s in range(20):
        n = int(rng.integers(1, 60))
        vals = np.where(rng.random(n) < 0.6, np.nan, rng.normal(50, 10, n))
        known = ~np.isnan(vals)
        idx = np.arange(n)
        filled = np.interp(idx, idx[known], vals[known]) if known.any() else np.full(n, np.nan)
        for i in range(n):
            rows.append((f"r{s}", "15m", 900 * i, None if np.isnan(vals[i]) else float(vals[i])))
            want[(f"r{s}", 900 * i)] = None if np.isnan(filled[i]) else float(filled[i])
    df = spark.createDataFrame(rows, "road_id string, granularity string, slot long, seasonal double")
    got = {(r.road_id, r.slot): r.interpolated for r in fill_interpolate(df).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None) if v is None else got[k] == pytest.approx(v)
