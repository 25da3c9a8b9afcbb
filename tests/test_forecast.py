"""Forecast building blocks on worked cases, and a small end-to-end run."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadcast.operators.baseline import (
    fallback_forecast, future_grid, mae, model_gate, parse_peak_windows, peak_flag, weighted_baseline,
)
from roadcast.plans.forecast import ForecastSettings, forecast_fallback_run, forecast_run, is_peak, residual_interval
from roadcast.functions.numeric import congestion_index

HISTORY = "road_id string, road_name string, ts timestamp, avg_speed double, free_flow_speed double"
CAT_FF = "road_id string, catalog_free_flow double"


def _hist(spark, points):
    return spark.createDataFrame([("quay-7", "Quay Street", t, v, None) for t, v in points], HISTORY)


def _run_fallback(spark, points, now, ff=None, **kw):
    settings = ForecastSettings(**kw)
    cat = spark.createDataFrame([("quay-7", ff)] if ff else [], CAT_FF)
    return forecast_fallback_run(_hist(spark, points), cat, now, settings).orderBy("granularity", "horizon_minute")


def test_weighted_baseline_uses_both_lags(spark):
    df = spark.createDataFrame([(50.0, 30.0, 40.0)], "yesterday double, last_week double, median_speed double")
    assert weighted_baseline(df).first().baseline == pytest.approx(42.0)
    df = spark.createDataFrame([(None, None, 45.0)], "yesterday double, last_week double, median_speed double")
    assert weighted_baseline(df).first().baseline == pytest.approx(45.0)
    # weights are normalised, and reset when they do not sum to a positive number
    df = spark.createDataFrame([(50.0, 30.0, 40.0)], "yesterday double, last_week double, median_speed double")
    assert weighted_baseline(df, (3.0, 2.0)).first().baseline == pytest.approx(42.0)
    assert weighted_baseline(df, (0.0, 0.0)).first().baseline == pytest.approx(42.0)


def test_fallback_sources(spark):
    rows = [(40.0, None, 45.0), (None, 20.0, 45.0), (None, None, 45.0), (None, None, None)]
    got = [(r.value, r.source) for r in fallback_forecast(
        spark.createDataFrame(rows, "yesterday double, last_week double, median_speed double")).collect()]
    assert got == [(40.0, "yesterday"), (20.0, "lastweek"), (45.0, "median"), (0.0, "median")]


def test_fallback_run_reads_last_week_and_widens_single_slot(spark):
    out = _run_fallback(spark, [(datetime(2025, 11, 6, 17, 45), 33.0)], "2025-11-13 17:31:00").collect()
    first = out[0]
    assert first.predict_time == "2025-11-13 17:45:00" and first.pred_speed == pytest.approx(33.0)
    assert (first.lower_ci, first.upper_ci) == (pytest.approx(28.0), pytest.approx(38.0))
    assert first.model_version == "fallback" and first.fallback_used is True
    assert [r.granularity for r in out] == ["15m"] * 8 + ["1m"] * 30  # 17:31 is a peak time


def test_interval_of_a_single_slot_may_fall_below_zero(spark):
    out = _run_fallback(spark, [(datetime(2025, 11, 12, 12, 0), 4.0)], "2025-11-13 12:00:00").first()
    assert (out.lower_ci, out.upper_ci) == (pytest.approx(-1.0), pytest.approx(9.0))


def test_future_grid_crosses_midnight(spark):
    prof = spark.createDataFrame([("r", "15m", 900)], "road_id string, granularity string, step long")
    now = F.unix_seconds(F.to_timestamp(F.lit("2025-11-13 23:50:00")))
    got = future_grid(prof, now, {"15m": 2}).select(F.timestamp_seconds("predict_slot").alias("t")).collect()
    assert [r.t for r in got] == [datetime(2025, 11, 14, 0, 0), datetime(2025, 11, 14, 0, 15)]
    assert future_grid(prof, now, {"15m": 0}).count() == 0


def test_gate_boundary(spark):
    prof = spark.createDataFrame([("a", "15m", 100, 0.20), ("b", "15m", 100, 0.21), ("c", "15m", 95, 0.0)],
                                 "road_id string, granularity string, slots long, missing_rate double")
    got = {r.road_id: (r.eligible, r.reason) for r in model_gate(prof).collect()}
    assert got == {"a": (True, None), "b": (False, "too_many_missing"), "c": (False, "too_few_slots")}


def test_residual_interval_quantiles(spark):
    import numpy as np

    e = np.array([1.0, 2.0, 4.0, 10.0])
    df = spark.createDataFrame([(50.0, float(np.quantile(e, 0.1)), float(np.quantile(e, 0.9)), float(e.std(ddof=1)), 4),
                                (50.0, None, None, None, 0)],
                               "pred_speed double, q_lo double, q_hi double, resid_std double, n_resid long")
    got = [(r.lower_ci, r.upper_ci) for r in residual_interval(df).collect()]
    assert got[0] == (pytest.approx(51.3), pytest.approx(58.2))
    assert got[1] == (pytest.approx(45.0), pytest.approx(55.0))


def test_congestion_index_clips(spark):
    df = spark.createDataFrame([(45.0, 60.0), (70.0, 60.0), (10.0, 0.0)], "s double, ff double")
    got = [r.c for r in df.select(congestion_index(F.col("s"), F.col("ff")).alias("c")).collect()]
    assert got == [pytest.approx(0.25), 0.0, 0.0]


def test_peak_windows(spark):
    assert is_peak("2025-11-13 09:00:00") and not is_peak("2025-11-13 09:00:01")
    assert parse_peak_windows("07:00-09:00,bad,25:00-26:00,17:00") == [(7 * 3600, 9 * 3600)]
    df = spark.createDataFrame([(datetime(2025, 11, 13, 23, 0),), (datetime(2025, 11, 13, 1, 0),)], "ts timestamp")
    assert [r.p for r in df.select(peak_flag(F.col("ts"), "22:00-02:00").alias("p")).collect()] == [False, False]


def test_mae_skips_missing_pairs(spark):
    df = spark.createDataFrame([("1", "2"), (None, "5"), ("4", "1")], "a string, p string")
    r = mae(df, "a", "p").first()
    assert r.pairs == 2 and r.mae == pytest.approx(2.0)
    empty = mae(spark.createDataFrame([(None, "5")], "a string, p string"), "a", "p").first()
    assert empty.pairs == 0 and empty.mae is None


def test_two_day_road_is_forecast_by_its_models(spark):
    """A made-up road: 50 km/h, 20 slower in the first half of each hour, observed every five minutes for 60 hours."""
    start, now = datetime(2025, 11, 3), "2025-11-05 12:00:00"
    points = [(start + timedelta(minutes=5 * i), 30.0 if i % 12 < 6 else 50.0) for i in range(12 * 60 + 1)]
    settings = ForecastSettings(history_days=3, steps={"15m": 2, "1m": 3}, min_samples=50, max_missing=0.9,
                                orders={"15m": ((1, 0, 0), (0, 0, 0, 0)), "1m": ((1, 0, 0), (0, 0, 0, 0))})
    res = forecast_run(_hist(spark, points), spark.createDataFrame([("quay-7", 50.0)], CAT_FF), now, settings)
    rows = res.forecasts.filter("granularity = '15m'").orderBy("predict_time").collect()
    assert [r.predict_time for r in rows] == ["2025-11-05 12:15:00", "2025-11-05 12:30:00"]
    # The same quarter of an hour was at 30 and at 50 km/h on every day before.
    assert rows[0].pred_speed == pytest.approx(30, abs=1) and rows[1].pred_speed == pytest.approx(50, abs=1)
    assert not any(r.fallback_used for r in rows)
    assert res.summary.first().roads_fallback == 0
