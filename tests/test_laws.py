"""Round trips and brute-force equivalences for jobs without a single SQL statement."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from roadcast.operators.baseline import baseline_residuals, weighted_baseline
from roadcast.operators.sarima import SarimaOrder, apply_params, forecast_models, forecast_state
from roadcast.plans.backtest import fallback_backtest, model_backtest
from roadcast.plans.forecast import ForecastSettings, _lookups, forecast_fallback_run, forecast_from_stored, forecast_run
from roadcast.sinks.files import load_latest_models, save_models
from roadcast.sources.history import history_from_log
from tests.conftest import data_root

JSON_COLUMNS = ("raw_json_full", "raw_json_road", "raw_json_section", "raw_json")


def _canon(rows, fields):
    import json

    out = []
    for r in rows:
        d = r.asDict()
        for c in JSON_COLUMNS:
            if d.get(c) is not None:
                d[c] = json.dumps(json.loads(d[c]), sort_keys=True, ensure_ascii=False)
        out.append(tuple(d[f] for f in fields))
    return sorted(out, key=repr)


def _made_up_history(spark, days=8, seed=11):
    """An invented road: slower at lunch time, with noise that lasts for some minutes."""
    draw, noise, rows = random.Random(seed), 0.0, []
    for i in range(days * 288):
        t = datetime(2025, 6, 2) + timedelta(minutes=5 * i)
        noise = 0.7 * noise + draw.gauss(0, 2)
        rows.append(("lane-7", "Mill Lane", t, 62 - (18 if 11 <= t.hour < 14 else 0) + noise, None))
    return spark.createDataFrame(rows, "road_id string, road_name string, ts timestamp, avg_speed double, "
                                       "free_flow_speed double")


NOON = "2025-06-09 08:10:00"
LANE = ForecastSettings(history_days=8, min_samples=50, max_missing=0.85)


def test_stored_models_forecast_the_same(spark, scratch):
    settings, cat = LANE, spark.createDataFrame([("lane-7", 64.0)], "road_id string, catalog_free_flow double")
    res = forecast_run(_made_up_history(spark), cat, NOON, settings)
    path = str(scratch / "models")
    save_models(res.models, path)
    fresh = sorted(map(tuple, forecast_models(res.models, settings.steps).collect()))
    loaded = sorted(map(tuple, forecast_models(load_latest_models(spark, path), settings.steps).collect()))
    assert fresh and fresh == loaded
    assert {r.granularity for r in res.models.collect() if r.error is None} == {"15m", "1m"}


def test_updated_models_forecast_as_if_filtered_from_the_start(spark, scratch):
    history, cat = _made_up_history(spark), spark.createDataFrame([], "road_id string, catalog_free_flow double")
    rows = lambda df: sorted(map(tuple, df.drop("model_version").collect()), key=repr)
    same_time = forecast_run(history, cat, NOON, LANE)
    assert rows(forecast_from_stored(history, cat, NOON, same_time.models, LANE)) == rows(same_time.forecasts)

    earlier = forecast_run(history, cat, "2025-06-08 08:10:00", LANE).models
    later_speeds = history.withColumn("avg_speed", F.when(F.col("ts") > F.lit(NOON), 0.0).otherwise(F.col("avg_speed")))
    found = forecast_from_stored(later_speeds, cat, NOON, earlier, LANE)
    assert {(r.model_version, r.fallback_used) for r in found.collect()} == {("20250608081000", False)}
    # By hand: the stored coefficients over the residuals of the whole series, then baseline + residual + bias.
    prep = same_time.prep
    base = {(r.granularity, r.horizon_minute): r.baseline for r in weighted_baseline(_lookups(prep, LANE), LANE.weights).collect()}
    for model in earlier.collect():
        y = [r.residual for r in baseline_residuals(prep.filled, LANE.weights)
             .filter(F.col("granularity") == model.granularity).orderBy("slot").collect()]
        state = apply_params(np.array(y), SarimaOrder(*model.order), model.params)
        steps, minutes = (8, 15) if model.granularity == "15m" else (30, 1)
        bias = state["resid"][-60 // minutes:].mean()
        ahead = forecast_state(SarimaOrder(*model.order), model.params, state["w_tail"], state["e_tail"], state["y_tail"], steps)
        got = {r.horizon_minute: r.pred_speed for r in found.filter(F.col("granularity") == model.granularity).collect()}
        assert bias != 0 and got == {(k + 1) * minutes: pytest.approx(min(150, max(0, base[model.granularity, (k + 1) * minutes] + ahead[k] + bias)))
                                     for k in range(steps)}


def test_backtest_equals_separate_runs(spark):
    log = spark.read.parquet(str(data_root() / "odd" / "minute_speed_log.parquet"))
    cat = spark.createDataFrame([], "road_id string, catalog_free_flow double")
    settings = ForecastSettings()
    times = [datetime(2026, 3, 22, 7, 0), datetime(2026, 3, 22, 12, 0), datetime(2026, 3, 22, 7, 0)]
    got = {(r.road_id, r.granularity): (r.pairs, r.mae) for r in fallback_backtest(log, times, settings).collect()}

    # brute force: one forecast run per distinct time, scored against the clipped per-minute means
    sums = {}
    for n in sorted(set(times)):
        fc = forecast_fallback_run(history_from_log(log, n), cat, n, settings).collect()
        for r in fc:
            pt = datetime.strptime(r.predict_time, "%Y-%m-%d %H:%M:%S")
            actual = (history_from_log(log, pt, 21).filter((F.col("ts") == pt) & (F.col("road_id") == r.road_id))
                      .select(F.avg(F.when(F.col("avg_speed").isNotNull(),
                                           F.least(F.greatest("avg_speed", F.lit(0.0)), F.lit(150.0))))).first()[0])
            acc = sums.setdefault((r.road_id, r.granularity), [0, 0.0])
            if actual is not None:
                acc[0] += 1
                acc[1] += abs(r.pred_speed - actual)
    assert set(got) == set(sums)
    for key, (pairs, total) in sums.items():
        assert got[key][0] == pairs
        if pairs:
            assert got[key][1] == pytest.approx(total / pairs)
        else:
            assert got[key][1] is None
