"""Physical plans keep their intended shape: pruning, broadcasts and no Python where none is needed."""

from datetime import datetime
from roadcast.plans.forecast import ForecastSettings, forecast_fallback_run, forecast_run
from roadcast.sources.history import history_from_log
from tests.conftest import data_root

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_scan_prunes_by_day_and_columns(spark):
    log = spark.read.parquet(str(data_root() / "sf0.001" / "minute_speed_log.parquet"))
    plan = _plan(history_from_log(log, "2026-03-23 08:30:00"))
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt,2026-03-01), LessThanOrEqual(dt,2026-03-24)" in plan
    assert "api_count" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_fallback_run_has_no_python(spark):
    log = spark.read.parquet(str(data_root() / "sf0.001" / "minute_speed_log.parquet"))
    now = "2026-03-23 08:30:00"
    cat = spark.createDataFrame([], "road_id string, catalog_free_flow double")
    plan = _plan(forecast_fallback_run(history_from_log(log, now), cat, now))
    assert not any(node in plan for node in PYTHON_NODES)


def test_summary_of_empty_history(spark):
    hist = spark.createDataFrame([], "road_id string, road_name string, ts timestamp, avg_speed double, "
                                     "free_flow_speed double")
    cat = spark.createDataFrame([], "road_id string, catalog_free_flow double")
    res = forecast_run(hist, cat, datetime(2026, 3, 23, 8, 30), ForecastSettings())
    s = res.summary.first()
    assert (s.rows_written, s.roads_total, s.roads_success, s.roads_fallback) == (0, 0, 0, 0)
    assert s.warnings == ["empty_input"]
    assert res.forecasts.count() == 0


def test_hot_road_spreads_by_minute(spark):
    import re

    from roadcast.operators.decode import traffic_decode
    from roadcast.operators.series import series_resample
    from roadcast.operators.speed import SPEED_FIELDS, minute_speed

    root = data_root() / "sf0.001"
    msgs = spark.read.parquet(str(root / "traffic_messages.parquet"))
    plan = _plan(minute_speed(traffic_decode(msgs, fields=SPEED_FIELDS)))
    first = re.search(r"hashpartitioning\(([^)]*)\)", plan).group(1)
    assert "minute_bucket" in first and "road_id" in first
    assert "partial_avg" in plan  # aggregated before the shuffle

    log = spark.read.parquet(str(root / "minute_speed_log.parquet"))
    plan = _plan(series_resample(history_from_log(log, "2026-03-23 08:30:00")))
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    # raw rows move only on (road, minute); only per-minute results are grouped by road alone
    assert any("ts" in s for s in shuffles)
