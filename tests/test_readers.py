"""Path-based readers: the catalog CSV and the minute-speed log."""

from roadcast.sinks.files import read_minute_speed, write_minute_speed
from roadcast.sources.catalog import active_roads, read_catalog_csv
from roadcast.sources.history import history_scan


def test_catalog_csv_with_byte_order_mark(spark, scratch):
    path = scratch / "roads.csv"
    # a hand-made catalog file
    path.write_text("﻿road_id,road_name,is_active,free_flow_speed\nr1, 环城路 ,1,60\nr2,x,0,50\nr3,y, 1 ,n/a\n",
                    encoding="utf-8")
    rows = {r.road_id: r for r in active_roads(read_catalog_csv(spark, str(path))).collect()}
    assert set(rows) == {"r1", "r3"}
    assert rows["r1"].road_name == "环城路" and rows["r1"].free_flow_speed == 60.0
    assert rows["r3"].free_flow_speed is None and rows["r3"].city == ""


def test_history_scan_missing_path_is_empty(spark, scratch):
    assert history_scan(spark, str(scratch / "nothing-here"), "2026-03-02 09:00:00", fmt="csv").count() == 0


def test_history_scan_missing_column_is_empty(spark, scratch):
    path = str(scratch / "log")
    spark.createDataFrame([("2026-03-02", "2026-03-02 08:00:00", 50.0)], "dt string, minute_bucket string, avg_speed double") \
        .write.parquet(path)
    assert history_scan(spark, path, "2026-03-02 09:00:00").count() == 0


def test_minute_speed_csv_round_trip_keeps_empty_text(spark, scratch):
    rows = [("2026-03-02", "2026-03-02 08:00:00", "C", "", "r", "n", 50.0, 2, 1, 1),
            ("2026-03-02", "2026-03-02 08:00:00", "C", None, "r", "n", 40.0, 1, 1, 0)]
    df = spark.createDataFrame(rows, "dt string, minute_bucket string, city string, district string, road_id string, "
                                     "road_name string, avg_speed double, record_count long, api_count long, "
                                     "estimated_count long")
    path = str(scratch / "minute")
    write_minute_speed(df, path)
    back = read_minute_speed(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    history = history_scan(spark, path, "2026-03-02 09:00:00", fmt="csv")
    assert history.count() == 2


def test_forecast_writer_writes_nothing_for_no_rows(spark, scratch):
    from roadcast.functions.schemas import FORECAST
    from roadcast.sinks.files import read_forecasts, write_forecasts

    path = scratch / "forecasts"
    assert write_forecasts(spark.createDataFrame([], FORECAST), str(path)) is False
    assert not path.exists()
    row = ("r", "n", "2026-03-02 09:00:00", 15, "15m", 50.0, 0.2, 45.0, 55.0, "fallback", True, "2026-03-02")
    assert write_forecasts(spark.createDataFrame([row], FORECAST), str(path)) is True
    assert [tuple(r) for r in read_forecasts(spark, str(path)).collect()] == [row]
