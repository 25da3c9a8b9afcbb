"""The stored minute-speed log: adding runs, reading it faithfully, filling its holes and compacting it."""

from roadcast.functions.schemas import MINUTE_SPEED
from roadcast.plans import tables
from roadcast.sinks.files import read_minute_speed, write_minute_speed
from roadcast.sources.history import history_scan
from tests.conftest import data_root
from tests.test_round_trips import ODD_TEXTS


def _minutes(spark, minutes, name="n", speed=50.0, count=2):
    return spark.createDataFrame([("2026-03-02", f"2026-03-02 08:{m:02d}:00", "C", None, "r", name, speed, count, 1, count - 1)
                                  for m in minutes], MINUTE_SPEED)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_run_adds_minutes_and_a_retry_adds_none(spark, scratch):
    path = str(scratch / "log")
    write_minute_speed(_minutes(spark, [1, 2, 3]), path, run=0)
    for _ in range(2):
        write_minute_speed(_minutes(spark, [4]), path, run=1)
    assert _rows(read_minute_speed(spark, path)) == _rows(_minutes(spark, [1, 2, 3, 4]))


def test_backfill_into_an_existing_log(spark, scratch):
    tables_dir, path = str(data_root() / "sf0.001"), str(scratch / "log")
    old = spark.read.parquet(f"{tables_dir}/minute_speed_log.parquet").filter("dt is not null")
    write_minute_speed(old, path)
    first = _rows(tables.minute_speed_backfill(spark, tables_dir, path, run=7))
    assert first and _rows(tables.minute_speed_backfill(spark, tables_dir, path, run=7)) == first
    assert tables.minute_speed_backfill(spark, tables_dir, path, run=8).count() == 0
    assert _rows(read_minute_speed(spark, path)) == sorted([*_rows(old.select(*MINUTE_SPEED.fieldNames())), *first], key=repr)


def test_history_reads_odd_names_and_missing_columns(spark, scratch):
    odd = [t for t in ODD_TEXTS if t is not None]
    for i, text in enumerate(odd):
        write_minute_speed(_minutes(spark, [i], name=text), str(scratch / "log"), run=i)
    found = history_scan(spark, str(scratch / "log"), "2026-03-02 09:00:00", fmt="csv").orderBy("ts").collect()
    assert [r.road_name for r in found] == odd and {r.avg_speed for r in found} == {50.0}
    # Columns in another order, some missing; the second row is a later update of the first.
    rows = [("2026-03-02 08:00:00", 1, "40", "r"), ("2026-03-02 08:00:00", 3, "60", "r"), ("2026-03-02 08:01:00", 1, "fast", "r")]
    few = spark.createDataFrame(rows, "minute_bucket string, record_count long, avg_speed string, road_id string")
    few.coalesce(1).write.option("header", True).csv(str(scratch / "few"))
    found = history_scan(spark, str(scratch / "few"), "2026-03-02 09:00:00", fmt="csv").orderBy("ts").collect()
    assert [(r.avg_speed, r.road_name) for r in found] == [(60.0, None), (None, None)]
