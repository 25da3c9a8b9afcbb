"""Streams equal their batch forms across several micro-batches and a restart."""

from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadcast.operators.decode import traffic_decode, traffic_detail, weather_decode, weather_detail
from roadcast.operators.speed import minute_speed
from roadcast.sinks.files import read_minute_runs, read_traffic_detail, read_weather_detail
from roadcast.plans.tables_sql import REFERENCE_SQL
from roadcast.sources.catalog import catalog_free_flow
from roadcast.sources.topics import TOPIC_MESSAGE, table_stream
from roadcast.streaming import alerts, jobs, weather_join
from roadcast.streaming.replay import final_minute_state
from tests.compare import assert_same, duck
from tests.conftest import data_root

ONCE = {"availableNow": True}


def _split(src, dest, parts):
    """Copy a topic dump into ``parts`` files in offset order, as a topic would deliver it."""
    table = pq.read_table(src)
    n = table.num_rows
    dest.mkdir(parents=True, exist_ok=True)
    files = []
    for i in range(parts):
        f = dest / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), f)
        files.append(f)
    return files


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def topic(scratch):
    src = data_root() / "odd" / "traffic_messages.parquet"
    if not src.exists():
        pytest.skip("odd tables missing")
    staged = scratch / "staged"
    _split(src, staged, 4)
    return src, staged


def test_minute_stream_final_state_equals_batch_after_restart(spark, scratch, topic):
    src, staged = topic
    live = scratch / "live"
    live.mkdir()
    files = sorted(staged.iterdir())
    for f in files[:2]:
        (live / f.name).write_bytes(f.read_bytes())
    out, ckpt = str(scratch / "minute"), str(scratch / "ckpt")
    stream = table_stream(spark, str(live), TOPIC_MESSAGE, max_files_per_trigger=1)
    jobs.start_minute_speed(stream, out, ckpt, ONCE).awaitTermination()
    for f in files[2:]:  # more data arrives while the job is stopped
        (live / f.name).write_bytes(f.read_bytes())
    stream = table_stream(spark, str(live), TOPIC_MESSAGE, max_files_per_trigger=1)
    jobs.start_minute_speed(stream, out, ckpt, ONCE).awaitTermination()
    snaps = read_minute_runs(spark, out)
    assert snaps.select("batch_id").distinct().count() == 4
    batch = minute_speed(traffic_decode(spark.read.parquet(str(src))))
    got, want = _rows(final_minute_state(snaps)), _rows(batch)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:6] == w[:6] and g[7:] == w[7:] and g[6] == pytest.approx(w[6])


def test_detail_stream_neither_loses_nor_repeats(spark, scratch, topic):
    src, staged = topic
    out, ckpt = str(scratch / "detail"), str(scratch / "ckpt")
    for _ in range(2):  # the second run finds nothing new
        stream = table_stream(spark, str(staged), TOPIC_MESSAGE, max_files_per_trigger=2)
        jobs.start_traffic_detail(stream, out, ckpt, ONCE).awaitTermination()
    got = read_traffic_detail(spark, out)
    want = traffic_detail(traffic_decode(spark.read.parquet(str(src))))
    assert _rows(got) == _rows(want)


def test_weather_stream_keeps_column_order(spark, scratch):
    src = data_root() / "odd" / "weather_messages.parquet"
    out, ckpt = str(scratch / "weather"), str(scratch / "ckpt")
    jobs.start_weather_detail(table_stream(spark, str(src), TOPIC_MESSAGE), out, ckpt, ONCE).awaitTermination()
    got = read_weather_detail(spark, out)
    want = weather_detail(weather_decode(spark.read.parquet(str(src))))
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_watermark_bounds_state_and_drops_late_rows(spark, scratch, topic):
    src, staged = topic
    out, ckpt = str(scratch / "wm"), str(scratch / "ckpt")
    stream = table_stream(spark, str(staged), TOPIC_MESSAGE, max_files_per_trigger=1)
    jobs.start_minute_speed(stream, out, ckpt, ONCE, watermark="10 minutes").awaitTermination()
    final = final_minute_state(read_minute_runs(spark, out))
    batch = minute_speed(traffic_decode(spark.read.parquet(str(src))))
    total = lambda df: df.agg(F.sum("record_count")).first()[0]
    # late records past the watermark are ignored, never double counted
    assert 0 < total(final) <= total(batch)


def test_update_log_snapshots_feed_history(spark, scratch):
    import json

    import pyarrow as pa

    from roadcast.sources.history import history_scan

    def msg(i, speed):
        # a made-up traffic record for one road and minute
        rec = {"road_id": "r1", "road_name": "Ring", "dt": "2026-03-02", "collect_time": f"2026-03-02 08:00:{i:02d}",
               "city": "C", "district": "D", "speed": speed, "free_flow_speed": 60.0}
        return {"msg_id": i, "topic_partition": 0, "topic_offset": i, "published_at": datetime(2026, 3, 2, 8, 0, i),
                "value": json.dumps(rec)}

    live = scratch / "topic"
    live.mkdir()
    schema = pa.schema([("msg_id", pa.int64()), ("topic_partition", pa.int32()), ("topic_offset", pa.int64()),
                        ("published_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
    pq.write_table(pa.Table.from_pylist([msg(1, 10.0)], schema), live / "part-000.parquet")
    pq.write_table(pa.Table.from_pylist([msg(2, 20.0), msg(3, 30.0)], schema), live / "part-001.parquet")
    out = str(scratch / "minute")
    stream = table_stream(spark, str(live), TOPIC_MESSAGE, max_files_per_trigger=1)
    jobs.start_minute_speed(stream, out, str(scratch / "ckpt"), ONCE).awaitTermination()
    snaps = sorted((r.batch_id, r.avg_speed, r.record_count) for r in read_minute_runs(spark, out).collect())
    assert [(s[1], s[2]) for s in snaps] == [(10.0, 1), (20.0, 3)]
    now = "2026-03-02 09:00:00"
    latest = history_scan(spark, out, now, fmt="csv").collect()
    mean = history_scan(spark, out, now, fmt="csv", snapshots="mean").collect()
    assert [r.avg_speed for r in latest] == [20.0]
    assert sorted(r.avg_speed for r in mean) == [10.0, 20.0]


def test_watermark_drops_a_record_behind_it(spark, scratch):
    import json

    import pyarrow as pa

    def msg(i, clock, speed):
        # a made-up traffic record
        rec = {"road_id": "r1", "road_name": "Ring", "dt": "2026-03-02", "collect_time": f"2026-03-02 {clock}",
               "city": "C", "district": "D", "speed": speed, "free_flow_speed": 60.0}
        return {"msg_id": i, "topic_partition": 0, "topic_offset": i, "published_at": datetime(2026, 3, 2, 10, 0),
                "value": json.dumps(rec)}

    schema = pa.schema([("msg_id", pa.int64()), ("topic_partition", pa.int32()), ("topic_offset", pa.int64()),
                        ("published_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
    live = scratch / "topic"
    live.mkdir()
    pq.write_table(pa.Table.from_pylist([msg(1, "10:00:05", 50.0)], schema), live / "part-000.parquet")
    pq.write_table(pa.Table.from_pylist([msg(2, "10:01:00", 40.0)], schema), live / "part-001.parquet")
    pq.write_table(pa.Table.from_pylist([msg(3, "08:00:00", 30.0), msg(4, "10:00:30", 60.0)], schema),
                   live / "part-002.parquet")
    out = str(scratch / "wm")
    stream = table_stream(spark, str(live), TOPIC_MESSAGE, max_files_per_trigger=1)
    jobs.start_minute_speed(stream, out, str(scratch / "ckpt"), ONCE, watermark="10 minutes").awaitTermination()
    final = {r.minute_bucket: (r.avg_speed, r.record_count)
             for r in final_minute_state(read_minute_runs(spark, out)).collect()}
    # the 08:00 record is two hours behind the watermark and is ignored; 10:00:30 is still on time
    assert final == {"2026-03-02 10:00:00": (55.0, 2), "2026-03-02 10:01:00": (40.0, 1)}


def _in_two_runs(spark, scratch, staged, start):
    """Deliver the files of ``staged`` in two runs of a job, out of order, one file per micro-batch."""
    live = scratch / "live"
    live.mkdir()
    files = sorted(staged.iterdir())
    for some in ([files[2], files[0]], [files[3], files[1]]):
        for f in some:
            (live / f.name).write_bytes(f.read_bytes())
        for q in start(table_stream(spark, str(live), TOPIC_MESSAGE, max_files_per_trigger=1)):
            q.awaitTermination()


def test_alerts_survive_a_restart_and_late_records(spark, scratch, topic):
    src, staged = topic
    free_flow = catalog_free_flow(spark.read.parquet(str(data_root() / "odd" / "road_catalog.parquet")))
    out = str(scratch / "alerts")
    _in_two_runs(spark, scratch, staged, lambda stream: [alerts.start_alerts(stream, free_flow, out, str(scratch / "c"), ONCE)])
    changes = spark.read.schema(alerts.CHANGES).parquet(out)
    assert changes.filter("removed").count() > 0  # late records joined alerts that stood apart
    assert_same(alerts.current_alerts(changes), duck(data_root() / "odd"), REFERENCE_SQL["live_congestion_alerts"])


def test_alert_rules():
    minute = np.array([0, 60, 120, 1020, 1080, 2000, 5000]) + 7200
    speed = np.array([10.0, 50.0, 45.0, 45.0, 60.0, 44.0, 60.0])
    # 15 minutes between slow minutes join them, more do not; 0.75 of free flow is slow.
    assert alerts.alerts_of(minute, speed, 60.0) == {
        7200: (8220, 3, 10.0, 8280), 9200: (9200, 1, 44.0, None)}
    assert alerts.alerts_of(minute, speed, float("nan")) == {} == alerts.alerts_of(minute[:0], speed[:0], 60.0)


def test_records_meet_late_weather_after_a_restart(spark, scratch, topic):
    src, staged = topic
    weather = str(data_root() / "odd" / "weather_messages.parquet")
    _split(weather, scratch / "weather-staged", 2)
    first, second = sorted((scratch / "weather-staged").iterdir())
    (scratch / "weather").mkdir()
    out, arriving = str(scratch / "joined"), iter([second, first])  # the older half comes last

    def start(stream):
        f = next(arriving)
        (scratch / "weather" / f.name).write_bytes(f.read_bytes())
        return weather_join.start_traffic_weather(stream, table_stream(spark, str(scratch / "weather"), TOPIC_MESSAGE), out,
                                                  str(scratch / "c"), ONCE)

    _in_two_runs(spark, scratch, staged, start)
    assert_same(weather_join.read_traffic_weather(spark, out), duck(data_root() / "odd"), REFERENCE_SQL["traffic_weather_stream"])


def test_retries_count_once_across_batches_and_a_restart(spark, scratch, topic):
    src, staged = topic
    again = scratch / "again"  # every message is sent twice, and the copies come in other micro-batches
    again.mkdir()
    for i, f in enumerate(sorted(staged.iterdir())):
        (again / f"part-{i:03d}.parquet").write_bytes(f.read_bytes())
        (again / f"part-{i + 1:03d}-retry.parquet").write_bytes(f.read_bytes())
    live, out = scratch / "live", str(scratch / "minute")
    live.mkdir()
    files = sorted(again.iterdir())
    for some in (files[:4], files[4:]):
        for f in some:
            (live / f.name).write_bytes(f.read_bytes())
        stream = table_stream(spark, str(live), TOPIC_MESSAGE, max_files_per_trigger=1)
        jobs.start_minute_speed(stream, out, str(scratch / "ckpt"), ONCE, retries="30 days").awaitTermination()
    assert_same(final_minute_state(read_minute_runs(spark, out)), duck(data_root() / "odd"), REFERENCE_SQL["deduplicated_minute_stream"])
