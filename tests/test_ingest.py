"""Flattening, enrichment and rejects of landed payloads built in the test."""

import json
from datetime import datetime
from roadcast.sources.catalog import active_roads

LANDED = "file_name string, kind string, road_id string, collected_at timestamp, payload string"
CATALOG = ("road_id string, road_name string, city string, district string, center_lng string, center_lat string, "
           "display_order string, remark string, is_active string, free_flow_speed string")
T0 = datetime(2026, 3, 2, 8, 0, 5)

# Provider responses below are made up for the test.
TWO_ROADS = {"status": 0, "message": "成功", "evaluation": {"status": 2, "status_desc": "缓行"},
             "road_traffic": [
                 {"road_name": "环城路", "congestion_sections": [
                     {"section_desc": "a", "speed": 40, "status": 2, "extra": "kept in raw"},
                     {"section_desc": "b", "speed": "47.5", "road_type": 120.5, "status": 3}]},
                 {"road_name": "环城路辅路"}]}
NO_ROADS = {"status": 0, "message": "ok"}


def _catalog(spark):
    rows = [
        ("r1", " 环城路 ", "C", None, "1", "2", "1", None, " 1 ", " 60 "),
        ("r1", "环城路", "C", "D", "1", "2", "1", None, "1", "80.0"),
        ("r2", "x", "C", "D", "1", "2", "2", None, "0", "50"),
        ("r3", "y", "C", "D", "1", "2", "3", None, "", "50"),
        ("r4", "z", "C", "D", "1", "2", "4", None, "1\t", "n/a"),
        ("r5", "", "C", "D", "1", "2", "5", None, "1", "-5"),
    ]
    return spark.createDataFrame(rows, CATALOG)


def _landed(spark):
    rows = [
        ("traffic_a.json", "traffic", "r1", T0, json.dumps(TWO_ROADS, ensure_ascii=False, indent=2)),
        ("traffic_b.json", "traffic", " r1 ", T0, json.dumps(NO_ROADS)),
        ("traffic_c.json", "traffic", "r2", T0, json.dumps(TWO_ROADS)),
        ("traffic_d.json", "traffic", "r1", T0, '{"status": 0, "road_traffic": ['),  # truncated on purpose
        ("traffic_e.json", "traffic", "r1", T0, "   "),
        ("weather_f.json", "weather", None, T0, json.dumps({"status": 1, "message": "error"})),
    ]
    return spark.createDataFrame(rows, LANDED)


def test_active_roads_trims_and_parses(spark):
    got = {(r.road_id, r.road_name, r.free_flow_speed) for r in active_roads(_catalog(spark)).collect()}
    assert got == {("r1", "环城路", 60.0), ("r1", "环城路", 80.0), ("r4", "z", None), ("r5", "", -5.0)}
