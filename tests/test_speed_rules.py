"""Imputation rules, validation and the per-minute aggregate on hand-built records."""

import json

import pytest
from roadcast.operators.decode import traffic_decode
from roadcast.operators.speed import imputation_mix, minute_speed, speed_impute, traffic_reject_report


def _msg(i, speed, desc, section, overall, ff, **extra):
    rec = {"road_id": "r1", "road_name": "Ring", "dt": "2026-03-02", "collect_time": "2026-03-02 08:00:05",
           "city": "C", "district": None, "speed": speed, "overall_status_desc": desc,
           "section_status": section, "overall_status": overall, "free_flow_speed": ff}
    rec.update(extra)
    return (i, json.dumps(rec, ensure_ascii=False))


# (speed, road-level text, section code, road code, free flow) -> expected (final speed, rule) or None
CASES = [
    (0, "畅通", 1, 1, 60, (0.0, "api")),
    (150, None, None, None, None, (150.0, "api")),
    (151, "严重拥堵", None, None, 60, (18.0, "estimated_severe")),
    (None, "拥堵", 1, 3, 60, (30.0, "estimated_congested")),
    (-1, None, 2, 4, 60, (45.0, "estimated_slow")),
    (None, None, None, None, 60, (60.0, "estimated_free_flow")),
    (None, None, 0, 1, 60, None),
    (None, "拥堵", 3, 3, None, None),
    (None, "通畅", None, None, 200, None),
]


@pytest.fixture
def records(spark):
    rows = [_msg(i, *c[:5]) for i, c in enumerate(CASES)]
    return traffic_decode(spark.createDataFrame(rows, "msg_id long, value string"))


def test_rules_first_match_wins(records):
    got = {r.msg_id: (r.final_speed, r.speed_source) for r in speed_impute(records).collect()}
    for i, case in enumerate(CASES):
        expected = case[5]
        if expected is None:
            assert i not in got, f"case {i} should be dropped"
        else:
            assert got[i][1] == expected[1] and got[i][0] == pytest.approx(expected[0]), f"case {i}"


def test_mix_counts_sum_to_validated_rows(records):
    row = imputation_mix(records).collect()[0]
    assert (row.api, row.estimated_severe, row.estimated_congested, row.estimated_slow,
            row.estimated_free_flow, row.dropped) == (2, 1, 1, 1, 1, 3)


def test_minute_speed_weighs_sections_equally(spark):
    rows = [_msg(1, 10.0, None, None, None, 60), _msg(2, 20.0, None, None, None, 60),
            _msg(3, 30.0, None, None, None, 60, collect_time="2026-03-02 08:00:59"),
            _msg(4, None, "缓行", None, None, 60)]
    out = minute_speed(traffic_decode(spark.createDataFrame(rows, "msg_id long, value string"))).collect()
    assert len(out) == 1
    r = out[0]
    assert r.minute_bucket == "2026-03-02 08:00:00"
    assert r.avg_speed == pytest.approx((10 + 20 + 30 + 45) / 4)
    assert (r.record_count, r.api_count, r.estimated_count) == (4, 3, 1)
    assert r.district is None


def test_reject_reasons(spark):
    rows = [
        (1, '{"road_id": "r1", "road_name": "Ring"'),  # truncated text, made up for the test
        _msg(2, 50.0, None, None, None, 60, road_id=None),
        _msg(3, 50.0, None, None, None, 60, collect_time="2026/03/02 08:00:00"),
        _msg(4, None, None, 0, 0, 60),
        _msg(5, 50.0, None, None, None, 60),
        _msg(6, "47.5", None, 0, None, 60),  # a speed sent as text is not a number
    ]
    msgs = spark.createDataFrame(rows, "msg_id long, value string")
    got = {r.reason: r.messages for r in traffic_reject_report(msgs).collect()}
    assert got == {"malformed": 1, "missing_field": 1, "bad_time": 1, "no_speed": 2, "ok": 1}


def test_wrong_typed_field_nulls_only_itself(spark):
    rows = [(1, json.dumps({"road_id": "r1", "speed": "47.5", "road_type": 120.5, "congestion_distance": 7,
                            "free_flow_speed": 60, "raw_json_road": {"a": 1}}))]
    r = traffic_decode(spark.createDataFrame(rows, "msg_id long, value string")).collect()[0]
    assert r.road_id == "r1" and r.speed is None and r.road_type is None
    assert r.congestion_distance == 7 and r.free_flow_speed == 60.0
    assert json.loads(r.raw_json_road) == {"a": 1}
