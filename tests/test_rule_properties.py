"""Imputation rules on random records against a plain statement of the same rules."""

import json

from hypothesis import given, settings, strategies as st

from roadcast.operators.decode import traffic_decode
from roadcast.operators.speed import speed_impute

DESCS = [None, "畅通", "通畅", "基本畅通", "缓行", "拥堵", "局部拥堵", "严重拥堵", "未知", ""]
CODES = [None, 0, 1, 2, 3, 4, 5]
SPEEDS = [None, -1.0, 0.0, 42.5, 150.0, 150.5, 300.0]
FREE = [None, -5.0, 0.0, 60.0, 80.0, 200.0]


def expected(speed, desc, section, overall, ff):
    if speed is not None and 0 <= speed <= 150:
        return speed, "api"
    if ff is None:
        return None
    code = section if section is not None else overall
    def has(*words):
        return desc is not None and any(w in desc for w in words)

    if has("严重") or code == 4:
        v, label = 0.30 * ff, "estimated_severe"
    elif has("拥堵") or code == 3:
        v, label = 0.50 * ff, "estimated_congested"
    elif has("缓行") or code == 2:
        v, label = 0.75 * ff, "estimated_slow"
    elif has("畅通", "通畅") or code == 1 or code is None:
        v, label = ff, "estimated_free_flow"
    else:
        return None
    return (v, label) if 0 <= v <= 150 else None


record = st.tuples(st.sampled_from(SPEEDS), st.sampled_from(DESCS), st.sampled_from(CODES),
                   st.sampled_from(CODES), st.sampled_from(FREE))


@settings(max_examples=5, deadline=None)
@given(st.lists(record, min_size=1, max_size=200))
def test_rules_match_plain_statement(spark, records):
    rows = [(i, json.dumps({"road_id": "r", "road_name": "n", "dt": "2026-03-02", "collect_time": "2026-03-02 08:00:00",
                            "speed": s, "overall_status_desc": d, "section_status": c1, "overall_status": c2,
                            "free_flow_speed": ff}, ensure_ascii=False))
            for i, (s, d, c1, c2, ff) in enumerate(records)]
    got = {r.msg_id: (r.final_speed, r.speed_source)
           for r in speed_impute(traffic_decode(spark.createDataFrame(rows, "msg_id long, value string"))).collect()}
    for i, rec in enumerate(records):
        want = expected(*rec)
        if want is None:
            assert i not in got
        else:
            assert got[i][1] == want[1] and abs(got[i][0] - want[0]) < 1e-9
