"""Fields of landed responses, on texts made up for the test."""

from datetime import datetime

from roadcast.operators.drift import fields_of, payload_schema_drift


def test_every_value_has_a_path_and_a_type():
    text = '{"a": [1, 2.0, [true]], "b": {"C": null, "c": 1e2}, "": {"x": ""}, "n": -' + "9" * 6000 + "}"
    assert fields_of(text) == [
        ("", "object"), (".x", "string"), ("a", "array"), ("a[]", "array"), ("a[]", "decimal"), ("a[]", "integer"),
        ("a[][]", "boolean"), ("b", "object"), ("b.C", "null"), ("b.c", "decimal"), ("n", "integer")]


def test_other_texts_have_no_fields():
    for text in (None, "", "[1]", "3", '{"a": 1', '{"a": NaN}', '{"a": 1} x', '{"a": ' + "[" * 200_000):
        assert fields_of(text) == []
    assert fields_of('{"\\ud800": 1}') == [("?", "integer")]


def test_repeated_rows_count_once(spark):
    def row(day, payload, kind="traffic"):
        return "f.json", kind, None, datetime(2026, 3, day), payload

    rows = [row(1, '{"status": 0}'), row(1, '{"status": 0}'), row(2, '{"status": "0", "new": 1}'), row(3, '{"status": 1}'),
            row(4, "{"), row(5, None), row(6, '{"status": 1}', None)]
    landed = spark.createDataFrame(rows, "file_name string, kind string, road_id string, collected_at timestamp_ntz, payload string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in payload_schema_drift(landed).collect()}
    day = {d: datetime(2026, 3, d) for d in range(1, 7)}
    assert got == {("traffic", "status", "integer"): (2, day[1], day[3], True), ("traffic", "status", "string"): (1, day[2], day[2], True),
                   ("traffic", "new", "integer"): (1, day[2], day[2], False), (None, "status", "integer"): (1, day[6], day[6], False)}
    assert payload_schema_drift(landed.limit(0)).collect() == []
