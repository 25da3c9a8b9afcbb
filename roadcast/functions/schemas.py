"""Declared schemas of payloads, topic records and stored tables.

Schemas are always declared, never inferred: a field of the wrong JSON type
then becomes null on its own while the rest of the record survives.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

S, I, D, L = StringType(), IntegerType(), DoubleType(), LongType()


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Flat traffic record published to the traffic topic, one per congestion section
# (or per road without sections).  The three raw_json_* fields hold JSON text.
TRAFFIC_RECORD = _struct(
    ("source", S), ("data_type", S), ("api_status", I), ("api_message", S), ("collect_time", S),
    ("dt", S), ("road_id", S), ("city", S), ("district", S), ("center_lng", S), ("center_lat", S),
    ("free_flow_speed", D), ("road_name", S), ("description", S), ("overall_status", I),
    ("overall_status_desc", S), ("section_desc", S), ("road_type", I), ("congestion_distance", I),
    ("speed", D), ("section_status", I), ("congestion_trend", S), ("raw_json_full", S),
    ("raw_json_road", S), ("raw_json_section", S),
)

# Flat weather record published to the weather topic, one per poll.
WEATHER_RECORD = _struct(
    ("source", S), ("data_type", S), ("api_status", I), ("api_message", S), ("collect_time", S),
    ("dt", S), ("country", S), ("province", S), ("city", S), ("district", S), ("district_id", S),
    ("weather_text", S), ("temperature", D), ("feels_like", D), ("humidity", I), ("wind_class", S),
    ("wind_dir", S), ("precipitation_1h", D), ("clouds", I), ("visibility", I), ("aqi", I),
    ("pm25", I), ("pm10", I), ("pressure", I), ("raw_collect_time", S), ("raw_json", S),
)

# Traffic provider response.  Roads and sections are first read as JSON text so
# that their raw copies keep keys this schema does not name.
TRAFFIC_RESPONSE = _struct(
    ("status", I), ("message", S), ("description", S),
    ("evaluation", _struct(("status", I), ("status_desc", S))),
    ("road_traffic", ArrayType(S, True)),
)
TRAFFIC_ROAD = _struct(("road_name", S), ("congestion_sections", ArrayType(S, True)))
TRAFFIC_SECTION = _struct(
    ("section_desc", S), ("road_type", I), ("congestion_distance", I), ("speed", D), ("status", I),
    ("congestion_trend", S),
)

# Weather provider response.
WEATHER_RESPONSE = _struct(
    ("status", I), ("message", S),
    ("result", _struct(
        ("location", _struct(("country", S), ("province", S), ("city", S), ("name", S), ("id", S))),
        ("now", _struct(
            ("text", S), ("temp", D), ("feels_like", D), ("rh", I), ("wind_class", S), ("wind_dir", S),
            ("prec_1h", D), ("clouds", I), ("vis", I), ("aqi", I), ("pm25", I), ("pm10", I),
            ("pressure", I), ("uptime", S),
        )),
    )),
)

TRAFFIC_DETAIL_COLUMNS = [
    "collect_time", "city", "district", "road_id", "road_name", "description", "overall_status",
    "overall_status_desc", "section_desc", "road_type", "congestion_distance", "speed", "section_status",
    "congestion_trend", "dt",
]

TRAFFIC_DETAIL = StructType([next(f for f in TRAFFIC_RECORD.fields if f.name == c) for c in TRAFFIC_DETAIL_COLUMNS])

# Column order is the file contract of the headerless weather detail CSV.
WEATHER_DETAIL_COLUMNS = [
    "collect_time", "country", "province", "city", "district", "district_id", "weather_text", "temperature",
    "feels_like", "humidity", "wind_class", "wind_dir", "precipitation_1h", "clouds", "visibility", "aqi",
    "pm25", "pm10", "pressure", "dt",
]

WEATHER_DETAIL = StructType([f for f in WEATHER_RECORD.fields if f.name in WEATHER_DETAIL_COLUMNS])
WEATHER_DETAIL = StructType(sorted(WEATHER_DETAIL.fields, key=lambda f: WEATHER_DETAIL_COLUMNS.index(f.name)))

MINUTE_KEYS = ["dt", "minute_bucket", "city", "district", "road_id", "road_name"]
MINUTE_SPEED = _struct(
    ("dt", S), ("minute_bucket", S), ("city", S), ("district", S), ("road_id", S), ("road_name", S),
    ("avg_speed", D), ("record_count", L), ("api_count", L), ("estimated_count", L),
)

HISTORY = _struct(("road_id", S), ("road_name", S), ("ts", TimestampType()), ("avg_speed", D),
                  ("free_flow_speed", D))

FORECAST = _struct(
    ("road_id", S), ("road_name", S), ("predict_time", S), ("horizon_minute", L), ("granularity", S),
    ("pred_speed", D), ("pred_congestion_index", D), ("lower_ci", D), ("upper_ci", D),
    ("model_version", S), ("fallback_used", BooleanType()), ("dt", S),
)
FORECAST_COLUMNS = [f.name for f in FORECAST.fields]

CATALOG_TEXT_COLUMNS = ["road_id", "road_name", "city", "district", "center_lng", "center_lat",
                        "display_order", "remark"]
