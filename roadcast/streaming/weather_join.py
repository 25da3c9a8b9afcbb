"""Traffic records with the weather at their time and place, from both topics as streams.

Many records share a city and a time, so the stream-stream join runs over those
*moments* only: each moment meets the weather readings taken in its city during
the hour before.  Both sides stay in state, so a late message on either side still
finds its match; ``watermark`` bounds the state and gives up on messages that
come later than that.  Records and matches are appended to two tables by Spark's
file sink, and ``read_traffic_weather`` puts them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadcast.functions.schemas import WEATHER_DETAIL_COLUMNS
from roadcast.functions.timefmt import parse_exact
from roadcast.operators.decode import traffic_decode, weather_decode, weather_detail
from roadcast.operators.speed import SPEED_FIELDS, imputed_records

VALID = "60 minutes"
MEASURES = {"weather_text": "string", "temperature": "double", "precipitation_1h": "double", "visibility": "int"}

_RECORDS = "msg_id bigint, road_id string, city string, collect_ts timestamp, final_speed double"
_MATCHES = "city string, collect_ts timestamp, weather_time timestamp, " + ", ".join(f"{c} {t}" for c, t in MEASURES.items())


def _records(messages: DataFrame) -> DataFrame:
    return imputed_records(traffic_decode(messages, fields=SPEED_FIELDS)).select(
        "msg_id", "road_id", "city", "collect_ts", "final_speed")


def weather_matches(traffic: DataFrame, weather: DataFrame, watermark: str | None = None) -> DataFrame:
    """Every city and time of the ``traffic`` messages with each weather reading that is valid then."""
    moments = _records(traffic).filter("city is not null").select("city", "collect_ts")
    readings = weather_detail(weather_decode(weather, fields=WEATHER_DETAIL_COLUMNS)).select(
        F.col("city").alias("place"), parse_exact(F.col("collect_time")).alias("weather_time"), *MEASURES).filter("weather_time is not null")
    if watermark:
        moments, readings = moments.withWatermark("collect_ts", watermark), readings.withWatermark("weather_time", watermark)
    moments = moments.dropDuplicates(["city", "collect_ts"])
    # An equal hour as join key keeps the weather of a city from piling up under one key.
    hours = F.array(F.date_trunc("hour", "weather_time"), F.date_trunc("hour", F.col("weather_time") + F.expr(f"interval {VALID}")))
    readings = readings.withColumn("hour", F.explode(hours))
    return moments.join(readings, (F.col("city") == F.col("place")) & (F.date_trunc("hour", "collect_ts") == F.col("hour"))
                        & (F.col("weather_time") <= F.col("collect_ts"))
                        & (F.col("weather_time") >= F.col("collect_ts") - F.expr(f"interval {VALID}"))).drop("place", "hour")


def start_traffic_weather(traffic: DataFrame, weather: DataFrame, output_path: str, checkpoint_path: str,
                          trigger: dict | None = None, watermark: str | None = None) -> list[StreamingQuery]:
    """Start the two queries that fill the tables below ``output_path``."""
    started = []
    for name, rows in (("records", _records(traffic)), ("matches", weather_matches(traffic, weather, watermark))):
        started.append(rows.writeStream.format("parquet").outputMode("append")
                       .option("checkpointLocation", f"{checkpoint_path}/{name}")
                       .trigger(**(trigger or {"processingTime": "60 seconds"})).start(f"{output_path}/{name}"))
    return started


def read_traffic_weather(spark: SparkSession, path: str) -> DataFrame:
    """One row per traffic record with the latest weather of its city in the hour before, else nulls.

    Of several readings of that time each column has its greatest value.
    """
    moment = ["city", "collect_ts"]
    readings = (spark.read.schema(_MATCHES).parquet(f"{path}/matches").groupBy(*moment, "weather_time")
                .agg(*[F.max(c).alias(c) for c in MEASURES]))
    latest = readings.groupBy(*moment).agg(F.max_by(F.struct("weather_time", *MEASURES), "weather_time").alias("weather"))
    return (spark.read.schema(_RECORDS).parquet(f"{path}/records").join(latest, moment, "left")
            .select("msg_id", "road_id", "collect_ts", "final_speed", "weather.*"))
