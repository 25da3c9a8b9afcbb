"""Replay stored topic dumps and landed payloads through the streaming jobs.

Each job runs its stream with an ``availableNow`` trigger into a new folder
below the session's checkpoint directory, then reads back what it published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.schemas import MINUTE_KEYS, MINUTE_SPEED
from roadcast.plans.ingest import read_published
from roadcast.session import scratch_path
from roadcast.sinks.files import read_minute_runs, read_traffic_detail, read_weather_detail
from roadcast.sources.tables import read_table
from roadcast.sources.topics import TOPIC_MESSAGE, table_stream
from roadcast.sources.catalog import catalog_free_flow
from roadcast.streaming import alerts, jobs, weather_join

_LANDED_SCHEMA = "file_name string, kind string, road_id string, collected_at timestamp_ntz, payload string"

ONCE = {"availableNow": True}


def _messages(spark, tables_dir, name):
    return table_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", TOPIC_MESSAGE)


def final_minute_state(snapshots: DataFrame) -> DataFrame:
    """The aggregate's final state: per key, the row of the latest micro-batch that changed it."""
    values = [f.name for f in MINUTE_SPEED.fields if f.name not in MINUTE_KEYS]
    return (snapshots.groupBy(*MINUTE_KEYS).agg(F.max_by(F.struct(*values), "batch_id").alias("last"))
            .select(*MINUTE_KEYS, "last.*"))


def traffic_detail_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "traffic-detail")
    q = jobs.start_traffic_detail(_messages(spark, tables_dir, "traffic_messages"), f"{out}/table", f"{out}/checkpoint", ONCE)
    q.awaitTermination()
    return read_traffic_detail(spark, f"{out}/table")


def weather_detail_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "weather-detail")
    q = jobs.start_weather_detail(_messages(spark, tables_dir, "weather_messages"), f"{out}/table", f"{out}/checkpoint", ONCE)
    q.awaitTermination()
    return read_weather_detail(spark, f"{out}/table")


def _minute_stream(spark, tables_dir, watermark=None, retries=None):
    out = scratch_path(spark, "minute-speed")
    q = jobs.start_minute_speed(_messages(spark, tables_dir, "traffic_messages"), f"{out}/table",
                                f"{out}/checkpoint", ONCE, watermark, retries)
    q.awaitTermination()
    return read_minute_runs(spark, f"{out}/table")


def minute_speed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return final_minute_state(_minute_stream(spark, tables_dir))


def minute_speed_update_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _minute_stream(spark, tables_dir)


def minute_speed_watermarked(spark: SparkSession, tables_dir: str, watermark: str = "2 hours") -> DataFrame:
    return final_minute_state(_minute_stream(spark, tables_dir, watermark))


def deduplicated_minute_stream(spark: SparkSession, tables_dir: str, retries: str = "2 days") -> DataFrame:
    """Minute speeds from the topic dump, where messages that the producer sent again count once."""
    return final_minute_state(_minute_stream(spark, tables_dir, retries=retries))


def payload_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "payload-ingest")
    landed = table_stream(spark, f"{tables_dir.rstrip('/')}/landed_payloads.parquet",
                          spark.createDataFrame([], _LANDED_SCHEMA).schema)
    catalog = read_table(spark, tables_dir, "road_catalog")
    q = jobs.start_payload_ingest(landed, catalog, out, f"{out}/checkpoint", ONCE)
    q.awaitTermination()
    return read_published(spark, out).select("kind", "value")


def live_congestion_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the alert stream over the traffic topic dump and return its alerts as they stand at the end."""
    out = scratch_path(spark, "alerts")
    free_flow = catalog_free_flow(read_table(spark, tables_dir, "road_catalog"))
    q = alerts.start_alerts(_messages(spark, tables_dir, "traffic_messages"), free_flow, f"{out}/table", f"{out}/checkpoint", ONCE)
    q.awaitTermination()
    return alerts.current_alerts(spark.read.schema(alerts.CHANGES).parquet(f"{out}/table"))


def traffic_weather_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both topic dumps through the weather join and return every traffic record with its weather."""
    out = scratch_path(spark, "traffic-weather")
    started = weather_join.start_traffic_weather(*(_messages(spark, tables_dir, t) for t in ("traffic_messages", "weather_messages")),
                                                 out, f"{out}/checkpoint", ONCE)
    for q in started:
        q.awaitTermination()
    return weather_join.read_traffic_weather(spark, out)
