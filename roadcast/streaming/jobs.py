"""Structured Streaming jobs.

Each job takes a streaming DataFrame of topic messages (or landed payloads)
and starts a checkpointed query.  The stateless detail jobs use Spark's native
file sinks, whose commit log makes a restart neither lose nor repeat rows and
which write nothing for an empty micro-batch.  The minute-speed job keeps a
stateful aggregate in update mode and writes each micro-batch's changed rows
under its own ``batch_id`` partition, replacing that partition on a retry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadcast.functions.schemas import MINUTE_KEYS, TRAFFIC_DETAIL_COLUMNS, WEATHER_DETAIL_COLUMNS
from roadcast.operators.decode import traffic_decode, traffic_detail, weather_decode, weather_detail
from roadcast.operators.speed import SPEED_FIELDS, aggregate_minutes, imputed_records
from roadcast.plans.ingest import publish_round
from roadcast.sinks.files import CSV_TEXT, write_minute_speed


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"}))


def start_traffic_detail(messages: DataFrame, output_path: str, checkpoint_path: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Decoded traffic records with required fields, appended as Parquet partitioned by ``dt``."""
    detail = traffic_detail(traffic_decode(messages, fields=TRAFFIC_DETAIL_COLUMNS))
    w = (detail.writeStream.format("parquet").outputMode("append").partitionBy("dt")
         .option("checkpointLocation", checkpoint_path))
    return _trigger(w, trigger).start(output_path)


def start_weather_detail(messages: DataFrame, output_path: str, checkpoint_path: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Decoded weather records with a city and time, appended as headerless CSV partitioned by ``dt``."""
    detail = weather_detail(weather_decode(messages, fields=WEATHER_DETAIL_COLUMNS))
    w = (detail.writeStream.format("csv").outputMode("append").partitionBy("dt").options(header="false", **CSV_TEXT)
         .option("checkpointLocation", checkpoint_path))
    return _trigger(w, trigger).start(output_path)


def without_retries(messages: DataFrame, within: str) -> DataFrame:
    """The stream's messages without those whose text came before, published at most ``within`` (e.g. '2 hours') earlier.

    A producer that gets no answer sends a message again, at a later offset.  Only
    digests of recent messages are kept as state.  Messages without a text have
    nothing to count and are left out.
    """
    texts = messages.filter("value is not null").withColumn("digest", F.unhex(F.sha2("value", 256)))
    return texts.withWatermark("published_at", within).dropDuplicatesWithinWatermark(["digest"]).drop("digest")


def minute_speed_updates(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """The streaming per-minute aggregate.

    Without ``watermark`` late records always count and state is kept for
    every minute seen.  With ``watermark`` (e.g. '2 hours') the aggregate is
    keyed by an event-time minute window, state older than the watermark is
    dropped, and records arriving later than that are ignored.
    """
    imputed = imputed_records(traffic_decode(messages, fields=SPEED_FIELDS))
    if watermark is None:
        return aggregate_minutes(imputed)
    keyed = imputed.withWatermark("collect_ts", watermark)
    agg = keyed.groupBy(F.window("collect_ts", "1 minute").alias("_w"), *MINUTE_KEYS).agg(
        F.avg("final_speed").alias("avg_speed"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("speed_source") == "api").alias("api_count"),
        F.count_if(F.col("speed_source") != "api").alias("estimated_count"))
    return agg.drop("_w")


def start_minute_speed(messages: DataFrame, output_path: str, checkpoint_path: str,
                       trigger: dict | None = None, watermark: str | None = None,
                       retries: str | None = None) -> StreamingQuery:
    """Stateful per-minute speed in update mode; each micro-batch's changed rows become a snapshot.

    With ``retries`` a message sent again within that time counts once.
    """
    updates = minute_speed_updates(without_retries(messages, retries) if retries else messages, watermark)
    w = (updates.writeStream.outputMode("update").foreachBatch(lambda batch, number: write_minute_speed(batch, output_path, number))
         .option("checkpointLocation", checkpoint_path))
    return _trigger(w, trigger).start()


def start_payload_ingest(landed: DataFrame, catalog: DataFrame, output_path: str, checkpoint_path: str,
                         trigger: dict | None = None,
                         publish: Callable[[DataFrame, str], None] | None = None) -> StreamingQuery:
    """Newly landed payloads to published traffic and weather records, with rejects kept aside.

    ``catalog`` is a static DataFrame joined to every micro-batch.  A bad payload
    only lands in the rejects; it never fails the batch.  ``publish`` sends each
    batch's messages on, e.g. to Kafka topics.
    """
    w = (landed.writeStream
         .foreachBatch(lambda batch, number: publish_round(batch, catalog, output_path, number, publish=publish))
         .option("checkpointLocation", checkpoint_path))
    return _trigger(w, trigger).start()
