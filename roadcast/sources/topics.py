"""Topic streams: the traffic and weather topics, or landed payload files, as streaming DataFrames.

``kafka_topic`` reads a live topic through Spark's Kafka source (the connector
package must be on the classpath).  ``table_stream`` reads a folder of Parquet
files with the same columns as a topic dump (or as landed payloads), which is
how stored dumps are replayed through the same streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

TOPIC_MESSAGE = StructType([
    StructField("msg_id", LongType()), StructField("topic_partition", IntegerType()),
    StructField("topic_offset", LongType()), StructField("published_at", TimestampType()),
    StructField("value", StringType()),
])


def kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` and expose each message value as text, with its position."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        F.lit(None).cast("long").alias("msg_id"),
        F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("published_at"), F.col("value").cast("string").alias("value"))


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or a single file) in arrival order, a bounded number at a time.

    The last character of the path is given as a pattern that only it matches.
    Spark then lists the path itself, wherever it is stored, and accepts a
    single file as well as a folder.
    """
    path = path.rstrip("/")
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(f"{path[:-1]}[{path[-1]}]"))
