"""Batch writers.

Every writer is safe to run again for the same data: partition writers replace
only the partitions they touch (dynamic partition overwrite), and appenders
are used only where the table is an append log by design.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from roadcast.functions.schemas import (
    FORECAST, FORECAST_COLUMNS, MINUTE_SPEED, TRAFFIC_DETAIL, WEATHER_DETAIL, WEATHER_DETAIL_COLUMNS,
)

# Forecast files: data columns, then the partition columns.
FORECAST_FILE = StructType([f for f in FORECAST.fields if f.name not in ("dt", "granularity")]
                           + [StructField("dt", StringType()), StructField("granularity", StringType())])

# CSV text for a null value.  Spark's default (an empty field) would make empty
# text and null indistinguishable after a round trip, merging distinct keys.
CSV_NULL = "\\N"
# Text comes back as it was: blanks at the edges, quotes and line breaks included.
CSV_TEXT = {"nullValue": CSV_NULL, "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {**CSV_TEXT, "multiLine": "true"}
# Files with line breaks inside values are read by one task each.
CSV_RECORDS = 1_000_000


def _replace_partitions(df: DataFrame, path: str, fmt: str, partition_by: list[str], **options) -> None:
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
       .partitionBy(*partition_by).format(fmt).save(path))


def with_day(df: DataFrame) -> DataFrame:
    """Restore a blank ``dt``, which Spark stores as a null partition.  Rows with a null ``dt`` are never written."""
    return df.withColumn("dt", F.coalesce("dt", F.lit("")))


def write_traffic_detail(df: DataFrame, path: str) -> None:
    """Parquet partitioned by ``dt``; only the days written are replaced."""
    _replace_partitions(df, path, "parquet", ["dt"])


def read_traffic_detail(spark: SparkSession, path: str) -> DataFrame:
    """Read the traffic detail table back with ``dt`` kept as text."""
    return with_day(spark.read.schema(TRAFFIC_DETAIL).parquet(path))


def write_weather_detail(df: DataFrame, path: str) -> None:
    """Headerless CSV partitioned by ``dt``; the column order is the file contract."""
    _replace_partitions(df.select(*WEATHER_DETAIL_COLUMNS), path, "csv", ["dt"], header="false",
                        maxRecordsPerFile=CSV_RECORDS, **CSV_TEXT)


def read_weather_detail(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless weather detail CSV back with its declared schema."""
    return with_day(spark.read.schema(WEATHER_DETAIL).options(header="false", **CSV_READ).csv(path))


def write_minute_speed(df: DataFrame, path: str, run: int = 0) -> None:
    """Add the minutes that ``run`` produced to a log: CSV with header, partitioned by ``dt`` and run.

    Other runs' rows stay as they are, on the same days too.  Writing a run again
    replaces what it wrote before, so a retry repeats nothing.
    """
    _replace_partitions(df.withColumn("batch_id", F.lit(run).cast("long")), path, "csv", ["dt", "batch_id"], header="true",
                        maxRecordsPerFile=CSV_RECORDS, **CSV_TEXT)


def read_minute_runs(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a minute-speed log, with the run that wrote it as ``batch_id``."""
    schema = StructType([*MINUTE_SPEED.fields, StructField("batch_id", LongType())])
    return with_day(spark.read.schema(schema).options(header="true", **CSV_READ).csv(path).select(*schema.fieldNames()))


def read_minute_speed(spark: SparkSession, path: str) -> DataFrame:
    """Minute speeds of all runs, with their declared schema."""
    return read_minute_runs(spark, path).drop("batch_id")


ARCHIVE = StructType([StructField("archive_name", StringType()), StructField("collect_time", StringType()),
                      StructField("payload", StringType()), StructField("kind", StringType()),
                      StructField("dt", StringType())])


def write_archive(df: DataFrame, path: str) -> None:
    """Append raw payloads to the archive, partitioned by kind and day."""
    df.hint("rebalance", "kind", "dt").write.mode("append").partitionBy("kind", "dt").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE).parquet(path).select("kind", "dt", "archive_name", "collect_time", "payload")


def write_forecasts(df: DataFrame, path: str) -> bool:
    """Append forecasts as CSV with header partitioned by ``dt`` and ``granularity``.

    Nothing is written (not even an empty folder) when there are no rows.
    Returns whether anything was written.
    """
    rows = df.select(*FORECAST_COLUMNS).persist()
    try:
        if rows.isEmpty():
            return False
        rows.write.mode("append").options(header="true", maxRecordsPerFile=CSV_RECORDS, **CSV_TEXT) \
            .partitionBy("dt", "granularity").csv(path)
        return True
    finally:
        rows.unpersist()


MODEL_COLUMNS = ["version", "road_id", "granularity", "freq", "samples", "missing_rate", "order", "params",
                 "sigma2", "aic", "n_obs", "n_resid", "w_tail", "e_tail", "y_tail", "bias", "q_lo", "q_hi",
                 "resid_std"]


def save_models(models: DataFrame, path: str) -> None:
    """Append fitted models (rows without an error) to the model table, partitioned by granularity.

    Older versions stay, so any earlier forecast can be reproduced.
    """
    ok = models.filter(F.col("error").isNull()).select(*MODEL_COLUMNS)
    ok.write.mode("append").partitionBy("granularity").parquet(path)


MODEL_TABLE = StructType([
    StructField("version", StringType()), StructField("road_id", StringType()), StructField("freq", StringType()),
    StructField("samples", LongType()), StructField("missing_rate", DoubleType()),
    StructField("order", ArrayType(IntegerType())), StructField("params", ArrayType(DoubleType())),
    StructField("sigma2", DoubleType()), StructField("aic", DoubleType()), StructField("n_obs", LongType()),
    StructField("n_resid", LongType()), StructField("w_tail", ArrayType(DoubleType())),
    StructField("e_tail", ArrayType(DoubleType())), StructField("y_tail", ArrayType(DoubleType())),
    StructField("bias", DoubleType()), StructField("q_lo", DoubleType()), StructField("q_hi", DoubleType()),
    StructField("resid_std", DoubleType()), StructField("granularity", StringType()),
])


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """The model table, with its declared schema (it may hold no model yet)."""
    return spark.read.schema(MODEL_TABLE).parquet(path)


def load_latest_models(spark: SparkSession, path: str, as_of: str | None = None) -> DataFrame:
    """The latest stored model per series (optionally the latest at or before version ``as_of``)."""
    m = read_models(spark, path)
    if as_of is not None:
        m = m.filter(F.col("version") <= as_of)
    # max_by aggregates partially before the shuffle, so a series with many stored
    # versions never has to be gathered in one task.
    cols = [c for c in m.columns if c not in ("road_id", "granularity")]
    latest = m.groupBy("road_id", "granularity").agg(
        F.max_by(F.struct(*cols), F.col("version")).alias("_m"))
    return latest.select("road_id", "granularity", "_m.*").withColumn("error", F.lit(None).cast("string"))


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Read forecasts back with their declared schema."""
    return (spark.read.schema(FORECAST_FILE).options(header="true", **CSV_READ).csv(path)
            .select(*FORECAST_COLUMNS))


def publish_text(messages: DataFrame, path: str) -> None:
    """Write message text (a ``value`` column) to a text folder standing in for a topic."""
    messages.select("value").write.mode("append").text(path)


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write message text to a Kafka topic, unkeyed (needs the Kafka connector)."""
    (messages.select(F.col("value").cast("string").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def kafka_publisher(bootstrap_servers: str, topics: dict[str, str]) -> Callable[[DataFrame, str], None]:
    """A target for ingest rounds that sends each kind's messages to its topic."""
    return lambda messages, kind: publish_kafka(messages, bootstrap_servers, topics[kind])
