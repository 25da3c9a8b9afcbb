"""Reading the stored Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition only when the scan gives fewer tasks than the cluster runs at once.

    Large tables arrive in many files and row groups, so this adds no shuffle
    at scale; a table stored as one large row group would otherwise be parsed
    by a single task.  Use before expensive per-row work such as JSON parsing.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (e.g. Spark Connect) keep the scan as it is
        return df
    return df.repartition(target) if splits < target else df
