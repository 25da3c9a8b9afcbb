"""Session-level helpers: scratch folders and durable materialisation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found and sc.master.startswith("local"):
        # A single-machine session (tests, local runs) may use its own warehouse folder.
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return found


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint directory for one run's outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/roadcast-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The data lands in the shared checkpoint folder, so a lost executor does not
    force the whole upstream plan to be recomputed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used where CPU-heavy work must keep its parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

