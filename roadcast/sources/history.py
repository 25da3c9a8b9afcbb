"""Speed history for a forecast time.

``history_scan`` reads the stored minute-speed log: it prunes by the ``dt``
day partition before anything else, keeps the history window, and resolves the
log's successive update snapshots.  ``history_normalize`` conforms any table of
minute speeds a caller brings to the same five columns.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.functions.schemas import HISTORY, MINUTE_KEYS
from roadcast.functions.timefmt import MINUTE_FORMAT, as_datetime, parse_exact, parse_lenient, ts_literal
from roadcast.sinks.files import CSV_READ

log = logging.getLogger(__name__)

REQUIRED_LOG_COLUMNS = ("minute_bucket", "road_id", "avg_speed")


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY)


def _window_bounds(now, history_days: int):
    end = as_datetime(now)
    start = end - timedelta(days=history_days)
    return start, end


def history_window(history: DataFrame, now, history_days: int = 21) -> DataFrame:
    """Keep ``now - history_days <= ts <= now``, both ends inclusive; nothing after ``now`` is read."""
    start, end = _window_bounds(now, history_days)
    return history.filter(F.col("ts").between(ts_literal(start), ts_literal(end)))


def resolve_snapshots(log_rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per minute-speed key: the latest snapshot, i.e. the highest ``record_count``.

    Rows of one key that share the top count (retried writes) are averaged.
    The window and the following aggregate share one hash partitioning on
    (road, minute), so this costs a single shuffle, spread by minute.
    """
    # ts is a function of minute_bucket, so adding it to the key leaves the groups unchanged
    # while letting the per-(road, ts) aggregates downstream reuse this partitioning.
    keys = [*MINUTE_KEYS, "ts"]
    w = Window.partitionBy(*keys)
    spread = (log_rows.repartition(partitions, "road_id", "ts") if partitions
              else log_rows.repartition("road_id", "ts"))
    top = (spread
           .withColumn("_top", F.max("record_count").over(w))
           .filter(F.col("record_count").eqNullSafe(F.col("_top"))))
    return top.groupBy(*keys).agg(F.avg("avg_speed").alias("avg_speed"))


def whole_log(log_rows: DataFrame) -> DataFrame:
    """Every minute of the log, one row per key with its place and names; no time window."""
    ts = parse_exact(F.col("minute_bucket"), MINUTE_FORMAT)
    return resolve_snapshots(log_rows.withColumn("ts", ts).filter("road_id is not null and ts is not null"))


def history_from_log(log_rows: DataFrame, now, history_days: int = 21, snapshots: str = "latest",
                     partitions: int | None = None) -> DataFrame:
    """Typed speed history from minute-speed log rows already loaded as a DataFrame.

    ``partitions`` fixes the partition count of the snapshot resolution, for
    callers that multiply the rows afterwards; by default adaptive execution
    sizes it.
    """
    if snapshots not in ("latest", "mean"):
        raise ValueError("snapshots must be 'latest' or 'mean'")
    start, end = _window_bounds(now, history_days)
    # Partition pruning first.  A write that lands just after midnight can carry the
    # previous day's partition, so the range is one day wider on each side; the exact
    # time filter below decides.
    lo, hi = (start - timedelta(days=1)).strftime("%Y-%m-%d"), (end + timedelta(days=1)).strftime("%Y-%m-%d")
    pruned = log_rows.filter((F.col("dt") >= lo) & (F.col("dt") <= hi))
    ts = parse_exact(F.col("minute_bucket"), MINUTE_FORMAT)
    rows = (pruned.withColumn("ts", ts)
            .filter(F.col("road_id").isNotNull() & F.col("ts").isNotNull()
                    & F.col("ts").between(ts_literal(start), ts_literal(end))))
    if snapshots == "latest" and "record_count" in log_rows.columns:
        rows = resolve_snapshots(rows, partitions)
    return rows.select("road_id", "road_name", "ts", F.col("avg_speed").try_cast("double").alias("avg_speed"),
                       F.lit(None).cast("double").alias("free_flow_speed"))


def history_scan(spark: SparkSession, path: str, now, history_days: int = 21, snapshots: str = "latest",
                 fmt: str = "parquet") -> DataFrame:
    """Read the minute-speed log at ``path`` into speed history for ``now``.

    A missing path or a missing required column gives empty history and a
    logged warning; any other error is raised.
    """
    try:
        if fmt == "csv":
            # Columns go by their header name, so a log may lack some or have others.
            raw = spark.read.options(header="true", **CSV_READ).csv(path)
            for name, kind in (("dt", "string"), ("avg_speed", "double"), ("record_count", "long")):
                if name in raw.columns:
                    raw = raw.withColumn(name, F.col(name).try_cast(kind))
        else:
            raw = spark.read.format(fmt).load(path)
    except Exception as exc:  # only a missing path is tolerated
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            log.warning("history path %s not found; using empty history", path)
            return empty_history(spark)
        raise
    missing = [c for c in REQUIRED_LOG_COLUMNS if c not in raw.columns]
    if missing:
        log.warning("history at %s lacks columns %s; using empty history", path, missing)
        return empty_history(spark)
    if "dt" not in raw.columns:
        raw = raw.withColumn("dt", F.substring("minute_bucket", 1, 10))
    for name in MINUTE_KEYS:
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("string"))
    return history_from_log(raw, now, history_days, snapshots)


def history_normalize(table: DataFrame, now, history_days: int = 21) -> DataFrame:
    """Conform a caller's table of minute speeds to the five history columns.

    ``ts`` is taken from a ``ts`` column, else read leniently from
    ``minute_bucket``.  Only the history window is applied; null road ids and
    repeated rows stay.  Non-numeric speeds become null.
    """
    start, end = _window_bounds(now, history_days)
    cols = set(table.columns)
    if "ts" in cols:
        ts = F.col("ts").cast("timestamp") if dict(table.dtypes)["ts"] != "string" else parse_lenient(F.col("ts"))
    else:
        ts = parse_lenient(F.col("minute_bucket").cast("string"))
    name = F.col("road_name").cast("string") if "road_name" in cols else F.lit(None).cast("string")
    speed = F.col("avg_speed").try_cast("double") if "avg_speed" in cols else F.lit(None).cast("double")
    ff = F.col("free_flow_speed").try_cast("double") if "free_flow_speed" in cols else F.lit(None).cast("double")
    out = table.select(F.col("road_id").cast("string").alias("road_id"), name.alias("road_name"), ts.alias("ts"),
                       speed.alias("avg_speed"), ff.alias("free_flow_speed"))
    return out.filter(F.col("ts").between(ts_literal(start), ts_literal(end)))
