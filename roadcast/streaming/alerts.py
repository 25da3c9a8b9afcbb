"""Congestion alerts that are raised, cleared and corrected while the traffic topic is read.

An alert is a run of a road's slow minutes, each at most ``GAP`` seconds after the
one before.  Each road keeps its minute sums as state.  When records arrive, also
late ones, the road's alerts are worked out anew and those that changed are
appended to a table with a growing revision; an alert that merged into another
is marked as removed.  The table is written by Spark's file sink, so a restart
neither loses nor repeats a change.

Whether an alert is still open depends on how far the topic has got on any road.
So each touched road also reports its latest minute, and ``current_alerts``
derives the state when the table is read.  A road that falls silent needs no
timer for its alert to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from roadcast.functions.timefmt import epoch, from_epoch
from roadcast.operators.decode import traffic_decode
from roadcast.operators.speed import SPEED_FIELDS, imputed_records

#: Seconds without a slow minute after which an alert has ended.
GAP = 900
SLOW_SHARE = 0.75

CHANGES = ("road_id string, revision bigint, latest bigint, start bigint, last bigint, slow_minutes bigint, "
           "lowest_speed double, next bigint, removed boolean")
_MINUTES = "minute array<bigint>, total array<double>, records array<bigint>, free_flow double, revision bigint"
_ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def alerts_of(minute: np.ndarray, speed: np.ndarray, free_flow: float) -> dict[int, tuple]:
    """A road's alerts by start, from its sorted minutes: last slow minute, slow minutes, lowest speed, next minute.

    The next minute is the first one after the alert, if it comes within ``GAP``.
    """
    slow = np.flatnonzero(speed <= SLOW_SHARE * free_flow + 1e-6)  # none where free_flow is NaN
    if not len(slow):
        return {}
    first = np.flatnonzero(np.append(True, np.diff(minute[slow]) > GAP))
    end = np.append(first[1:], len(slow)) - 1
    after = np.append(minute, np.iinfo(np.int64).max)[slow[end] + 1]
    lowest = np.minimum.reduceat(speed[slow], first)
    return {int(minute[slow[i]]): (int(minute[slow[j]]), int(j - i + 1), float(low), int(n) if n - minute[slow[j]] <= GAP else None)
            for i, j, low, n in zip(first, end, lowest, after)}


class RoadAlerts(StatefulProcessor):
    """Keeps a road's minute sums and tells which of its alerts new records change."""

    def init(self, handle) -> None:
        self.state = handle.getValueState("minutes", _MINUTES)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held = self.state.get() if self.state.exists() else ([], [], [], None, 0)
        minute, total, records = (np.array(x, dtype=t) for x, t in zip(held[:3], (np.int64, float, np.int64)))
        free_flow, before = float("nan") if held[3] is None else held[3], {}
        if len(minute):
            before = alerts_of(minute, total / records, free_flow)
        for batch in rows:
            free_flow = float(batch["free_flow"].iloc[-1])
            new = batch.groupby("minute")["final_speed"].agg(["sum", "size"])
            every = np.concatenate([minute, new.index.to_numpy(np.int64)])
            minute, place = np.unique(every, return_inverse=True)
            total = np.bincount(place, np.concatenate([total, new["sum"]]), len(minute))
            records = np.bincount(place, np.concatenate([records, new["size"]]), len(minute)).astype(np.int64)
        now, revision = alerts_of(minute, total / records, free_flow), held[4] + 1
        self.state.update((minute.tolist(), total.tolist(), records.tolist(), None if np.isnan(free_flow) else free_flow, revision))
        out = [(None, None, None, None, None, False)]  # the latest minute alone
        out += [(start, *alert, False) for start, alert in now.items() if before.get(start) != alert]
        out += [(start, None, None, None, None, True) for start in before.keys() - now.keys()]
        frame = pd.DataFrame(out, columns=["start", "last", "slow_minutes", "lowest_speed", "next", "removed"])
        frame = frame.astype({"start": "Int64", "last": "Int64", "slow_minutes": "Int64", "lowest_speed": "float64", "next": "Int64"})
        frame.insert(0, "latest", int(minute[-1]))
        frame.insert(0, "revision", revision)
        frame.insert(0, "road_id", key[0])
        yield frame

    def close(self) -> None:
        pass


def alert_changes(messages: DataFrame, free_flow: DataFrame) -> DataFrame:
    """The stream of alert changes (``CHANGES``) for a stream of traffic ``messages``.

    ``free_flow`` has one ``catalog_free_flow`` per road; roads without one raise no
    alerts.  Messages with equal text are retries and count once.
    """
    once = messages.withColumn("digest", F.unhex(F.sha2("value", 256)))
    records = imputed_records(traffic_decode(once, keep=("msg_id", "digest"), fields=SPEED_FIELDS), keep=("digest",))
    rows = (records.select("road_id", "digest", "final_speed", (F.floor(epoch(F.col("collect_ts")) / 60) * 60).alias("minute"))
            .dropDuplicates(["digest"])
            .join(free_flow.select("road_id", F.col("catalog_free_flow").alias("free_flow")), "road_id", "left"))
    return (rows.select("road_id", "minute", "final_speed", "free_flow").groupBy("road_id")
            .transformWithStateInPandas(RoadAlerts(), CHANGES, "append", "none"))


def start_alerts(messages: DataFrame, free_flow: DataFrame, output_path: str, checkpoint_path: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append alert changes to the Parquet table at ``output_path``; ``current_alerts`` reads it."""
    conf = messages.sparkSession.conf
    provider = conf.get(_PROVIDER)
    conf.set(_PROVIDER, _ROCKS)  # own state needs this store; a query keeps the setting it started with
    try:
        return (alert_changes(messages, free_flow).writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint_path)
                .trigger(**(trigger or {"processingTime": "60 seconds"})).start(output_path))
    finally:
        conf.set(_PROVIDER, provider)


def current_alerts(changes: DataFrame) -> DataFrame:
    """Every alert as it stands: open, cleared (the road ran faster within ``GAP``) or silent (nothing came from it)."""
    latest = changes.agg(F.max("latest")).first()[0]
    alert = F.struct("last", "slow_minutes", "lowest_speed", "next", "removed")
    held = (changes.filter("start is not null").groupBy("road_id", "start").agg(F.max_by(alert, "revision").alias("a"))
            .filter("not a.removed").select("road_id", "start", "a.*"))
    state = (F.when(F.col("last") + GAP >= F.lit(latest), "open").when(F.col("next").isNotNull(), "cleared").otherwise("silent"))
    return held.select("road_id", from_epoch(F.col("start")).alias("start_time"), from_epoch(F.col("last")).alias("last_time"),
                       "slow_minutes", "lowest_speed", state.alias("state"))
