"""What a road's speeds look like over weeks: lasting shifts, roads that slow down first, and shared shapes.

All three read resampled speeds (``road_id``, ``slot`` in epoch seconds, ``speed``)
of one granularity, without nulls.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.timefmt import DAY_SECONDS, from_epoch
from roadcast.session import materialize

STEP = 900
LAGS = 5  # slots: 0 to 60 minutes
FEWEST = 96
#: Roads whose series one task holds from either side when roads are compared.
ROADS_PER_BLOCK = 128
SOURCES = 5

SHIFTS = "road_id string, first_day date, last_day date, days bigint, level double"
_SOURCES = "road_id string, source_id string, lag int, correlation double"


def deviations(speeds: DataFrame) -> DataFrame:
    """``speeds`` with each slot's ``deviation`` from the road's mean at that time of day on the same kind of day."""
    usual = Window.partitionBy("road_id", F.col("slot") % DAY_SECONDS, F.weekday(from_epoch(F.col("slot"))) > 4)
    return speeds.withColumn("deviation", F.col("speed") - F.avg("speed").over(usual))


def split_levels(x: np.ndarray) -> list[int]:
    """Where the periods of ``x`` begin that have the least squared distance from their means, plus a price for each more.

    Every last period is tried for every end (exact search); of equal totals the
    fewest periods win.
    """
    n = len(x)
    spread = float(np.square(np.diff(x)).mean() / 2) if n > 1 else 0.0
    price = 4 * math.log(n) * max(1.0, spread)
    x = x - x.mean()
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    total, periods, begin = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for end in range(1, n + 1):
        first = np.arange(end)
        within = squares[end] - squares[:end] - np.square(sums[end] - sums[:end]) / (end - first)
        tried = total[:end] + np.maximum(within, 0) + price * (first > 0)
        near = np.flatnonzero(tried <= tried.min() + 1e-9 * max(1.0, squares[-1]))
        best = near[np.argmin(periods[near])]
        total[end], periods[end], begin[end] = tried[best], periods[best] + 1, best
    starts, end = [], n
    while end:
        end = int(begin[end])
        starts.append(end)
    return starts[::-1]


def level_shifts(speeds: DataFrame) -> DataFrame:
    """Each road's history cut into periods of a steady usual speed: first and last day, days, and level."""
    days = (deviations(speeds).groupBy("road_id", F.to_date(from_epoch(F.col("slot"))).alias("day"))
            .agg(F.avg("deviation").alias("x"), F.sum("speed").alias("total"), F.count("*").alias("n")))

    def periods(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        day, x = pdf["day"].to_numpy(), pdf["x"].to_numpy()
        starts, usual = split_levels(x), pdf["total"].sum() / pdf["n"].sum()
        return pd.DataFrame([(pdf["road_id"].iloc[0], day[i], day[j - 1], j - i, usual + x[i:j].mean())
                             for i, j in zip(starts, [*starts[1:], len(x)])],
                            columns=["road_id", "first_day", "last_day", "days", "level"])

    # One row per day is left, so a road's group stays small however long its history is.
    return days.groupBy("road_id").applyInPandas(periods, SHIFTS)


def _matrix(table: pa.Table, first: int, size: int) -> tuple[list[str], np.ndarray]:
    """Road ids and their deviations as columns over a dense range of slots, NaN where there is none."""
    out = np.full((size, table.num_rows), np.nan)
    for column, (places, values) in enumerate(zip(table["places"], table["deviations"])):
        out[places.values.to_numpy() - first, column] = values.values.to_numpy()
    return table["road_id"].to_pylist(), out


def _best_lags(sources: np.ndarray, roads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greatest correlation of each source (row) with each road (column) some slots later, and that lag."""
    best, lag = np.full((sources.shape[1], roads.shape[1]), -np.inf), np.zeros((sources.shape[1], roads.shape[1]), dtype=int)
    for k in range(LAGS):
        x, y = sources[:len(sources) - k], roads[k:]
        has_x, has_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
        x, y = np.nan_to_num(x), np.nan_to_num(y)
        n, sx, sy, sxy = has_x.T @ has_y, x.T @ has_y, has_x.T @ y, x.T @ y
        sxx, syy = (x * x).T @ has_y, has_x.T @ (y * y)
        with np.errstate(divide="ignore", invalid="ignore"):
            vx, vy = sxx - sx * sx / n, syy - sy * sy / n
            r = (sxy - sx * sy / n) / np.sqrt(vx * vy)
        better = (n >= FEWEST) & (vx > 1e-9 * n) & (vy > 1e-9 * n) & (r > best + 1e-12)
        best[better], lag[better] = r[better], k
    return best, lag


def congestion_spread(speeds: DataFrame, cities: DataFrame) -> DataFrame:
    """For each road, the up to five roads of its city whose slowdowns it follows most closely, and how long after.

    ``cities`` has the ``city`` of each ``road_id`` (several are possible).  Every road
    becomes one row with its series.  Blocks of a city's roads meet each other, and a
    matrix product compares all roads of two blocks at once; only each road's best
    sources of a block become rows.
    """
    series = materialize(deviations(speeds).withColumn("place", F.floor(F.col("slot") / STEP)).groupBy("road_id")
              .agg(F.sort_array(F.collect_list(F.struct("place", "deviation"))).alias("s"))
              .select("road_id", F.col("s.place").alias("places"), F.col("s.deviation").alias("deviations")))
    located = cities.filter("city is not null").select("road_id", "city").distinct().join(series, "road_id")
    blocks = cities.filter("city is not null").groupBy("city").agg(F.ceil(F.count_distinct("road_id") / ROADS_PER_BLOCK).alias("n"))
    own, every = F.pmod(F.xxhash64("road_id"), F.col("n")), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1))
    dealt = located.join(blocks, "city")
    # New aliases, since both sides stem from the same rows.
    columns = [F.col(c).alias(c) for c in ("city", "i", "j", "road_id", "places", "deviations")]
    sources = dealt.withColumn("i", own).withColumn("j", every).select(*columns)
    roads = dealt.withColumn("j", own).withColumn("i", every).select(*columns)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            ends = [(row[0].as_py(), row[-1].as_py()) for t in (left, right) for row in t["places"]]
            first, last = min(a for a, _ in ends), max(b for _, b in ends)
            (source_ids, x), (road_ids, y) = (_matrix(t, first, last - first + 1) for t in (left, right))
            best, lag = _best_lags(x, y)
            for c, road in enumerate(road_ids):
                usable = [r for r in np.flatnonzero((lag[:, c] > 0) & (best[:, c] > 0)) if source_ids[r] != road]
                usable.sort(key=lambda r: (-best[r, c], source_ids[r]))
                out.extend((road, source_ids[r], int(lag[r, c]), float(best[r, c])) for r in usable[:SOURCES])
        return pa.Table.from_pydict(dict(zip(("road_id", "source_id", "lag", "correlation"), list(zip(*out)) or [[]] * 4)),
                                    schema=pa.schema([("road_id", pa.string()), ("source_id", pa.string()), ("lag", pa.int32()),
                                                      ("correlation", pa.float64())]))

    keys = ("city", "i", "j")
    pairs = sources.groupBy(*keys).cogroup(roads.groupBy(*keys)).applyInArrow(compare, _SOURCES)
    # Two roads can share several cities.
    pairs = pairs.groupBy("road_id", "source_id").agg(F.first("lag").alias("lag"), F.max("correlation").alias("correlation"))
    rank = F.row_number().over(Window.partitionBy("road_id").orderBy(F.desc("correlation"), "source_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= SOURCES).select(
        "road_id", "source_id", (F.col("lag") * STEP / 60).cast("int").alias("lag_minutes"), "correlation")


def weekly_shapes(speeds: DataFrame) -> DataFrame:
    """48 values per road: mean speed in each hour of workdays, then of weekends, as a share of its mean speed."""
    time = from_epoch(F.col("slot"))
    place = F.hour(time) + F.when(F.weekday(time) > 4, 24).otherwise(0)
    sums = speeds.groupBy("road_id", place.alias("place")).agg(F.sum("speed").alias("total"), F.count("*").alias("n"))
    shapes = sums.groupBy("road_id").agg(
        F.map_from_entries(F.collect_list(F.struct("place", F.col("total") / F.col("n")))).alias("hours"),
        (F.sum("total") / F.sum("n")).alias("mean"))
    share = F.when(F.col("mean") != 0, F.lit(1)) / F.col("mean")
    return shapes.select("road_id", F.transform(F.sequence(F.lit(0), F.lit(47)), lambda i: F.coalesce(
        F.try_element_at("hours", i) * share, F.lit(1.0))).alias("shape"))


def daily_shapes(speeds: DataFrame, clusters: int = 4, starts: int = 8) -> DataFrame:
    """Each road's cluster of roads with a similar week, and its distance from the cluster's centre.

    The best of several k-means runs counts, since each ends in a local optimum.
    """
    shapes = materialize(weekly_shapes(speeds).withColumn("features", array_to_vector("shape")))
    different = shapes.select("shape").distinct().limit(clusters).count()
    if not different:
        return shapes.select("road_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    if different == 1:
        placed = shapes.withColumn("cluster", F.lit(0))
    else:
        models = [KMeans(k=different, seed=seed, maxIter=100, tol=1e-9, initSteps=5, predictionCol="cluster").fit(shapes)
                  for seed in range(starts)]
        placed = min(models, key=lambda m: m.summary.trainingCost).transform(shapes)
    means = placed.select("cluster", F.posexplode("shape").alias("i", "v")).groupBy("cluster", "i").agg(F.avg("v").alias("v"))
    centres = means.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("c")).select("cluster", F.col("c.v").alias("centre"))
    squares = F.zip_with("shape", "centre", lambda a, b: (a - b) * (a - b))
    return placed.join(centres, "cluster").select(
        "road_id", "cluster", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, x: a + x)).alias("distance"))
