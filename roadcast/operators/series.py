"""Regular, gap-free speed series per road and granularity.

A *series* is one ``(road_id, granularity)`` pair.  The history window bounds
every series (21 days give at most 2,017 slots at 15 minutes and 30,241 at 1
minute), so each series is a bounded group however large the log grows.  The
plan hash-partitions history by ``road_id`` once; the per-timestamp means, the
bucket means, the grid and all window fills then run inside that partitioning
without another exchange.

Slots are addressed by epoch seconds (``slot``), so the grid is dense and a lag
of ``86400 / step`` rows is exactly one day earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.imputation import SPEED_MAX, SPEED_MIN
from roadcast.functions.numeric import clip
from roadcast.functions.timefmt import DAY_SECONDS, GRANULARITY_SECONDS, WEEK_SECONDS, epoch, from_epoch

DEFAULT_GRANULARITIES = ("15m", "1m")
SERIES = ["road_id", "granularity"]


def _granularity_table(granularities) -> Column:
    unknown = [g for g in granularities if g not in GRANULARITY_SECONDS]
    if unknown:
        raise ValueError(f"unknown granularities {unknown}; known: {sorted(GRANULARITY_SECONDS)}")
    return F.array(*[F.struct(F.lit(g).alias("granularity"), F.lit(GRANULARITY_SECONDS[g]).cast("long").alias("step"))
                     for g in granularities])


def step_of(granularity: Column) -> Column:
    """Step length in seconds of a granularity label."""
    expr = None
    for g, sec in GRANULARITY_SECONDS.items():
        expr = (F.when(granularity == g, F.lit(sec).cast("long")) if expr is None
                else expr.when(granularity == g, F.lit(sec).cast("long")))
    return expr


def lag_by_seconds(value: Column, seconds: int, window: Window, granularity: Column) -> Column:
    """Value ``seconds`` earlier in a dense series ordered by slot (lag offsets must be literals)."""
    expr = None
    for g, sec in GRANULARITY_SECONDS.items():
        shifted = F.lag(value, seconds // sec).over(window)
        expr = F.when(granularity == g, shifted) if expr is None else expr.when(granularity == g, shifted)
    return expr


def series_keys(history: DataFrame, granularities=DEFAULT_GRANULARITIES) -> DataFrame:
    """The series that ``history`` gives: every road at every granularity, with its step."""
    return (history.select("road_id").distinct()
            .select("road_id", F.explode(_granularity_table(granularities)).alias("_g")).select("road_id", "_g.*"))


def minute_means(history: DataFrame, speed_min: float = SPEED_MIN, speed_max: float = SPEED_MAX) -> DataFrame:
    """Mean clipped speed ``v`` per road and timestamp."""
    clipped = history.select("road_id", "ts", clip(F.col("avg_speed"), speed_min, speed_max).alias("v"))
    return clipped.groupBy("road_id", "ts").agg(F.avg("v").alias("v"))


def series_resample(history: DataFrame, granularities=DEFAULT_GRANULARITIES,
                    speed_min: float = SPEED_MIN, speed_max: float = SPEED_MAX) -> DataFrame:
    """Mean of per-timestamp means per left-closed bucket labelled by its start.

    Speeds are clipped to [speed_min, speed_max] first (null stays null).
    ``record_count`` plays no part.  A bucket whose values are all null keeps a
    row with a null speed.
    """
    # Per-timestamp means first: a partial (map-side) aggregate shuffled on (road, ts), so a
    # road holding a large share of the rows still spreads over many tasks.  Only then are
    # the at most one-row-per-slot results co-located by road for the grid and the fills.
    return bucket_means(minute_means(history, speed_min, speed_max).repartition("road_id"), granularities)


def bucket_means(per_ts: DataFrame, granularities=DEFAULT_GRANULARITIES) -> DataFrame:
    """Mean of the per-timestamp means ``v`` in each bucket of each granularity."""
    per_g = per_ts.select("road_id", epoch(F.col("ts")).alias("sec"), "v",
                          F.explode(_granularity_table(granularities)).alias("_g"))
    per_g = per_g.select("road_id", "_g.granularity", "_g.step",
                         (F.floor(F.col("sec") / F.col("_g.step")).cast("long") * F.col("_g.step")).alias("slot"), "v")
    return per_g.groupBy("road_id", "granularity", "step", "slot").agg(F.avg("v").alias("speed"))


def series_grid(resampled: DataFrame) -> DataFrame:
    """Every slot from a series' first to its last observed bucket, null where unobserved.

    Each observed bucket emits itself and the empty slots up to the next
    observed bucket (found with ``lead``), so the grid is generated inside the
    series partitioning with no join and no per-slot lookup.
    """
    w = Window.partitionBy(*SERIES).orderBy("slot")
    nxt = F.lead("slot").over(w)
    spans = resampled.select("road_id", "granularity", "step", "speed", F.col("slot").alias("_obs"),
                             F.coalesce(nxt - F.col("step"), F.col("slot")).alias("_until"))
    grid = spans.select("road_id", "granularity", "step", "speed", "_obs",
                        F.explode(F.sequence("_obs", "_until", "step")).alias("slot"))
    return grid.select("road_id", "granularity", "step", "slot",
                       F.when(F.col("slot") == F.col("_obs"), F.col("speed")).alias("speed"))


def _series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("slot")


def fill_seasonal(grid: DataFrame) -> DataFrame:
    """Fill a gap from the unfilled value one day earlier, else one week earlier (no cascading)."""
    w = _series_window()
    g = F.col("granularity")
    return grid.withColumn(
        "seasonal", F.coalesce(F.col("speed"), lag_by_seconds(F.col("speed"), DAY_SECONDS, w, g),
                               lag_by_seconds(F.col("speed"), WEEK_SECONDS, w, g)))


def fill_interpolate(seasonal: DataFrame, value: str = "seasonal", out: str = "interpolated") -> DataFrame:
    """Linear interpolation across gaps of any length; edges take the nearest value.

    The next non-null value is found with a running frame over the *descending*
    order, which stays linear; a frame ending at ``unboundedFollowing`` would be
    quadratic in the series length.
    """
    up = Window.partitionBy(*SERIES).orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*SERIES).orderBy(F.col("slot").desc()).rowsBetween(Window.unboundedPreceding,
                                                                                  Window.currentRow)
    v = F.col(value)
    pos = F.when(v.isNotNull(), F.col("slot"))
    df = (seasonal
          .withColumn("_pv", F.last(v, ignorenulls=True).over(up))
          .withColumn("_pp", F.last(pos, ignorenulls=True).over(up))
          .withColumn("_nv", F.last(v, ignorenulls=True).over(down))
          .withColumn("_np", F.last(pos, ignorenulls=True).over(down)))
    between = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("slot") - F.col("_pp")) / (F.col("_np") - F.col("_pp"))
    filled = F.coalesce(v, F.when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(), between),
                        F.col("_pv"), F.col("_nv"))
    return df.withColumn(out, filled).drop("_pv", "_pp", "_nv", "_np")


def series_fill(history: DataFrame, granularities=DEFAULT_GRANULARITIES,
                speed_min: float = SPEED_MIN, speed_max: float = SPEED_MAX) -> DataFrame:
    """Resample, grid, seasonal fill, interpolation and constant fill in one plan."""
    return fill_gaps(series_resample(history, granularities, speed_min, speed_max))


def fill_gaps(resampled: DataFrame) -> DataFrame:
    """Gap-free series from bucket means.

    Output: road_id, granularity, step, slot, ts, speed (filled), observed.
    Only a series whose slots are all null is left for the constant fill, and
    its observed median is null, so it becomes 0.0.
    """
    filled = fill_interpolate(fill_seasonal(series_grid(resampled)))
    return filled.select("road_id", "granularity", "step", "slot", from_epoch(F.col("slot")).alias("ts"),
                         F.coalesce(F.col("interpolated"), F.lit(0.0)).alias("speed"),
                         F.col("speed").isNotNull().alias("observed"))


def series_profile(filled: DataFrame) -> DataFrame:
    """Per series: slots, share missing before filling, and statistics of the filled speeds.

    ``missing_rate`` is missing slots divided by slots, so a boundary such as
    exactly 0.20 compares exactly.  Medians and percentiles are exact.
    """
    return filled.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("slots"),
        (F.count_if(~F.col("observed")) / F.count(F.lit(1))).alias("missing_rate"),
        F.median("speed").alias("median_speed"),
        F.stddev_samp("speed").alias("std_speed"),
        F.percentile("speed", 0.9).alias("p90_speed"),
        F.max("slot").alias("last_slot"),
        F.first("step").alias("step"),
    )


def road_name_resolve(history: DataFrame) -> DataFrame:
    """One display name per road: the name of the earliest (ts, name) with a name, else the road id."""
    first = F.min(F.when(F.col("road_name").isNotNull(), F.struct("ts", "road_name")))
    return (history.groupBy("road_id").agg(first.alias("_f"))
            .select("road_id", F.coalesce(F.col("_f.road_name"), F.col("road_id")).alias("road_name")))


def free_flow_resolve(profile: DataFrame, history: DataFrame, catalog_ff: DataFrame,
                      default: float = SPEED_MAX) -> DataFrame:
    """Free-flow speed per series: catalog, else history, else the 90th percentile, else ``default``.

    Each tier counts only when positive.  The history tier takes the value of
    the row with the greatest (ts, value) among non-null ones.
    """
    hist = (history.filter(F.col("free_flow_speed").isNotNull())
            .groupBy("road_id").agg(F.max(F.struct("ts", "free_flow_speed")).alias("_h"))
            .select("road_id", F.col("_h.free_flow_speed").alias("history_free_flow")))
    df = (profile.select(*SERIES, "p90_speed")
          .join(catalog_ff, "road_id", "left")
          .join(hist, "road_id", "left"))
    tiers = [("catalog", F.col("catalog_free_flow")), ("history", F.col("history_free_flow")),
             ("percentile", F.col("p90_speed"))]
    value = F.lit(float(default))
    source = F.lit("default")
    for name, c in reversed(tiers):
        value = F.when(c > 0, c).otherwise(value)
        source = F.when(c > 0, F.lit(name)).otherwise(source)
    return df.select(*SERIES, value.alias("free_flow_speed"), source.alias("source"))


def stale_series_report(profile: DataFrame, now_sec: Column) -> DataFrame:
    """How many steps a series' last slot lies behind ``floor(now, step)``."""
    floor_now = F.floor(now_sec / F.col("step")).cast("long") * F.col("step")
    return profile.select(*SERIES, from_epoch(F.col("last_slot")).alias("last_ts"),
                          ((floor_now - F.col("last_slot")) / F.col("step")).cast("long").alias("stale_steps"))
