"""Seasonal baseline, fallback forecast and the per-slot forecast building blocks.

Future slots are tiny (8 or 30 per series) while the filled series are large,
so lookups filter the filled series to the last week before joining.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.imputation import SPEED_MAX, SPEED_MIN
from roadcast.functions.numeric import clip, congestion_index as congestion_expr
from roadcast.functions.timefmt import DAY_SECONDS, WEEK_SECONDS
from roadcast.operators.series import SERIES, lag_by_seconds
from roadcast.session import shuffle_partitions

DEFAULT_STEPS = {"15m": 8, "1m": 30}
DEFAULT_PEAK_WINDOWS = "07:00-09:00,17:00-19:00"
DEFAULT_WEIGHTS = (0.6, 0.4)


def parse_peak_windows(windows: str) -> list[tuple[int, int]]:
    """'HH:MM-HH:MM' tokens as (start, end) seconds of the day; malformed tokens are skipped."""
    out = []
    for token in (windows or "").split(","):
        token = token.strip()
        if "-" not in token:
            continue
        a, b = token.split("-", 1)
        bounds = []
        for part in (a.strip(), b.strip()):
            m = re.fullmatch(r"(\d{1,2}):(\d{2})", part)
            if not m or int(m.group(1)) > 23 or int(m.group(2)) > 59:
                bounds = None
                break
            bounds.append(int(m.group(1)) * 3600 + int(m.group(2)) * 60)
        if bounds:
            out.append((bounds[0], bounds[1]))
    return out


def peak_flag(ts: Column, windows: str = DEFAULT_PEAK_WINDOWS) -> Column:
    """True when the time of day of ``ts`` lies inside any window, both ends inclusive.

    A window whose start is after its end (crossing midnight) never matches.
    """
    tod = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))
    cond = F.lit(False)
    for start, end in parse_peak_windows(windows):
        cond = cond | tod.between(start, end)
    return F.when(ts.isNotNull(), cond)


def normalised_weights(weights=DEFAULT_WEIGHTS) -> tuple[float, float]:
    wy, wl = float(weights[0]), float(weights[1])
    total = wy + wl
    if total <= 0:
        return DEFAULT_WEIGHTS
    return wy / total, wl / total


def future_grid(profile: DataFrame, now_sec: Column, steps: dict | None = None) -> DataFrame:
    """Future slots per series: floor(now, step) + k * step for k = 1..steps (none when steps <= 0)."""
    steps = {**DEFAULT_STEPS, **(steps or {})}
    n = None
    for g, k in steps.items():
        n = F.when(F.col("granularity") == g, F.lit(int(k))) if n is None else n.when(F.col("granularity") == g, F.lit(int(k)))
    df = profile.select(*SERIES, "step", n.alias("_n")).filter(F.col("_n") > 0)
    floor_now = F.floor(now_sec / F.col("step")).cast("long") * F.col("step")
    df = df.select(*SERIES, "step", floor_now.alias("_base"), F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("k"))
    return df.select(*SERIES, "step", (F.col("_base") + F.col("k") * F.col("step")).alias("predict_slot"),
                     (F.col("k") * F.col("step") / 60).cast("long").alias("horizon_minute"))


def seasonal_lookup(future: DataFrame, filled: DataFrame, now_sec: Column) -> DataFrame:
    """Filled value of the same series exactly one day and one week before each future slot."""
    recent = filled.filter(F.col("slot") >= now_sec - F.lit(WEEK_SECONDS + DAY_SECONDS)).select(*SERIES, "slot", "speed")
    day = recent.select(*SERIES, (F.col("slot") + DAY_SECONDS).alias("predict_slot"), F.col("speed").alias("yesterday"))
    week = recent.select(*SERIES, (F.col("slot") + WEEK_SECONDS).alias("predict_slot"), F.col("speed").alias("last_week"))
    keys = [*SERIES, "predict_slot"]
    return future.join(day, keys, "left").join(week, keys, "left")


def weighted_baseline(lookup: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Weighted yesterday/last-week value, else either one, else the series median, else 0.

    ``lookup`` needs yesterday, last_week and median_speed columns.  Not clipped.
    """
    wy, wl = normalised_weights(weights)
    y, lw = F.col("yesterday"), F.col("last_week")
    return lookup.withColumn("baseline", F.coalesce(F.lit(wy) * y + F.lit(wl) * lw, y, lw,
                                                    F.col("median_speed"), F.lit(0.0)))


def fallback_forecast(lookup: DataFrame) -> DataFrame:
    """Yesterday's value, else last week's, else the series median (else 0), with its source."""
    y, lw = F.col("yesterday"), F.col("last_week")
    value = F.coalesce(y, lw, F.col("median_speed"), F.lit(0.0))
    source = F.when(y.isNotNull(), "yesterday").when(lw.isNotNull(), "lastweek").otherwise("median")
    return lookup.withColumn("value", value).withColumn("source", source)


def fallback_interval(fallback: DataFrame, speed_min: float = SPEED_MIN, speed_max: float = SPEED_MAX) -> DataFrame:
    """Clipped value plus or minus the filled series' sample standard deviation (5 for one slot)."""
    s = F.coalesce(F.when(F.col("slots") > 1, F.col("std_speed")), F.lit(5.0))
    pred = clip(F.col("value"), speed_min, speed_max)
    return (fallback.withColumn("pred_speed", pred)
            .withColumn("lower_ci", F.col("pred_speed") - s)
            .withColumn("upper_ci", F.col("pred_speed") + s))


def congestion_index(df: DataFrame, speed: str = "pred_speed", free_flow: str = "free_flow_speed") -> DataFrame:
    """clip(1 - speed / max(1e-6, free flow), 0, 1)."""
    return df.withColumn("pred_congestion_index", congestion_expr(F.col(speed), F.col(free_flow)))


def baseline_residuals(filled: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """In-sample baseline of every filled slot and the residual speed - baseline.

    On the dense grid the values one day and one week earlier are plain lags;
    before the first day the baseline is the median of the whole filled series.
    """
    wy, wl = normalised_weights(weights)
    # Series-partitioned with an explicit count: the windows here and the model fits that
    # read the result share it, and adaptive execution keeps it parallel.
    filled = filled.repartition(shuffle_partitions(filled.sparkSession), *SERIES)
    w = Window.partitionBy(*SERIES).orderBy("slot")
    whole = Window.partitionBy(*SERIES)
    g = F.col("granularity")
    y = lag_by_seconds(F.col("speed"), DAY_SECONDS, w, g)
    lw = lag_by_seconds(F.col("speed"), WEEK_SECONDS, w, g)
    med = F.median("speed").over(whole)
    base = F.coalesce(F.lit(wy) * y + F.lit(wl) * lw, y, lw, med, F.lit(0.0))
    return (filled.withColumn("baseline", base)
            .withColumn("residual", F.col("speed") - F.col("baseline")))


def model_gate(profile: DataFrame, min_samples: int = 96, max_missing: float = 0.20) -> DataFrame:
    """Whether a series has enough clean history for the residual model, and why not."""
    reason = (F.when(F.col("slots") < min_samples, "too_few_slots")
              .when(F.col("missing_rate") > max_missing, "too_many_missing"))
    return profile.select(*SERIES, "slots", "missing_rate", reason.isNull().alias("eligible"), reason.alias("reason"))


def forecast_mae(residuals: DataFrame) -> DataFrame:
    """Mean absolute in-sample baseline error over observed slots, per series (null when none)."""
    obs = F.col("observed") & F.col("residual").isNotNull()
    return residuals.groupBy(*SERIES).agg(
        F.count_if(obs).alias("pairs"),
        F.avg(F.when(obs, F.abs(F.col("residual")))).alias("mae"))


def mae(pairs: DataFrame, actual: str, predicted: str, keys: list[str] | None = None) -> DataFrame:
    """Mean absolute error over rows where both sides are numbers; null when there are none."""
    a = F.col(actual).try_cast("double")
    p = F.col(predicted).try_cast("double")
    ok = a.isNotNull() & p.isNotNull() & ~F.isnan(a) & ~F.isnan(p)
    agg = [F.count_if(ok).alias("pairs"), F.avg(F.when(ok, F.abs(a - p))).alias("mae")]
    return pairs.groupBy(*(keys or [])).agg(*agg)


__all__ = [
    "DEFAULT_STEPS", "DEFAULT_PEAK_WINDOWS", "DEFAULT_WEIGHTS", "peak_flag",
    "future_grid", "seasonal_lookup", "weighted_baseline", "fallback_forecast", "fallback_interval",
    "congestion_index", "baseline_residuals", "model_gate", "forecast_mae", "mae",
]
