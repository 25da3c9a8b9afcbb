"""Backtests of the forecasts over many forecast times in one Spark plan.

Each road's minute means are copied to every forecast time whose history window
holds them (an ``explode`` over a short, caller-given list of times; no join),
and the forecast time becomes part of the series key.  All series are then
filled, fitted, forecast and scored together, so the work is spread over series
and times rather than looped on the driver.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.timefmt import GRANULARITY_SECONDS, as_datetime, epoch, from_epoch
from roadcast.operators.baseline import peak_flag
from roadcast.operators.series import SERIES, bucket_means, fill_gaps, minute_means, series_profile, series_resample
from roadcast.plans.forecast import (
    ForecastSettings, PreparedSeries, complete_model_rows, fallback_rows, fit_residual_models, is_peak,
)
from roadcast.session import materialize, shuffle_partitions
from roadcast.sources.history import history_from_log

_SEP = "|"
_TIME = f"cast(substring_index(road_id, '{_SEP}', 1) as bigint)"
#: Everything after the first separator, so road ids may hold separators too.
_ROAD = f"substring(road_id, instr(road_id, '{_SEP}') + 1)"


def _distinct_times(times) -> list[datetime]:
    found = sorted({as_datetime(t) for t in times})
    if not found:
        raise ValueError("no forecast times given")
    return found


def _span_days(times: list[datetime]) -> int:
    return (times[-1] - times[0]).days


def _series_at(log: DataFrame, times: list[datetime], settings: ForecastSettings) -> PreparedSeries:
    """Filled series as they stood at each time; their ``road_id`` is the time, a separator and the road."""
    parts = shuffle_partitions(log.sparkSession)
    # An explicit partition count, so the copies below (which multiply the rows) are made in parallel.
    minutes = minute_means(history_from_log(log, times[-1], settings.history_days + _span_days(times) + 1, partitions=parts),
                           settings.speed_min, settings.speed_max)
    seconds = {t: int((t - datetime(1970, 1, 1)).total_seconds()) for t in times}
    at = epoch(F.col("ts"))
    holding = F.filter(F.array(*[F.lit(s).cast("long") for s in seconds.values()]),
                       lambda n: (at <= n) & (at >= n - F.lit(settings.history_days * 86400)))
    copies = minutes.select(F.explode(holding).alias("time"), "road_id", "ts", "v").select(
        F.concat(F.col("time").cast("string"), F.lit(_SEP), F.col("road_id")).alias("road_id"), "ts", "v")
    at_peak = [seconds[t] for t in times if settings.short_term and is_peak(t, settings.peak_windows)]
    resampled = bucket_means(copies.repartition(parts, "road_id")).filter(
        (F.col("granularity") == "15m") | F.expr(_TIME).isin(at_peak or [-1]))
    filled = materialize(fill_gaps(resampled))
    return PreparedSeries(filled=filled, profile=materialize(series_profile(filled)), now_sec=F.expr(_TIME))


def _horizon(settings: ForecastSettings) -> timedelta:
    return timedelta(seconds=max(int(settings.steps.get(g, 0)) * step for g, step in GRANULARITY_SECONDS.items()))


def fallback_backtest(log: DataFrame, times, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Mean absolute error of fallback forecasts per road and granularity over forecast ``times``.

    A forecast made at ``n`` reads only history up to ``n``.  Its actual value is
    the clipped per-timestamp mean speed at exactly ``predict_time`` (the
    bucket's only minute visible at that time); a missing or null actual gives
    no pair.  Repeated times count once.
    """
    times = _distinct_times(times)
    forecasts = fallback_rows(_series_at(log, times, settings), settings).select(
        F.expr(_ROAD).alias("road_id"), "granularity", "predict_slot", "pred_speed")
    # Actual values run past the last forecast time, up to its furthest horizon.
    later = history_from_log(log, times[-1] + _horizon(settings), _span_days(times) + 2)
    actual = minute_means(later, settings.speed_min, settings.speed_max).select(
        "road_id", epoch(F.col("ts")).alias("predict_slot"), F.col("v").alias("actual"))
    paired = forecasts.join(actual, ["road_id", "predict_slot"], "left")
    return paired.groupBy(*SERIES).agg(F.count("actual").alias("pairs"), _mean_error("pred_speed").alias("mae"))


def model_backtest(log: DataFrame, times, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Errors of full forecasts made at each of ``times``, with the fallback's error over the same slots.

    Histories and model fits end at the forecast time.  The actual value is the
    mean speed of the whole predicted slot; a missing or null one gives no pair.
    ``fallback_rate`` is the share of forecasts that the fallback made.
    """
    times = _distinct_times(times)
    series = _series_at(log, times, settings)
    models, _ = fit_residual_models(series, settings, "backtest")
    modelled, _ = complete_model_rows(models, series, settings)
    forecasts = (fallback_rows(series, settings).select(*SERIES, "predict_slot", F.col("pred_speed").alias("fallback"))
                 .join(modelled.select(*SERIES, "predict_slot", F.col("pred_speed").alias("model")),
                       [*SERIES, "predict_slot"], "left")
                 .select(F.expr(_ROAD).alias("road_id"), "granularity", "predict_slot", "fallback", "model",
                         F.coalesce("model", "fallback").alias("pred_speed")))
    later = history_from_log(log, times[-1] + _horizon(settings) + timedelta(seconds=max(GRANULARITY_SECONDS.values())),
                             _span_days(times) + 2)
    actual = series_resample(later, speed_min=settings.speed_min, speed_max=settings.speed_max).select(
        *SERIES, F.col("slot").alias("predict_slot"), F.col("speed").alias("actual"))
    paired = forecasts.join(actual, [*SERIES, "predict_slot"], "left")
    peak = peak_flag(from_epoch(F.col("predict_slot")), settings.peak_windows)
    return paired.groupBy(*SERIES).agg(
        F.count("actual").alias("pairs"), _mean_error("pred_speed").alias("mae"),
        F.avg(F.when(peak, F.abs(F.col("pred_speed") - F.col("actual")))).alias("peak_mae"),
        _mean_error("fallback").alias("fallback_mae"),
        F.avg(F.col("model").isNull().cast("int")).alias("fallback_rate"))


def _mean_error(forecast: str):
    return F.avg(F.abs(F.col(forecast) - F.col("actual")))


def full_hours(latest, hours: int = 24) -> list[datetime]:
    """The last ``hours`` full hours not after ``latest``."""
    end = as_datetime(latest).replace(minute=0, second=0, microsecond=0)
    return [end - timedelta(hours=h) for h in range(hours)]
