"""Forecast runs: fallback-only and seasonal baseline plus residual model.

One plan covers every road and granularity; nothing loops over roads on the
driver.  The filled series are materialised once (reliable checkpoint) because
the profile, the lookups, the residual training data and the model all read
them.  Only the one-row summary ever reaches the driver, and only when asked.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.functions.imputation import SPEED_MAX, SPEED_MIN
from roadcast.functions.numeric import clip, congestion_index as congestion_expr
from roadcast.functions.schemas import FORECAST_COLUMNS
from roadcast.functions.timefmt import as_datetime, epoch, from_epoch, ts_literal
from roadcast.operators.baseline import (
    DEFAULT_PEAK_WINDOWS, DEFAULT_WEIGHTS, baseline_residuals, fallback_forecast, fallback_interval,
    future_grid, model_gate, parse_peak_windows, seasonal_lookup, weighted_baseline,
)
from roadcast.operators.sarima import SarimaOrder, fit_models, forecast_models, update_models
from roadcast.operators.series import SERIES, free_flow_resolve, road_name_resolve, series_fill, series_profile
from roadcast.session import materialize
from roadcast.sources.history import history_window


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast parameters with their defaults."""
    history_days: int = 21
    steps: dict = field(default_factory=lambda: {"15m": 8, "1m": 30})
    bias_window_minutes: int = 60
    min_samples: int = 96
    max_missing: float = 0.20
    speed_min: float = SPEED_MIN
    speed_max: float = SPEED_MAX
    peak_windows: str = DEFAULT_PEAK_WINDOWS
    weights: tuple = DEFAULT_WEIGHTS
    orders: dict = field(default_factory=lambda: {"15m": ((1, 1, 1), (1, 1, 1, 96)), "1m": ((1, 0, 1), (0, 0, 0, 0))})
    short_term: bool = True
    quantiles: tuple = (0.10, 0.90)

    def granularities(self, now) -> list[str]:
        """'15m' always; '1m' too when short-term forecasts are on and ``now`` is in a peak window."""
        out = ["15m"]
        if self.short_term and is_peak(now, self.peak_windows):
            out.append("1m")
        return out

    def specs(self) -> dict:
        return {g: SarimaOrder.of(*o) for g, o in self.orders.items()}

    def bias_points(self) -> dict:
        return {"15m": max(1, self.bias_window_minutes // 15), "1m": max(1, self.bias_window_minutes // 1)}


def is_peak(now, windows: str = DEFAULT_PEAK_WINDOWS) -> bool:
    """Whether the time of day of ``now`` is inside a peak window, both ends inclusive."""
    t = as_datetime(now)
    tod = t.hour * 3600 + t.minute * 60 + t.second
    return any(a <= tod <= b for a, b in parse_peak_windows(windows))


def now_seconds(now) -> Column:
    return epoch(ts_literal(now))


def model_version(now) -> str:
    """Model versions derive from the forecast time, so a replay gives the same version."""
    return as_datetime(now).strftime("%Y%m%d%H%M%S")


@dataclass
class PreparedSeries:
    filled: DataFrame       # road_id, granularity, step, slot, ts, speed, observed (materialised)
    profile: DataFrame      # one row per series
    now_sec: Column
    names: DataFrame | None = None      # road_id, road_name
    free_flow: DataFrame | None = None  # road_id, granularity, free_flow_speed, source


def prepare_series(history: DataFrame, catalog_ff: DataFrame, now, settings: ForecastSettings,
                   granularities=None) -> PreparedSeries:
    """Fill the series of the run's granularities and derive their per-series tables."""
    grans = list(granularities or settings.granularities(now))
    history = history_window(history, now, settings.history_days)
    filled = materialize(series_fill(history, grans, settings.speed_min, settings.speed_max))
    profile = materialize(series_profile(filled))
    return PreparedSeries(
        filled=filled, profile=profile, names=road_name_resolve(history),
        free_flow=free_flow_resolve(profile, history, catalog_ff, settings.speed_max),
        now_sec=now_seconds(now))


def _forecast_rows(df: DataFrame, prep: PreparedSeries, version: Column, fallback: bool) -> DataFrame:
    """Attach name and free flow and shape the 12 forecast columns."""
    out = (df.join(prep.free_flow.select(*SERIES, "free_flow_speed"), SERIES, "left")
           .join(prep.names, "road_id", "left"))
    pt = from_epoch(F.col("predict_slot"))
    return out.select(
        "road_id", "road_name",
        F.date_format(pt, "yyyy-MM-dd HH:mm:ss").alias("predict_time"),
        F.col("horizon_minute").cast("long").alias("horizon_minute"),
        "granularity", "pred_speed",
        congestion_expr(F.col("pred_speed"), F.col("free_flow_speed")).alias("pred_congestion_index"),
        "lower_ci", "upper_ci", version.alias("model_version"),
        F.lit(fallback).alias("fallback_used"),
        F.date_format(pt, "yyyy-MM-dd").alias("dt"),
    )


def _lookups(prep: PreparedSeries, settings: ForecastSettings) -> DataFrame:
    future = future_grid(prep.profile, prep.now_sec, settings.steps)
    stats = prep.profile.select(*SERIES, "median_speed", "std_speed", "slots")
    return seasonal_lookup(future, prep.filled, prep.now_sec).join(stats, SERIES, "left")


def fallback_rows(prep: PreparedSeries, settings: ForecastSettings) -> DataFrame:
    """Fallback forecast slots (before the output columns are shaped)."""
    fb = fallback_interval(fallback_forecast(_lookups(prep, settings)), settings.speed_min, settings.speed_max)
    return fb


def forecast_fallback_run(history: DataFrame, catalog_ff: DataFrame, now,
                          settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Forecast every series with the hierarchical fallback only."""
    prep = prepare_series(history, catalog_ff, now, settings)
    return _forecast_rows(fallback_rows(prep, settings), prep, F.lit("fallback"), True)


@dataclass
class ForecastResult:
    forecasts: DataFrame    # the 12 forecast columns
    models: DataFrame       # fitted model rows, with version and series metadata
    gate: DataFrame         # model_gate rows plus model errors
    summary: DataFrame      # one row of counters and warnings
    prep: PreparedSeries


def eligible_residuals(prep: PreparedSeries, gate: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Baseline residuals of the series that passed the gate."""
    eligible = gate.filter("eligible").select(*SERIES)
    return baseline_residuals(prep.filled, settings.weights).join(eligible, SERIES, "left_semi")


def fit_residual_models(prep: PreparedSeries, settings: ForecastSettings, version: str) -> tuple[DataFrame, DataFrame]:
    """Gate the series, fit the eligible ones and return (model rows, gate rows)."""
    gate = model_gate(prep.profile, settings.min_samples, settings.max_missing)
    models = fit_models(eligible_residuals(prep, gate, settings), settings.specs(), settings.bias_points(), tuple(settings.quantiles))
    models = (models.join(prep.profile.select(*SERIES, "slots", "missing_rate"), SERIES, "left")
              .withColumn("version", F.lit(version))
              .withColumn("freq", F.when(F.col("granularity") == "15m", "15min").otherwise("1min"))
              .withColumn("samples", F.col("slots").cast("long")))
    return materialize(models), gate


def model_forecast_rows(models: DataFrame, prep: PreparedSeries, settings: ForecastSettings) -> DataFrame:
    """Model forecasts: clip(baseline + residual forecast + bias) with residual-quantile intervals.

    Rows with a model error or a non-finite value are left out (they fall back).
    """
    resid_fc = forecast_models(models, settings.steps)
    base = weighted_baseline(_lookups(prep, settings), settings.weights)
    base = base.withColumn("k", (F.col("horizon_minute") * 60 / F.col("step")).cast("int"))
    m = models.select(*SERIES, "bias", "q_lo", "q_hi", "resid_std", "n_resid")
    df = base.join(resid_fc, [*SERIES, "k"], "inner").join(m, SERIES, "inner")
    raw = F.col("baseline") + F.col("residual_forecast") + F.coalesce(F.col("bias"), F.lit(0.0))
    df = df.withColumn("_raw", raw).withColumn("pred_speed", clip(F.col("_raw"), settings.speed_min, settings.speed_max))
    return residual_interval(df.filter(F.col("error").isNull() & F.col("pred_speed").isNotNull()))


def complete_model_rows(models: DataFrame, prep: PreparedSeries,
                        settings: ForecastSettings) -> tuple[DataFrame, DataFrame]:
    """Model forecasts of the series that have a finite value for every step, and those series."""
    modelled = materialize(model_forecast_rows(models, prep, settings))
    want = F.when(F.col("granularity") == "15m", F.lit(int(settings.steps.get("15m", 0)))) \
            .otherwise(F.lit(int(settings.steps.get("1m", 0))))
    complete = modelled.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == want).select(*SERIES)
    return modelled.join(complete, SERIES, "left_semi"), complete


def residual_interval(df: DataFrame) -> DataFrame:
    """Bounds = prediction plus the residual quantiles (q_lo, q_hi).

    With no residuals the bounds are +-5; with quantiles that are not numbers,
    +- the residuals' standard deviation, else +-5.  Bounds are not clipped.
    """
    has_q = F.col("q_lo").isNotNull() & F.col("q_hi").isNotNull() & ~F.isnan("q_lo") & ~F.isnan("q_hi")
    width = F.coalesce(F.when(~F.isnan("resid_std"), F.col("resid_std")), F.lit(5.0))
    no_resid = F.coalesce(F.col("n_resid"), F.lit(0)) == 0
    lower = (F.when(no_resid, F.col("pred_speed") - 5.0).when(has_q, F.col("pred_speed") + F.col("q_lo"))
             .otherwise(F.col("pred_speed") - width))
    upper = (F.when(no_resid, F.col("pred_speed") + 5.0).when(has_q, F.col("pred_speed") + F.col("q_hi"))
             .otherwise(F.col("pred_speed") + width))
    return df.withColumn("lower_ci", lower).withColumn("upper_ci", upper)


def forecasts_from(models: DataFrame, prep: PreparedSeries, settings: ForecastSettings) -> tuple[DataFrame, DataFrame]:
    """Forecasts of all series, from ``models`` (with their ``version``) or else the fallback; and the series that models served.

    The forecasts are computed once and kept, since callers write, count and return them.
    """
    modelled, complete = complete_model_rows(models, prep, settings)
    modelled = modelled.join(models.select(*SERIES, "version"), SERIES)
    fb = fallback_rows(prep, settings).join(complete, SERIES, "left_anti")
    return materialize(_forecast_rows(modelled, prep, F.col("version"), False)
                       .unionByName(_forecast_rows(fb, prep, F.lit("fallback"), True))), complete


def forecast_from_stored(history: DataFrame, catalog_ff: DataFrame, now, models: DataFrame,
                         settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Forecasts for ``now`` from models stored earlier, brought up to date with the newest speeds but not fitted again.

    Series without a stored model, or that fail the gate now, get the fallback.
    """
    prep = prepare_series(history, catalog_ff, now, settings)
    gate = model_gate(prep.profile, settings.min_samples, settings.max_missing)
    current = update_models(eligible_residuals(prep, gate, settings), models, settings.bias_points(), tuple(settings.quantiles))
    current = materialize(current.join(models.select(*SERIES, "version"), SERIES))
    return forecasts_from(current, prep, settings)[0]


def forecast_run(history: DataFrame, catalog_ff: DataFrame, now,
                 settings: ForecastSettings = ForecastSettings()) -> ForecastResult:
    """Seasonal baseline plus residual model per eligible series; fallback for the rest.

    A series falls back when it fails the gate, when its fit fails, or when any
    of its forecast steps is not finite; the fallback covers all its steps.
    """
    version = model_version(now)
    prep = prepare_series(history, catalog_ff, now, settings)
    models, gate = fit_residual_models(prep, settings, version)
    forecasts, complete = forecasts_from(models, prep, settings)
    errors = models.filter(F.col("error").isNotNull()).select(*SERIES, F.col("error").alias("model_error"))
    gate = gate.join(errors, SERIES, "left")
    summary = run_summary(forecasts, prep.names, gate, complete)
    return ForecastResult(forecasts=forecasts.select(*FORECAST_COLUMNS), models=models, gate=gate,
                          summary=summary, prep=prep)


def run_summary(forecasts: DataFrame, roads: DataFrame, gate: DataFrame, modelled_series: DataFrame) -> DataFrame:
    """One row: rows written, roads seen, roads with output, roads that fell back, and warnings.

    ``roads`` has one row per road in the history window.  With no history the
    counters are zero and the only warning is 'empty_input'.  Road rows and
    warning rows are stacked and reduced by one global aggregate (no join).
    """
    per_road = forecasts.groupBy("road_id").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or("fallback_used").alias("fell_back"))
    road_rows = roads.select("road_id").join(per_road, "road_id", "left").select(
        F.lit(True).alias("is_road"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("fell_back"), F.lit(False)).alias("fell_back"), F.lit(None).cast("string").alias("warning"))
    fallen = gate.join(modelled_series, SERIES, "left_anti")
    text = F.concat_ws(" ", F.lit("fallback"), F.col("road_id"), F.col("granularity"),
                       F.coalesce(F.col("reason"), F.col("model_error"), F.lit("model_failed")))
    warn_rows = fallen.select(F.lit(False).alias("is_road"), F.lit(0).cast("long").alias("rows"),
                              F.lit(False).alias("fell_back"), text.alias("warning"))
    out = road_rows.unionByName(warn_rows).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_written"),
        F.count_if("is_road").cast("long").alias("roads_total"),
        F.count_if(F.col("is_road") & (F.col("rows") > 0)).cast("long").alias("roads_success"),
        F.count_if(F.col("is_road") & F.col("fell_back")).cast("long").alias("roads_fallback"),
        F.sort_array(F.collect_list("warning")).alias("warnings"))
    return out.select("rows_written", "roads_total", "roads_success", "roads_fallback",
                      F.when(F.col("roads_total") == 0, F.array(F.lit("empty_input")))
                      .otherwise(F.col("warnings")).alias("warnings"))
