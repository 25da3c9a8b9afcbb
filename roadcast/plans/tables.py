"""Jobs over the stored tables, one per report or dataset, each ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per name: ``road_catalog``,
``landed_payloads``, ``traffic_messages``, ``weather_messages`` and
``minute_speed_log``.  Forecast jobs replay at ``now``; when it is not given
they use the latest minute recorded in the log.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.schemas import TRAFFIC_DETAIL_COLUMNS, WEATHER_DETAIL_COLUMNS
from roadcast.functions.timefmt import MINUTE_FORMAT, as_datetime, parse_exact
from roadcast.operators import baseline as B
from roadcast.operators import decode as D
from roadcast.operators import drift as DR
from roadcast.operators import ingest as I
from roadcast.operators import log_repair as LR
from roadcast.operators import patterns as PT
from roadcast.operators import reports as RP
from roadcast.operators import series as S
from roadcast.operators import speed as SP
from roadcast.operators import summaries as SM
from roadcast.plans import backtest as BT
from roadcast.plans import forecast as FC
from roadcast.sources.catalog import active_roads as _active_roads, catalog_free_flow
from roadcast.sources.history import (
    history_from_log, history_normalize as _history_normalize, history_scan as read_history, whole_log,
)
from roadcast.session import materialize, scratch_path
from roadcast.sinks import files as sinks
from roadcast.sources.tables import read_table, spread

SETTINGS = FC.ForecastSettings()
#: Dates whose kind differs from that of their weekday: a make-up workday and a day off.
CALENDAR = {"2026-03-14": "workday", "2026-03-23": "rest"}


# Tables whose rows carry JSON text worth parsing in parallel.
_JSON_TABLES = {"traffic_messages", "weather_messages", "landed_payloads"}


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    df = read_table(spark, tables_dir, name)
    return spread(df) if name in _JSON_TABLES else df


def logged_span(spark: SparkSession, tables_dir: str) -> tuple[datetime, datetime]:
    """The first and the latest minute of the log that parse exactly."""
    minute = parse_exact(F.col("minute_bucket"), MINUTE_FORMAT)
    first, last = _t(spark, tables_dir, "minute_speed_log").agg(F.min(minute), F.max(minute)).first()
    if last is None:
        raise ValueError("the minute-speed log has no parseable minute")
    return first.replace(tzinfo=None), last.replace(tzinfo=None)


def latest_logged_minute(spark: SparkSession, tables_dir: str) -> datetime:
    """The latest minute of the log that parses exactly; the default replay time.

    The whole log is searched, since a day partition may hold other days' minutes.
    Pass ``now`` to jobs that should not read it all.
    """
    return logged_span(spark, tables_dir)[1]


def _now(spark, tables_dir, now):
    return now if now is not None else latest_logged_minute(spark, tables_dir)


def _history(spark, tables_dir, now, snapshots="latest"):
    path = f"{tables_dir.rstrip('/')}/minute_speed_log.parquet"
    return read_history(spark, path, now, SETTINGS.history_days, snapshots)


def _catalog_ff(spark, tables_dir):
    return catalog_free_flow(_t(spark, tables_dir, "road_catalog"))


# ---- catalog and landed payloads -------------------------------------------------------------

def active_roads(spark, tables_dir):
    return _active_roads(_t(spark, tables_dir, "road_catalog"))


def traffic_flatten(spark, tables_dir):
    return I.traffic_flatten(_t(spark, tables_dir, "landed_payloads"))


def weather_flatten(spark, tables_dir):
    return I.weather_flatten(_t(spark, tables_dir, "landed_payloads"))


def road_enrich(spark, tables_dir):
    return I.road_enrich(_t(spark, tables_dir, "landed_payloads"), _t(spark, tables_dir, "road_catalog"))


def collection_stamp(spark, tables_dir):
    return I.collection_stamp(_t(spark, tables_dir, "landed_payloads"))


def _ingest_round(spark, tables_dir, kind: str) -> str:
    """Publish the landed payloads of one kind as one round (messages and rejects) into a new folder."""
    from roadcast.plans.ingest import publish_round

    path = scratch_path(spark, "ingest")
    publish_round(_t(spark, tables_dir, "landed_payloads"), _t(spark, tables_dir, "road_catalog"), path, 0,
                  kinds=(kind,))
    return path


def traffic_ingest(spark, tables_dir):
    """Parse, quarantine, join the active catalog and publish; return the published traffic records."""
    from roadcast.plans.ingest import published_records

    return published_records(spark, _ingest_round(spark, tables_dir, "traffic"), "traffic")


def weather_ingest(spark, tables_dir):
    """Parse, quarantine and publish; return the published weather records."""
    from roadcast.plans.ingest import published_records

    return published_records(spark, _ingest_round(spark, tables_dir, "weather"), "weather")


def payload_rejects(spark, tables_dir):
    return I.payload_rejects(_t(spark, tables_dir, "landed_payloads"), _t(spark, tables_dir, "road_catalog"))


def message_publish(spark, tables_dir):
    """Publish traffic records as message text to a text folder, and read it back."""
    path = scratch_path(spark, "traffic-topic")
    sinks.publish_text(I.message_publish(I.traffic_ingest(_t(spark, tables_dir, "landed_payloads"),
                                                          _t(spark, tables_dir, "road_catalog"))), path)
    return spark.read.text(path)


def raw_archive(spark, tables_dir):
    """Append every landed response to an archive partitioned by kind and day, and read it back."""
    path = scratch_path(spark, "archive")
    sinks.write_archive(I.raw_archive(_t(spark, tables_dir, "landed_payloads")), path)
    return sinks.read_archive(spark, path)


# ---- topic messages -----------------------------------------------------------------------------

def traffic_decode(spark, tables_dir):
    return D.traffic_decode(_t(spark, tables_dir, "traffic_messages"))


def weather_decode(spark, tables_dir):
    return D.weather_decode(_t(spark, tables_dir, "weather_messages"))


def traffic_detail(spark, tables_dir):
    """Write the traffic detail table (Parquet by day, replacing the days written) and read it back."""
    path = scratch_path(spark, "traffic-detail")
    detail = D.traffic_detail(D.traffic_decode(_t(spark, tables_dir, "traffic_messages"), fields=TRAFFIC_DETAIL_COLUMNS))
    sinks.write_traffic_detail(detail, path)
    return sinks.read_traffic_detail(spark, path)


def weather_detail(spark, tables_dir):
    """Write the weather detail table (headerless CSV by day) and read it back."""
    path = scratch_path(spark, "weather-detail")
    detail = D.weather_detail(D.weather_decode(_t(spark, tables_dir, "weather_messages"), fields=WEATHER_DETAIL_COLUMNS))
    sinks.write_weather_detail(detail, path)
    return sinks.read_weather_detail(spark, path)


def _speed_records(spark, tables_dir):
    return D.traffic_decode(_t(spark, tables_dir, "traffic_messages"), fields=SP.SPEED_FIELDS)


def speed_validate(spark, tables_dir):
    return SP.speed_validate(_speed_records(spark, tables_dir))


def speed_impute(spark, tables_dir):
    return SP.speed_impute(_speed_records(spark, tables_dir))


def minute_speed(spark, tables_dir):
    """Write per-road, per-minute speeds (CSV with header by day) and read them back."""
    path = scratch_path(spark, "minute-speed")
    sinks.write_minute_speed(SP.minute_speed(_speed_records(spark, tables_dir)), path)
    return sinks.read_minute_speed(spark, path)


def imputation_mix(spark, tables_dir):
    return SP.imputation_mix(_speed_records(spark, tables_dir))


def traffic_reject_report(spark, tables_dir):
    """Store each rejected message's id and reason, and count messages by reason."""
    path = scratch_path(spark, "traffic-rejects")
    rejects = SP.traffic_rejects(_t(spark, tables_dir, "traffic_messages"))
    rejects.withColumn("rejected", F.col("reason") != "ok").write.partitionBy("rejected").parquet(path)
    return spark.read.parquet(path).groupBy("reason").agg(F.count("*").alias("messages"))


def _weather(spark, tables_dir):
    return D.weather_detail(D.weather_decode(_t(spark, tables_dir, "weather_messages"), fields=WEATHER_DETAIL_COLUMNS))


def weather_hourly(spark, tables_dir):
    return RP.weather_hourly(_weather(spark, tables_dir))


def weather_speed_effect(spark, tables_dir):
    """How fast each road runs in each kind of weather, over the whole log."""
    return RP.weather_speed_effect(whole_log(_t(spark, tables_dir, "minute_speed_log")), _weather(spark, tables_dir))


def minute_speed_reconcile(spark, tables_dir):
    """Compare the log with speeds computed anew from the topic; store every key by state, and count them."""
    path = scratch_path(spark, "reconcile")
    minutes = materialize(SP.minute_speed(_speed_records(spark, tables_dir)))
    LR.compare_log(minutes, _t(spark, tables_dir, "minute_speed_log")).write.partitionBy("state").parquet(path)
    return LR.count_states(spark.read.parquet(path))


def minute_speed_backfill(spark, tables_dir, log_path=None, run=1):
    """Compute the minutes that the log lacks from archived responses, write them, and read them back.

    They go to the log at ``log_path`` as ``run``, or to a new folder if the log is
    the table.  Repeating a run, or running again later, adds no minute twice.
    """
    responses = _t(spark, tables_dir, "landed_payloads").filter("kind = 'traffic'").distinct()
    records = I.traffic_ingest(responses, _t(spark, tables_dir, "road_catalog")).withColumn("msg_id", F.lit(None))
    log = (_t(spark, tables_dir, "minute_speed_log") if log_path is None
           else sinks.read_minute_runs(spark, log_path).filter(F.col("batch_id") != run))
    path = log_path or scratch_path(spark, "backfill")
    sinks.write_minute_speed(LR.missing_minutes(SP.minute_speed(records), log), path, run)
    return sinks.read_minute_runs(spark, path).filter(F.col("batch_id") == run).drop("batch_id")


def minute_speed_compact(spark, tables_dir):
    """Write a new log that has only each minute's final row, in few files per day, and read it back.

    The old log stays untouched; readers move to the new one when it is complete.
    """
    path = scratch_path(spark, "compacted-log")
    sinks.write_minute_speed(LR.compact(_t(spark, tables_dir, "minute_speed_log")), path)
    return sinks.read_minute_speed(spark, path)


def road_name_variants(spark, tables_dir):
    return RP.road_name_variants(_t(spark, tables_dir, "landed_payloads"), _t(spark, tables_dir, "road_catalog"))


def payload_schema_drift(spark, tables_dir):
    """Every field that the provider sends, with its types and dates."""
    return DR.payload_schema_drift(_t(spark, tables_dir, "landed_payloads"))


# ---- speed history and series ------------------------------------------------------------------

def history_scan(spark, tables_dir, now=None):
    return _history(spark, tables_dir, _now(spark, tables_dir, now))


def history_normalize(spark, tables_dir, now=None):
    now = _now(spark, tables_dir, now)
    return _history_normalize(_t(spark, tables_dir, "minute_speed_log"), now, SETTINGS.history_days)


def current_congestion(spark, tables_dir, now=None):
    hist = history_scan(spark, tables_dir, now)
    return SP.current_congestion(hist, _catalog_ff(spark, tables_dir))


def _ts(df: DataFrame) -> DataFrame:
    return df.withColumn("ts", F.timestamp_seconds(F.col("slot")))


def series_resample(spark, tables_dir, now=None):
    df = S.series_resample(history_scan(spark, tables_dir, now))
    return _ts(df).select("road_id", "granularity", "ts", "speed")


def series_grid(spark, tables_dir, now=None):
    df = S.series_grid(S.series_resample(history_scan(spark, tables_dir, now)))
    return _ts(df).select("road_id", "granularity", "ts", "speed")


def fill_seasonal(spark, tables_dir, now=None):
    df = S.fill_seasonal(S.series_grid(S.series_resample(history_scan(spark, tables_dir, now))))
    return _ts(df).select("road_id", "granularity", "ts", F.col("seasonal").alias("speed"))


def fill_interpolate(spark, tables_dir, now=None):
    df = S.fill_interpolate(S.fill_seasonal(S.series_grid(S.series_resample(history_scan(spark, tables_dir, now)))))
    return _ts(df).select("road_id", "granularity", "ts", F.col("interpolated").alias("speed"))


def _filled(spark, tables_dir, now):
    return S.series_fill(history_scan(spark, tables_dir, now))


def series_fill(spark, tables_dir, now=None):
    """Store the filled series for later steps, and return them."""
    path = scratch_path(spark, "series")
    _filled(spark, tables_dir, now).select("road_id", "granularity", "ts", "speed", "observed").write.parquet(path)
    return spark.read.parquet(path)


def series_profile(spark, tables_dir, now=None):
    return S.series_profile(_filled(spark, tables_dir, now)).select(
        "road_id", "granularity", "slots", "missing_rate", "median_speed")


def road_name_resolve(spark, tables_dir, now=None):
    return S.road_name_resolve(history_scan(spark, tables_dir, now))


def free_flow_resolve(spark, tables_dir, now=None):
    now = _now(spark, tables_dir, now)
    hist = history_scan(spark, tables_dir, now)
    return S.free_flow_resolve(S.series_profile(S.series_fill(hist)), hist, _catalog_ff(spark, tables_dir))


def stale_series_report(spark, tables_dir, now=None):
    now = _now(spark, tables_dir, now)
    profile = S.series_profile(S.series_fill(history_scan(spark, tables_dir, now)))
    return S.stale_series_report(profile, FC.now_seconds(now))


def _whole_history(spark, tables_dir):
    """Speed history over the whole log."""
    first, last = logged_span(spark, tables_dir)
    return history_from_log(_t(spark, tables_dir, "minute_speed_log"), last, (last - first).days + 1)


def _quarter_hours(history):
    """Observed speeds per road and quarter of an hour."""
    return S.series_resample(history, ("15m",)).filter("speed is not null").select("road_id", "slot", "speed")


def congestion_episodes(spark, tables_dir):
    """Each road's slowdowns over the whole log."""
    hist = _whole_history(spark, tables_dir)
    series = materialize(S.series_fill(hist, ("15m",)))
    return RP.congestion_episodes(series, S.free_flow_resolve(S.series_profile(series), hist, _catalog_ff(spark, tables_dir)))


def speed_level_shifts(spark, tables_dir):
    """When each road's usual speed changed for good."""
    return PT.level_shifts(_quarter_hours(_whole_history(spark, tables_dir)))


def congestion_spread(spark, tables_dir):
    """From which roads of its city each road's slowdowns come, and how long after."""
    cities = _t(spark, tables_dir, "minute_speed_log").select("road_id", "city")
    return PT.congestion_spread(_quarter_hours(_whole_history(spark, tables_dir)), cities)


def road_daily_shapes(spark, tables_dir):
    """Roads grouped by the hours of the week at which they slow down."""
    return PT.daily_shapes(_quarter_hours(_whole_history(spark, tables_dir)))


def speed_quantile_sketches(spark, tables_dir):
    """Store speed sketches per road, day and hour, and answer each road's quantiles by hour of day from them."""
    path = scratch_path(spark, "speed-sketches")
    SM.write_speed_sketches(_whole_history(spark, tables_dir), path)
    return SM.speed_quantiles(spark, path)


def calendar_forecast(spark, tables_dir, now=None, calendar=None):
    """Forecast the next day from days of the same kind, append it by day, and read it back.

    ``calendar`` gives the dates whose kind ('workday' or 'rest') differs from their weekday's.
    """
    now, path = _now(spark, tables_dir, now), scratch_path(spark, "calendar-forecast")
    speeds = _quarter_hours(history_scan(spark, tables_dir, now))
    rows = SM.calendar_forecast(speeds, FC.now_seconds(now), CALENDAR if calendar is None else calendar)
    rows.withColumn("day", F.to_date("predict_time")).write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def peak_flag(spark, tables_dir):
    log = _t(spark, tables_dir, "minute_speed_log")
    ts = log.select(parse_exact(F.col("minute_bucket"), MINUTE_FORMAT).alias("ts")).filter("ts IS NOT NULL").distinct()
    return ts.select("ts", B.peak_flag(F.col("ts"), SETTINGS.peak_windows).alias("is_peak"))


# ---- forecast building blocks ----------------------------------------------------------------------

def _prep_all(spark, tables_dir, now):
    """Filled series at both granularities whatever the time of day."""
    now = _now(spark, tables_dir, now)
    hist = history_scan(spark, tables_dir, now)
    return FC.prepare_series(hist, _catalog_ff(spark, tables_dir), now, SETTINGS, granularities=["15m", "1m"])


def _slot_ts(df: DataFrame, name: str = "predict_time") -> DataFrame:
    return df.withColumn(name, F.timestamp_seconds(F.col("predict_slot")))


def future_grid(spark, tables_dir, now=None):
    now = _now(spark, tables_dir, now)
    series = S.series_keys(history_scan(spark, tables_dir, now))
    return _slot_ts(B.future_grid(series, FC.now_seconds(now), SETTINGS.steps)).select(
        "road_id", "granularity", "predict_time", "horizon_minute")


def _lookup(prep):
    return FC._lookups(prep, SETTINGS)


def seasonal_lookup(spark, tables_dir, now=None):
    prep = _prep_all(spark, tables_dir, now)
    return _slot_ts(_lookup(prep)).select("road_id", "granularity", "predict_time", "yesterday", "last_week")


def weighted_baseline(spark, tables_dir, now=None):
    prep = _prep_all(spark, tables_dir, now)
    return _slot_ts(B.weighted_baseline(_lookup(prep), SETTINGS.weights)).select(
        "road_id", "granularity", "predict_time", "baseline")


def fallback_forecast(spark, tables_dir, now=None):
    prep = _prep_all(spark, tables_dir, now)
    return _slot_ts(B.fallback_forecast(_lookup(prep))).select(
        "road_id", "granularity", "predict_time", "value", "source")


def fallback_interval(spark, tables_dir, now=None):
    prep = _prep_all(spark, tables_dir, now)
    return _slot_ts(FC.fallback_rows(prep, SETTINGS)).select(
        "road_id", "granularity", "predict_time", "pred_speed", "lower_ci", "upper_ci")


def congestion_index(spark, tables_dir, now=None):
    prep = _prep_all(spark, tables_dir, now)
    rows = FC.fallback_rows(prep, SETTINGS).join(prep.free_flow.select(*S.SERIES, "free_flow_speed"), S.SERIES, "left")
    return _slot_ts(B.congestion_index(rows)).select("road_id", "granularity", "predict_time", "pred_congestion_index")


def baseline_residuals(spark, tables_dir, now=None):
    prep = _prep_all(spark, tables_dir, now)
    return B.baseline_residuals(prep.filled, SETTINGS.weights).select(
        "road_id", "granularity", "ts", "baseline", "residual")


def forecast_mae(spark, tables_dir, now=None):
    prep = _prep_all(spark, tables_dir, now)
    return B.forecast_mae(B.baseline_residuals(prep.filled, SETTINGS.weights))


def model_gate(spark, tables_dir, now=None):
    prep = _prep_all(spark, tables_dir, now)
    return B.model_gate(prep.profile, SETTINGS.min_samples, SETTINGS.max_missing)


# ---- forecast runs ---------------------------------------------------------------------------------

def _stored_forecasts(spark, forecasts):
    """Append forecasts as CSV by day and granularity (nothing when empty) and return what was written."""
    path = scratch_path(spark, "forecasts")
    return sinks.read_forecasts(spark, path) if sinks.write_forecasts(forecasts, path) else forecasts


def forecast_fallback_run(spark, tables_dir, now=None):
    now = _now(spark, tables_dir, now)
    hist = history_scan(spark, tables_dir, now)
    return _stored_forecasts(spark, FC.forecast_fallback_run(hist, _catalog_ff(spark, tables_dir), now, SETTINGS))


def _run(spark, tables_dir, now):
    now = _now(spark, tables_dir, now)
    hist = history_scan(spark, tables_dir, now)
    return FC.forecast_run(hist, _catalog_ff(spark, tables_dir), now, SETTINGS)


def forecast_run(spark, tables_dir, now=None):
    """Forecast, save the models and the run's summary, append the forecasts, and return them."""
    res = _run(spark, tables_dir, now)
    res.summary.write.json(scratch_path(spark, "forecast-summary"))
    sinks.save_models(res.models, scratch_path(spark, "models"))
    return _stored_forecasts(spark, res.forecasts)


def run_summary(spark, tables_dir, now=None):
    return _run(spark, tables_dir, now).summary


def fallback_backtest(spark, tables_dir, times=None):
    """Score fallback forecasts made at each time in ``times`` (default: the last 24 hours, hourly)."""
    if times is None:
        times = BT.full_hours(latest_logged_minute(spark, tables_dir) - timedelta(hours=1))
    return BT.fallback_backtest(_t(spark, tables_dir, "minute_speed_log"), times, SETTINGS)


def model_backtest(spark, tables_dir, times=None):
    """Score full forecasts made at each time in ``times`` (default: the last 24 full hours) beside the fallback."""
    if times is None:
        times = BT.full_hours(latest_logged_minute(spark, tables_dir))
    return BT.model_backtest(_t(spark, tables_dir, "minute_speed_log"), times, SETTINGS)


# ---- residual model ----------------------------------------------------------------------------------

def _fitted(spark, tables_dir, now=None):
    """Filled series at both granularities and one fitted model row per eligible series."""
    now = _now(spark, tables_dir, now)
    prep = _prep_all(spark, tables_dir, now)
    models, _ = FC.fit_residual_models(prep, SETTINGS, FC.model_version(now))
    return prep, models


def sarima_fit(spark, tables_dir, now=None):
    """Fitted seasonal ARIMA per eligible series: orders, coefficients, fit statistics and any error."""
    _, models = _fitted(spark, tables_dir, now)
    return models.select("road_id", "granularity", "version", "order", "params", "sigma2", "aic", "n_obs",
                         "n_resid", "bias", "q_lo", "q_hi", "resid_std", "error")


def _with_predict_time(fc: DataFrame, prep) -> DataFrame:
    step = S.step_of(F.col("granularity"))
    base = F.floor(prep.now_sec / step).cast("long") * step
    return fc.withColumn("predict_time", F.timestamp_seconds(base + F.col("k") * step)) \
             .withColumn("horizon_minute", (F.col("k") * step / 60).cast("long"))


def _registry(spark, models) -> str:
    from roadcast.session import scratch_path
    from roadcast.sinks.files import save_models

    path = scratch_path(spark, "models")
    save_models(models, path)
    return path


def sarima_forecast(spark, tables_dir, now=None):
    """Residual forecasts for the next steps, computed from each series' stored model."""
    from roadcast.operators.sarima import forecast_models
    from roadcast.sinks.files import load_latest_models

    prep, models = _fitted(spark, tables_dir, now)
    stored = load_latest_models(spark, _registry(spark, models))
    fc = forecast_models(stored, SETTINGS.steps)
    return _with_predict_time(fc, prep).select("road_id", "granularity", "predict_time", "horizon_minute",
                                               "residual_forecast")


def _model_rows(spark, tables_dir, now=None):
    prep, models = _fitted(spark, tables_dir, now)
    return _slot_ts(FC.model_forecast_rows(models, prep, SETTINGS))


def bias_calibrate(spark, tables_dir, now=None):
    """Baseline plus residual forecast, the bias from the model's last one-step residuals, and their sum."""
    rows = _model_rows(spark, tables_dir, now)
    return rows.select("road_id", "granularity", "predict_time", "horizon_minute",
                       (F.col("baseline") + F.col("residual_forecast")).alias("uncalibrated"), "bias",
                       F.col("_raw").alias("calibrated"))


def model_forecast(spark, tables_dir, now=None):
    """Clipped model speed forecast per series and step, with its parts."""
    rows = _model_rows(spark, tables_dir, now)
    return rows.select("road_id", "granularity", "predict_time", "horizon_minute", "baseline",
                       "residual_forecast", "bias", "pred_speed")


def residual_interval(spark, tables_dir, now=None):
    """Model prediction intervals from the 0.10 and 0.90 quantiles of the model's residuals."""
    rows = _model_rows(spark, tables_dir, now)
    return rows.select("road_id", "granularity", "predict_time", "horizon_minute", "pred_speed", "q_lo", "q_hi",
                       "lower_ci", "upper_ci")


def model_update(spark, tables_dir, now=None, fit_time=None):
    """Fit and store models at ``fit_time`` (a day before ``now``), then forecast ``now`` from them without fitting again."""
    now = as_datetime(_now(spark, tables_dir, now))
    fit_time = now - timedelta(days=1) if fit_time is None else fit_time
    catalog = _catalog_ff(spark, tables_dir)
    earlier = FC.prepare_series(history_scan(spark, tables_dir, fit_time), catalog, fit_time, SETTINGS)
    models, _ = FC.fit_residual_models(earlier, SETTINGS, FC.model_version(fit_time))
    stored = sinks.load_latest_models(spark, _registry(spark, models), FC.model_version(now))
    return _stored_forecasts(spark, FC.forecast_from_stored(history_scan(spark, tables_dir, now), catalog, now, stored, SETTINGS))


def model_registry_save(spark, tables_dir, now=None):
    """Store one model row per fitted series and read the registry back."""
    _, models = _fitted(spark, tables_dir, now)
    from roadcast.sinks.files import read_models

    path = _registry(spark, models)
    return read_models(spark, path).select("version", "road_id", "granularity", "freq", "samples", "missing_rate")


def model_registry_load(spark, tables_dir, now=None):
    """Forecast from the latest stored model of each series and check it equals the forecast made at fit time."""
    from roadcast.operators.sarima import forecast_models
    from roadcast.sinks.files import load_latest_models

    _, models = _fitted(spark, tables_dir, now)
    fresh = forecast_models(models, SETTINGS.steps).select(
        "road_id", "granularity", "k", F.col("residual_forecast").alias("_fresh"))
    stored = load_latest_models(spark, _registry(spark, models))
    loaded = forecast_models(stored, SETTINGS.steps).join(
        stored.select("road_id", "granularity", "version"), ["road_id", "granularity"])
    out = loaded.join(fresh, ["road_id", "granularity", "k"], "left")
    return out.select("road_id", "granularity", "version", F.col("k").alias("step"), "residual_forecast",
                      F.coalesce(F.col("residual_forecast") == F.col("_fresh"), F.lit(False)).alias("same_as_saved"))
