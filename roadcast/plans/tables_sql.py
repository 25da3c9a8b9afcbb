"""Reference SQL (DuckDB) for the table jobs whose result can be stated exactly.

Each constant is an independent statement of what one job in ``tables.py``
returns, written over the same tables registered as views under their names.
The forecast statements replay at the latest minute of the log, as the jobs do
by default.  Tests run both and compare rows.
"""

from __future__ import annotations

_SPACE = r"'^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$'"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, {_SPACE}, '', 'g')"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({_trim(x)}, {_DECIMAL}) THEN CAST({_trim(x)} AS DOUBLE) END)"


def _s(j: str, p: str) -> str:
    return f"json_extract_string({j}, '{p}')"


def _i(j: str, p: str) -> str:
    return (f"(CASE WHEN json_type({j}, '{p}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({j}, '{p}') AS INTEGER) END)")


def _d(j: str, p: str) -> str:
    return (f"(CASE WHEN json_type({j}, '{p}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string({j}, '{p}') AS DOUBLE) END)")


def _obj(text: str) -> str:
    """The text as JSON when it is a JSON object, else null."""
    return f"(CASE WHEN json_valid({text}) THEN (CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END) END)"


_CATALOG_TEXT = ["road_id", "road_name", "city", "district", "center_lng", "center_lat", "display_order", "remark"]

_ACTIVE = f"""active AS (
  SELECT {', '.join(f"coalesce({_trim(c)}, '') AS {c}" for c in _CATALOG_TEXT)},
         {_num('free_flow_speed')} AS free_flow_speed
  FROM road_catalog
  WHERE {_trim('is_active')} = '1')"""

_LOOKUP = """lookup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY road_id ORDER BY free_flow_speed DESC NULLS LAST, road_name) AS rn
    FROM active WHERE road_name <> '') WHERE rn = 1)"""

_CAT_FF = f"""cat_ff AS (
  SELECT {_trim('road_id')} AS road_id, max({_num('free_flow_speed')}) AS catalog_free_flow
  FROM road_catalog
  WHERE {_trim('road_id')} IS NOT NULL AND {_num('free_flow_speed')} > 0
  GROUP BY 1)"""

# ---- landed payloads ---------------------------------------------------------------------------

_LANDED = f"""lp AS (SELECT *, {_obj('payload')} AS j FROM landed_payloads)"""

_TRAFFIC_ROWS = """roads AS (
  SELECT lp.*, r.road
  FROM lp, unnest(CASE WHEN json_type(lp.j, '$.road_traffic') = 'ARRAY'
                       THEN json_extract(lp.j, '$.road_traffic[*]') END) AS r(road)
  WHERE lp.kind = 'traffic' AND lp.j IS NOT NULL),
secs AS (
  SELECT roads.*, s.sec
  FROM roads, unnest(CASE WHEN json_type(roads.road, '$.congestion_sections') = 'ARRAY'
                               AND json_array_length(roads.road, '$.congestion_sections') > 0
                          THEN json_extract(roads.road, '$.congestion_sections[*]')
                          ELSE [NULL::JSON] END) AS s(sec))"""

_SECTION_COLS = f"""{_s('sec', '$.section_desc')} AS section_desc, {_i('sec', '$.road_type')} AS road_type,
  {_i('sec', '$.congestion_distance')} AS congestion_distance, {_d('sec', '$.speed')} AS speed,
  {_i('sec', '$.status')} AS section_status, {_s('sec', '$.congestion_trend')} AS congestion_trend"""

TRAFFIC_FLATTEN = f"""WITH {_LANDED},
{_TRAFFIC_ROWS}
SELECT file_name, road_id, {_i('j', '$.status')} AS api_status, {_s('j', '$.message')} AS api_message,
  {_s('j', '$.description')} AS description, {_i('j', '$.evaluation.status')} AS overall_status,
  {_s('j', '$.evaluation.status_desc')} AS overall_status_desc, {_s('road', '$.road_name')} AS road_name,
  {_SECTION_COLS}
FROM secs"""

_WEATHER_COLS = f"""{_i('j', '$.status')} AS api_status, {_s('j', '$.message')} AS api_message,
  {_s('j', '$.result.location.country')} AS country, {_s('j', '$.result.location.province')} AS province,
  {_s('j', '$.result.location.city')} AS city, {_s('j', '$.result.location.name')} AS district,
  {_s('j', '$.result.location.id')} AS district_id, {_s('j', '$.result.now.text')} AS weather_text,
  {_d('j', '$.result.now.temp')} AS temperature, {_d('j', '$.result.now.feels_like')} AS feels_like,
  {_i('j', '$.result.now.rh')} AS humidity, {_s('j', '$.result.now.wind_class')} AS wind_class,
  {_s('j', '$.result.now.wind_dir')} AS wind_dir, {_d('j', '$.result.now.prec_1h')} AS precipitation_1h,
  {_i('j', '$.result.now.clouds')} AS clouds, {_i('j', '$.result.now.vis')} AS visibility,
  {_i('j', '$.result.now.aqi')} AS aqi, {_i('j', '$.result.now.pm25')} AS pm25, {_i('j', '$.result.now.pm10')} AS pm10,
  {_i('j', '$.result.now.pressure')} AS pressure, {_s('j', '$.result.now.uptime')} AS raw_collect_time"""

WEATHER_FLATTEN = f"""WITH {_LANDED}
SELECT file_name, {_WEATHER_COLS}
FROM lp WHERE kind = 'weather' AND j IS NOT NULL"""

WEATHER_INGEST_FIELDS = f"""WITH {_LANDED}
SELECT 'mapapi_weather' AS source, 'weather' AS data_type, {_i('j', '$.status')} AS api_status,
  {_s('j', '$.message')} AS api_message,
  strftime(collected_at, '%Y-%m-%d %H:%M:%S') AS collect_time, strftime(collected_at, '%Y-%m-%d') AS dt,
  {_s('j', '$.result.location.country')} AS country, {_s('j', '$.result.location.province')} AS province,
  {_s('j', '$.result.location.city')} AS city, {_s('j', '$.result.location.name')} AS district,
  {_s('j', '$.result.location.id')} AS district_id, {_s('j', '$.result.now.text')} AS weather_text,
  {_d('j', '$.result.now.temp')} AS temperature, {_d('j', '$.result.now.feels_like')} AS feels_like,
  {_i('j', '$.result.now.rh')} AS humidity, {_s('j', '$.result.now.wind_class')} AS wind_class,
  {_s('j', '$.result.now.wind_dir')} AS wind_dir, {_d('j', '$.result.now.prec_1h')} AS precipitation_1h,
  {_i('j', '$.result.now.clouds')} AS clouds, {_i('j', '$.result.now.vis')} AS visibility,
  {_i('j', '$.result.now.aqi')} AS aqi, {_i('j', '$.result.now.pm25')} AS pm25, {_i('j', '$.result.now.pm10')} AS pm10,
  {_i('j', '$.result.now.pressure')} AS pressure, {_s('j', '$.result.now.uptime')} AS raw_collect_time,
  payload AS raw_json
FROM lp WHERE kind = 'weather' AND j IS NOT NULL"""

ACTIVE_ROADS = f"""WITH {_ACTIVE}
SELECT * FROM active"""

ROAD_ENRICH = f"""WITH {_ACTIVE}, {_LOOKUP}
SELECT t.file_name, t.road_id, l.road_name AS catalog_road_name, l.city, l.district, l.center_lng, l.center_lat,
       l.free_flow_speed
FROM landed_payloads t JOIN lookup l ON {_trim('t.road_id')} = l.road_id
WHERE t.kind = 'traffic'"""

COLLECTION_STAMP = """SELECT file_name, kind, strftime(collected_at, '%Y-%m-%d %H:%M:%S') AS collect_time,
       strftime(collected_at, '%Y-%m-%d') AS dt
FROM landed_payloads"""

RAW_ARCHIVE = r"""SELECT kind, strftime(collected_at, '%Y-%m-%d') AS dt,
       regexp_replace(file_name, '\.json$', '') AS archive_name,
       strftime(collected_at, '%Y-%m-%d %H:%M:%S') AS collect_time, payload
FROM landed_payloads"""

PAYLOAD_REJECTS = f"""WITH {_ACTIVE}, {_LOOKUP}, {_LANDED},
tagged AS (
  SELECT lp.*, l.road_id IS NOT NULL AS known
  FROM lp LEFT JOIN lookup l ON {_trim('lp.road_id')} = l.road_id),
r AS (
  SELECT file_name, kind, road_id, collected_at,
    CASE WHEN coalesce({_trim('payload')}, '') = '' THEN 'empty'
         WHEN j IS NULL THEN 'malformed'
         WHEN kind = 'traffic' AND NOT known THEN 'unknown_road' END AS reason
  FROM tagged)
SELECT * FROM r WHERE reason IS NOT NULL"""

# ---- topic messages ------------------------------------------------------------------------------

_DECODED = f"""m AS (SELECT msg_id, value, {_obj('value')} AS j FROM traffic_messages),
dec AS (
  SELECT msg_id, j IS NOT NULL AS is_object,
    {_s('j', '$.collect_time')} AS collect_time, {_s('j', '$.dt')} AS dt, {_s('j', '$.road_id')} AS road_id,
    {_s('j', '$.city')} AS city, {_s('j', '$.district')} AS district, {_d('j', '$.free_flow_speed')} AS free_flow_speed,
    {_s('j', '$.road_name')} AS road_name, {_s('j', '$.description')} AS description,
    {_i('j', '$.overall_status')} AS overall_status, {_s('j', '$.overall_status_desc')} AS overall_status_desc,
    {_s('j', '$.section_desc')} AS section_desc, {_i('j', '$.road_type')} AS road_type,
    {_i('j', '$.congestion_distance')} AS congestion_distance, {_d('j', '$.speed')} AS speed,
    {_i('j', '$.section_status')} AS section_status, {_s('j', '$.congestion_trend')} AS congestion_trend
  FROM m)"""

_RATED = """val AS (
  SELECT *, try_strptime(collect_time, '%Y-%m-%d %H:%M:%S') AS collect_ts,
         CASE WHEN speed BETWEEN 0 AND 150 THEN speed END AS raw_speed,
         coalesce(section_status, overall_status) AS code
  FROM dec
  WHERE road_id IS NOT NULL AND road_name IS NOT NULL AND dt IS NOT NULL
    AND try_strptime(collect_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
rule AS (
  SELECT *,
    CASE WHEN raw_speed IS NOT NULL THEN 'api'
         WHEN free_flow_speed IS NULL THEN NULL
         WHEN contains(overall_status_desc, '严重') OR code = 4 THEN 'estimated_severe'
         WHEN contains(overall_status_desc, '拥堵') OR code = 3 THEN 'estimated_congested'
         WHEN contains(overall_status_desc, '缓行') OR code = 2 THEN 'estimated_slow'
         WHEN contains(overall_status_desc, '畅通') OR contains(overall_status_desc, '通畅') OR code = 1 OR code IS NULL
           THEN 'estimated_free_flow' END AS rule_label
  FROM val),
est AS (
  SELECT *,
    CASE rule_label WHEN 'api' THEN raw_speed
      WHEN 'estimated_severe' THEN 0.30::DOUBLE * free_flow_speed
      WHEN 'estimated_congested' THEN 0.50::DOUBLE * free_flow_speed
      WHEN 'estimated_slow' THEN 0.75::DOUBLE * free_flow_speed
      WHEN 'estimated_free_flow' THEN free_flow_speed END AS est_speed
  FROM rule),
rated AS (
  SELECT *, CASE WHEN est_speed BETWEEN 0 AND 150 THEN est_speed END AS final_speed,
            CASE WHEN est_speed BETWEEN 0 AND 150 THEN rule_label END AS speed_source
  FROM est)"""

TRAFFIC_DECODE = f"""WITH m AS (SELECT msg_id, value, {_obj('value')} AS j FROM traffic_messages)
SELECT msg_id, {_s('j', '$.source')} AS source, {_s('j', '$.data_type')} AS data_type,
  {_i('j', '$.api_status')} AS api_status, {_s('j', '$.api_message')} AS api_message,
  {_s('j', '$.collect_time')} AS collect_time, {_s('j', '$.dt')} AS dt, {_s('j', '$.road_id')} AS road_id,
  {_s('j', '$.city')} AS city, {_s('j', '$.district')} AS district, {_s('j', '$.center_lng')} AS center_lng,
  {_s('j', '$.center_lat')} AS center_lat, {_d('j', '$.free_flow_speed')} AS free_flow_speed,
  {_s('j', '$.road_name')} AS road_name, {_s('j', '$.description')} AS description,
  {_i('j', '$.overall_status')} AS overall_status, {_s('j', '$.overall_status_desc')} AS overall_status_desc,
  {_s('j', '$.section_desc')} AS section_desc, {_i('j', '$.road_type')} AS road_type,
  {_i('j', '$.congestion_distance')} AS congestion_distance, {_d('j', '$.speed')} AS speed,
  {_i('j', '$.section_status')} AS section_status, {_s('j', '$.congestion_trend')} AS congestion_trend,
  {_s('j', '$.raw_json_full')} AS raw_json_full, {_s('j', '$.raw_json_road')} AS raw_json_road,
  {_s('j', '$.raw_json_section')} AS raw_json_section
FROM m"""

TRAFFIC_DETAIL = f"""WITH {_DECODED}
SELECT collect_time, city, district, road_id, road_name, description, overall_status, overall_status_desc,
       section_desc, road_type, congestion_distance, speed, section_status, congestion_trend, dt
FROM dec WHERE road_name IS NOT NULL AND collect_time IS NOT NULL AND dt IS NOT NULL"""

WEATHER_DETAIL = f"""WITH m AS (SELECT msg_id, {_obj('value')} AS j FROM weather_messages),
dec AS (
  SELECT {_s('j', '$.collect_time')} AS collect_time, {_s('j', '$.country')} AS country,
    {_s('j', '$.province')} AS province, {_s('j', '$.city')} AS city, {_s('j', '$.district')} AS district,
    {_s('j', '$.district_id')} AS district_id, {_s('j', '$.weather_text')} AS weather_text,
    {_d('j', '$.temperature')} AS temperature, {_d('j', '$.feels_like')} AS feels_like,
    {_i('j', '$.humidity')} AS humidity, {_s('j', '$.wind_class')} AS wind_class, {_s('j', '$.wind_dir')} AS wind_dir,
    {_d('j', '$.precipitation_1h')} AS precipitation_1h, {_i('j', '$.clouds')} AS clouds,
    {_i('j', '$.visibility')} AS visibility, {_i('j', '$.aqi')} AS aqi, {_i('j', '$.pm25')} AS pm25,
    {_i('j', '$.pm10')} AS pm10, {_i('j', '$.pressure')} AS pressure, {_s('j', '$.dt')} AS dt
  FROM m)
SELECT * FROM dec WHERE city IS NOT NULL AND collect_time IS NOT NULL AND dt IS NOT NULL"""

SPEED_VALIDATE = f"""WITH {_DECODED}, {_RATED}
SELECT msg_id, road_id, road_name, collect_ts, raw_speed FROM val"""

SPEED_IMPUTE = f"""WITH {_DECODED}, {_RATED}
SELECT msg_id, final_speed, speed_source FROM rated WHERE final_speed IS NOT NULL"""

MINUTE_SPEED = f"""WITH {_DECODED}, {_RATED}
SELECT dt, strftime(date_trunc('minute', collect_ts), '%Y-%m-%d %H:%M:00') AS minute_bucket, city, district,
       road_id, road_name, avg(final_speed) AS avg_speed, count(*)::BIGINT AS record_count,
       count(*) FILTER (WHERE speed_source = 'api')::BIGINT AS api_count,
       count(*) FILTER (WHERE speed_source <> 'api')::BIGINT AS estimated_count
FROM rated WHERE final_speed IS NOT NULL
GROUP BY ALL"""

DEDUPLICATED_MINUTES = MINUTE_SPEED.replace("FROM traffic_messages", "FROM (SELECT min(msg_id) AS msg_id, value FROM traffic_messages GROUP BY value)")

IMPUTATION_MIX = f"""WITH {_DECODED}, {_RATED}
SELECT road_id, dt,
  count(*) FILTER (WHERE speed_source = 'api')::BIGINT AS api,
  count(*) FILTER (WHERE speed_source = 'estimated_severe')::BIGINT AS estimated_severe,
  count(*) FILTER (WHERE speed_source = 'estimated_congested')::BIGINT AS estimated_congested,
  count(*) FILTER (WHERE speed_source = 'estimated_slow')::BIGINT AS estimated_slow,
  count(*) FILTER (WHERE speed_source = 'estimated_free_flow')::BIGINT AS estimated_free_flow,
  count(*) FILTER (WHERE speed_source IS NULL)::BIGINT AS dropped
FROM rated GROUP BY ALL"""

TRAFFIC_REJECT_REPORT = f"""WITH {_DECODED}, {_RATED},
reasons AS (
  SELECT CASE WHEN NOT d.is_object THEN 'malformed'
              WHEN d.road_id IS NULL OR d.road_name IS NULL OR d.dt IS NULL THEN 'missing_field'
              WHEN try_strptime(d.collect_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
              WHEN r.final_speed IS NULL THEN 'no_speed'
              ELSE 'ok' END AS reason
  FROM dec d LEFT JOIN rated r USING (msg_id))
SELECT reason, count(*)::BIGINT AS messages FROM reasons GROUP BY reason"""

# ---- history and series ----------------------------------------------------------------------------

_NOW = """params AS (
  SELECT max(try_strptime(minute_bucket, '%Y-%m-%d %H:%M:00')) AS now FROM minute_speed_log)"""

_HISTORY = f"""{_NOW},
lg AS (
  SELECT l.*, try_strptime(l.minute_bucket, '%Y-%m-%d %H:%M:00') AS ts
  FROM minute_speed_log l),
win AS (
  SELECT lg.* FROM lg, params
  WHERE lg.road_id IS NOT NULL AND lg.ts IS NOT NULL
    AND lg.ts BETWEEN params.now - INTERVAL 21 DAY AND params.now),
top AS (
  SELECT *, max(record_count) OVER (PARTITION BY dt, minute_bucket, city, district, road_id, road_name) AS mx
  FROM win),
hist AS (
  SELECT road_id, road_name, ts, avg(avg_speed) AS avg_speed, NULL::DOUBLE AS free_flow_speed
  FROM top WHERE record_count = mx
  GROUP BY dt, minute_bucket, city, district, road_id, road_name, ts)"""

_SERIES = f"""{_HISTORY},
per_ts AS (
  SELECT road_id, ts,
    avg(CASE WHEN avg_speed IS NULL OR isnan(avg_speed) THEN NULL ELSE least(greatest(avg_speed, 0), 150) END) AS v
  FROM hist GROUP BY road_id, ts),
gran AS (SELECT * FROM (VALUES ('15m', 900), ('1m', 60)) g(granularity, step)),
res AS (
  SELECT road_id, granularity, step, (floor(epoch(ts) / step) * step)::BIGINT AS slot, avg(v) AS speed
  FROM per_ts, gran GROUP BY ALL),
bounds AS (SELECT road_id, granularity, step, min(slot) AS lo, max(slot) AS hi FROM res GROUP BY ALL),
grid0 AS (SELECT road_id, granularity, step, unnest(generate_series(lo, hi, step)) AS slot FROM bounds),
grid AS (SELECT g.*, r.speed FROM grid0 g LEFT JOIN res r USING (road_id, granularity, step, slot)),
seas AS (
  SELECT a.*, coalesce(a.speed, d.speed, w.speed) AS seasonal
  FROM grid a
  LEFT JOIN grid d ON d.road_id = a.road_id AND d.granularity = a.granularity AND d.slot = a.slot - 86400
  LEFT JOIN grid w ON w.road_id = a.road_id AND w.granularity = a.granularity AND w.slot = a.slot - 604800),
nb AS (
  SELECT *,
    last_value(seasonal IGNORE NULLS) OVER (PARTITION BY road_id, granularity ORDER BY slot
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN seasonal IS NOT NULL THEN slot END IGNORE NULLS) OVER (PARTITION BY road_id, granularity
      ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    first_value(seasonal IGNORE NULLS) OVER (PARTITION BY road_id, granularity ORDER BY slot
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN seasonal IS NOT NULL THEN slot END IGNORE NULLS) OVER (PARTITION BY road_id, granularity
      ORDER BY slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM seas),
interp AS (
  SELECT *, coalesce(seasonal,
    CASE WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (slot - pp)::DOUBLE / (np - pp)::DOUBLE END,
    pv, nv) AS interpolated
  FROM nb),
filled AS (
  SELECT road_id, granularity, step, slot, make_timestamp(slot * 1000000) AS ts,
         coalesce(interpolated, 0.0) AS speed, speed IS NOT NULL AS observed
  FROM interp),
profile AS (
  SELECT road_id, granularity, any_value(step) AS step, count(*)::BIGINT AS slots,
    (count(*) FILTER (WHERE NOT observed))::DOUBLE / count(*) AS missing_rate,
    quantile_cont(speed, 0.5) AS median_speed, stddev_samp(speed) AS std_speed,
    quantile_cont(speed, 0.9) AS p90_speed, max(slot) AS last_slot
  FROM filled GROUP BY road_id, granularity)"""

HISTORY_SCAN = f"""WITH {_HISTORY}
SELECT road_id, road_name, ts, avg_speed, free_flow_speed FROM hist"""

HISTORY_NORMALIZE = f"""WITH {_NOW},
n AS (
  SELECT l.*, CASE WHEN regexp_full_match(minute_bucket,
      '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})[ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?')
    THEN try_strptime(replace(replace(minute_bucket, '/', '-'), 'T', ' ')
                      || CASE WHEN length(minute_bucket) = 16 THEN ':00' ELSE '' END, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM minute_speed_log l)
SELECT road_id, road_name, ts, avg_speed, NULL::DOUBLE AS free_flow_speed
FROM n, params WHERE ts BETWEEN params.now - INTERVAL 21 DAY AND params.now"""

SERIES_RESAMPLE = f"""WITH {_SERIES}
SELECT road_id, granularity, make_timestamp(slot * 1000000) AS ts, speed FROM res"""

SERIES_GRID = f"""WITH {_SERIES}
SELECT road_id, granularity, make_timestamp(slot * 1000000) AS ts, speed FROM grid"""

FILL_SEASONAL = f"""WITH {_SERIES}
SELECT road_id, granularity, make_timestamp(slot * 1000000) AS ts, seasonal AS speed FROM seas"""

FILL_INTERPOLATE = f"""WITH {_SERIES}
SELECT road_id, granularity, make_timestamp(slot * 1000000) AS ts, interpolated AS speed FROM interp"""

SERIES_FILL = f"""WITH {_SERIES}
SELECT road_id, granularity, ts, speed, observed FROM filled"""

SERIES_PROFILE = f"""WITH {_SERIES}
SELECT road_id, granularity, slots, missing_rate, median_speed FROM profile"""

ROAD_NAME_RESOLVE = f"""WITH {_HISTORY}
SELECT road_id, coalesce(min_by(road_name, (ts, road_name)) FILTER (WHERE road_name IS NOT NULL), road_id) AS road_name
FROM hist GROUP BY road_id"""

_FREE_FLOW = f"""{_CAT_FF},
ff AS (
  SELECT p.road_id, p.granularity,
    CASE WHEN c.catalog_free_flow > 0 THEN c.catalog_free_flow
         WHEN p.p90_speed > 0 THEN p.p90_speed ELSE 150.0 END AS free_flow_speed,
    CASE WHEN c.catalog_free_flow > 0 THEN 'catalog'
         WHEN p.p90_speed > 0 THEN 'percentile' ELSE 'default' END AS source
  FROM profile p LEFT JOIN cat_ff c ON c.road_id = p.road_id)"""

FREE_FLOW_RESOLVE = f"""WITH {_SERIES}, {_FREE_FLOW}
SELECT * FROM ff"""

STALE_SERIES_REPORT = f"""WITH {_SERIES}
SELECT road_id, granularity, make_timestamp(last_slot * 1000000) AS last_ts,
  ((floor(epoch(params.now) / step) * step - last_slot) / step)::BIGINT AS stale_steps
FROM profile, params"""

PEAK_FLAG = """WITH t AS (
  SELECT DISTINCT try_strptime(minute_bucket, '%Y-%m-%d %H:%M:00') AS ts FROM minute_speed_log)
SELECT ts, (hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 7 * 3600 AND 9 * 3600)
        OR (hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 17 * 3600 AND 19 * 3600) AS is_peak
FROM t WHERE ts IS NOT NULL"""

_FUTURE = f"""{_SERIES},
fut AS (
  SELECT p.road_id, p.granularity, p.step, p.median_speed, p.std_speed, p.slots,
    (floor(epoch(params.now) / p.step) * p.step)::BIGINT + k * p.step AS predict_slot,
    (k * p.step / 60)::BIGINT AS horizon_minute
  FROM profile p, params,
       unnest(generate_series(1, CASE p.granularity WHEN '15m' THEN 8 ELSE 30 END)) AS kk(k)),
look AS (
  SELECT f.*, d.speed AS yesterday, w.speed AS last_week
  FROM fut f
  LEFT JOIN filled d ON d.road_id = f.road_id AND d.granularity = f.granularity AND d.slot = f.predict_slot - 86400
  LEFT JOIN filled w ON w.road_id = f.road_id AND w.granularity = f.granularity AND w.slot = f.predict_slot - 604800),
fb AS (
  SELECT *, coalesce(yesterday, last_week, median_speed, 0.0) AS value,
    CASE WHEN yesterday IS NOT NULL THEN 'yesterday' WHEN last_week IS NOT NULL THEN 'lastweek' ELSE 'median' END AS source
  FROM look),
fbi AS (
  SELECT *, least(greatest(value, 0.0), 150.0) AS pred_speed,
         CASE WHEN slots > 1 THEN coalesce(std_speed, 5.0) ELSE 5.0 END AS s
  FROM fb)"""

FUTURE_GRID = f"""WITH {_FUTURE}
SELECT road_id, granularity, make_timestamp(predict_slot * 1000000) AS predict_time, horizon_minute FROM fut"""

SEASONAL_LOOKUP = f"""WITH {_FUTURE}
SELECT road_id, granularity, make_timestamp(predict_slot * 1000000) AS predict_time, yesterday, last_week FROM look"""

WEIGHTED_BASELINE = f"""WITH {_FUTURE}
SELECT road_id, granularity, make_timestamp(predict_slot * 1000000) AS predict_time,
  coalesce(0.6::DOUBLE * yesterday + 0.4::DOUBLE * last_week, yesterday, last_week, median_speed, 0.0) AS baseline
FROM look"""

FALLBACK_FORECAST = f"""WITH {_FUTURE}
SELECT road_id, granularity, make_timestamp(predict_slot * 1000000) AS predict_time, value, source FROM fb"""

FALLBACK_INTERVAL = f"""WITH {_FUTURE}
SELECT road_id, granularity, make_timestamp(predict_slot * 1000000) AS predict_time, pred_speed,
       pred_speed - s AS lower_ci, pred_speed + s AS upper_ci
FROM fbi"""

CONGESTION_INDEX = f"""WITH {_FUTURE}, {_FREE_FLOW}
SELECT f.road_id, f.granularity, make_timestamp(f.predict_slot * 1000000) AS predict_time,
  least(greatest(1.0 - f.pred_speed / greatest(ff.free_flow_speed, 1e-6), 0.0), 1.0) AS pred_congestion_index
FROM fbi f JOIN ff USING (road_id, granularity)"""

_RESIDUALS = """base AS (
  SELECT f.*, d.speed AS y, w.speed AS lw, p.median_speed
  FROM filled f
  JOIN profile p USING (road_id, granularity)
  LEFT JOIN filled d ON d.road_id = f.road_id AND d.granularity = f.granularity AND d.slot = f.slot - 86400
  LEFT JOIN filled w ON w.road_id = f.road_id AND w.granularity = f.granularity AND w.slot = f.slot - 604800),
resid AS (
  SELECT *, coalesce(0.6::DOUBLE * y + 0.4::DOUBLE * lw, y, lw, median_speed, 0.0) AS baseline FROM base)"""

BASELINE_RESIDUALS = f"""WITH {_SERIES}, {_RESIDUALS}
SELECT road_id, granularity, ts, baseline, speed - baseline AS residual FROM resid"""

FORECAST_MAE = f"""WITH {_SERIES}, {_RESIDUALS}
SELECT road_id, granularity, (count(*) FILTER (WHERE observed))::BIGINT AS pairs,
       avg(abs(speed - baseline)) FILTER (WHERE observed) AS mae
FROM resid GROUP BY road_id, granularity"""

MODEL_GATE = f"""WITH {_SERIES}
SELECT road_id, granularity, slots, missing_rate,
  slots >= 96 AND missing_rate <= 0.2 AS eligible,
  CASE WHEN slots < 96 THEN 'too_few_slots' WHEN missing_rate > 0.2 THEN 'too_many_missing' END AS reason
FROM profile"""

_PEAK_NOW = """(hour(params.now) * 3600 + minute(params.now) * 60 + second(params.now) BETWEEN 7 * 3600 AND 9 * 3600
   OR hour(params.now) * 3600 + minute(params.now) * 60 + second(params.now) BETWEEN 17 * 3600 AND 19 * 3600)"""

FORECAST_FALLBACK_RUN = f"""WITH {_FUTURE}, {_FREE_FLOW},
names AS (
  SELECT road_id, coalesce(min_by(road_name, (ts, road_name)) FILTER (WHERE road_name IS NOT NULL), road_id) AS road_name
  FROM hist GROUP BY road_id)
SELECT f.road_id, n.road_name, strftime(make_timestamp(f.predict_slot * 1000000), '%Y-%m-%d %H:%M:%S') AS predict_time,
  f.horizon_minute, f.granularity, f.pred_speed,
  least(greatest(1.0 - f.pred_speed / greatest(ff.free_flow_speed, 1e-6), 0.0), 1.0) AS pred_congestion_index,
  f.pred_speed - f.s AS lower_ci, f.pred_speed + f.s AS upper_ci, 'fallback' AS model_version,
  true AS fallback_used, strftime(make_timestamp(f.predict_slot * 1000000), '%Y-%m-%d') AS dt
FROM fbi f JOIN ff USING (road_id, granularity) JOIN names n USING (road_id), params
WHERE f.granularity = '15m' OR {_PEAK_NOW}"""

CURRENT_CONGESTION = f"""WITH {_HISTORY}, {_CAT_FF},
per_ts AS (SELECT road_id, ts, avg(avg_speed) AS speed FROM hist WHERE avg_speed IS NOT NULL GROUP BY road_id, ts),
latest AS (SELECT road_id, max(ts) AS ts FROM per_ts GROUP BY road_id)
SELECT p.road_id, p.ts, p.speed, c.catalog_free_flow AS free_flow_speed,
  CASE WHEN c.catalog_free_flow IS NOT NULL
       THEN least(greatest(1.0 - p.speed / greatest(c.catalog_free_flow, 1e-6), 0.0), 1.0) END AS congestion_index
FROM per_ts p JOIN latest l USING (road_id, ts) LEFT JOIN cat_ff c ON c.road_id = p.road_id"""

_WHOLE_LOG = "INTERVAL 100000 DAY"

WEATHER_SPEED_EFFECT = f"""WITH {_HISTORY.replace('INTERVAL 21 DAY', _WHOLE_LOG)},
speeds AS (
  SELECT row_number() OVER () AS id, road_id, city, ts, avg(avg_speed) AS speed
  FROM top WHERE record_count = mx
  GROUP BY dt, minute_bucket, city, district, road_id, road_name, ts HAVING avg(avg_speed) IS NOT NULL),
readings AS (
  SELECT city, try_strptime(collect_time, '%Y-%m-%d %H:%M:%S') AS taken, weather_text
  FROM ({WEATHER_DETAIL}) WHERE weather_text IS NOT NULL),
found AS (
  SELECT s.id, arg_min(r.weather_text, (-epoch(r.taken), r.weather_text)) AS weather_text
  FROM speeds s JOIN readings r ON r.city = s.city AND r.taken BETWEEN s.ts - INTERVAL 60 MINUTE AND s.ts
  GROUP BY s.id),
usual AS (SELECT road_id, hour(ts) AS h, avg(speed) AS usual FROM speeds GROUP BY ALL)
SELECT s.road_id, f.weather_text, count(*)::BIGINT AS minutes, avg(s.speed) AS mean_speed, avg(u.usual) AS usual_speed
FROM speeds s JOIN found f USING (id) JOIN usual u ON u.road_id = s.road_id AND u.h = hour(s.ts)
GROUP BY s.road_id, f.weather_text"""

MINUTE_SPEED_RECONCILE = f"""WITH topic AS ({MINUTE_SPEED}),
logged AS (
  SELECT dt, minute_bucket, city, district, road_id, road_name, max(record_count) AS n
  FROM minute_speed_log
  WHERE road_id IS NOT NULL AND try_strptime(minute_bucket, '%Y-%m-%d %H:%M:00')
    BETWEEN (SELECT min(minute_bucket)::TIMESTAMP FROM topic) AND (SELECT max(minute_bucket)::TIMESTAMP FROM topic)
  GROUP BY ALL),
pairs AS (
  SELECT coalesce(t.road_id, l.road_id) AS road_id, coalesce(t.dt, l.dt) AS dt, t.record_count AS t, l.n AS l
  FROM topic t FULL JOIN logged l ON t.road_id = l.road_id AND t.minute_bucket = l.minute_bucket
    AND t.dt IS NOT DISTINCT FROM l.dt AND t.city IS NOT DISTINCT FROM l.city
    AND t.district IS NOT DISTINCT FROM l.district AND t.road_name IS NOT DISTINCT FROM l.road_name)
SELECT road_id, dt, count(*) FILTER (WHERE t = l)::BIGINT AS matching, count(*) FILTER (WHERE t <> l)::BIGINT AS differing,
  count(*) FILTER (WHERE l IS NULL)::BIGINT AS topic_only, count(*) FILTER (WHERE t IS NULL)::BIGINT AS log_only
FROM pairs GROUP BY road_id, dt"""

CONGESTION_EPISODES = f"""WITH {_SERIES.replace('INTERVAL 21 DAY', _WHOLE_LOG)}, {_FREE_FLOW},
slow AS (
  SELECT r.road_id, r.slot, r.speed, ff.free_flow_speed AS f FROM res r JOIN ff USING (road_id, granularity)
  WHERE r.granularity = '15m' AND r.speed <= 0.75 * ff.free_flow_speed),
starts AS (
  SELECT *, CASE WHEN lag(slot) OVER (PARTITION BY road_id ORDER BY slot) = slot - 900 THEN 0 ELSE 1 END AS is_start FROM slow),
runs AS (SELECT *, sum(is_start) OVER (PARTITION BY road_id ORDER BY slot) AS run FROM starts)
SELECT road_id, make_timestamp(min(slot) * 1000000) AS start_time, make_timestamp((max(slot) + 900) * 1000000) AS end_time,
  avg(speed) AS mean_speed, max(least(greatest(1.0 - speed / greatest(f, 1e-6), 0.0), 1.0)) AS worst_index
FROM runs GROUP BY road_id, run"""

# A stream's final result equals its batch form, so streams share the batch statements.
_WEATHER_TEXTS = ["source", "data_type", "api_message", "collect_time", "dt", "country", "province", "city", "district", "district_id",
                  "weather_text", "wind_class", "wind_dir", "raw_collect_time", "raw_json"]
_WEATHER_NUMBERS = ["temperature", "feels_like", "precipitation_1h"]
_WEATHER_ORDER = ["source", "data_type", "api_status", "api_message", "collect_time", "dt", "country", "province", "city", "district",
                  "district_id", "weather_text", "temperature", "feels_like", "humidity", "wind_class", "wind_dir", "precipitation_1h",
                  "clouds", "visibility", "aqi", "pm25", "pm10", "pressure", "raw_collect_time", "raw_json"]
WEATHER_DECODE = f"""WITH m AS (SELECT msg_id, {_obj('value')} AS j FROM weather_messages)
SELECT msg_id, {", ".join(f"{(_s if c in _WEATHER_TEXTS else _d if c in _WEATHER_NUMBERS else _i)('j', '$.' + c)} AS {c}"
                          for c in _WEATHER_ORDER)}
FROM m"""

WEATHER_HOURLY = f"""SELECT city, district, date_trunc('hour', try_strptime(collect_time, '%Y-%m-%d %H:%M:%S')) AS hour,
  avg(temperature) AS temperature, avg(humidity) AS humidity, avg(visibility) AS visibility, max(aqi) AS worst_aqi
FROM (SELECT DISTINCT * FROM ({WEATHER_DETAIL})) WHERE try_strptime(collect_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY ALL"""

ROAD_NAME_VARIANTS = f"""WITH lp AS (
  SELECT row_number() OVER () AS response, road_id, {_obj('payload')} AS j
  FROM (SELECT DISTINCT * FROM landed_payloads) WHERE kind = 'traffic' AND road_id IS NOT NULL),
names AS (
  SELECT response, road_id, json_extract_string(road, '$.road_name') AS road_name
  FROM (SELECT response, road_id, unnest(json_extract(j, '$.road_traffic[*]')) AS road FROM lp)),
known AS (SELECT DISTINCT coalesce({_trim('road_id')}, '') AS road_id, coalesce({_trim('road_name')}, '') AS road_name FROM road_catalog)
SELECT n.road_id, n.road_name, count(DISTINCT response) AS responses, bool_or(k.road_id IS NOT NULL) AS in_catalog
FROM names n LEFT JOIN known k ON k.road_id = n.road_id AND k.road_name = n.road_name
WHERE n.road_name IS NOT NULL GROUP BY ALL"""

PAYLOAD_SCHEMA_DRIFT = f"""WITH lp AS (
  SELECT row_number() OVER () AS response, kind, collected_at, {_obj('payload')} AS j FROM (SELECT DISTINCT * FROM landed_payloads)),
found AS (
  SELECT response, kind, collected_at, regexp_replace(replace(substr(fullkey, 3), '"', ''), '\\[[0-9]+\\]', '[]', 'g') AS path,
    CASE WHEN type IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN 'integer' WHEN type = 'DOUBLE' THEN 'decimal'
      WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type
  FROM lp, json_tree(j) WHERE fullkey <> '$')
SELECT kind, path, json_type, count(DISTINCT response) AS payloads, min(collected_at) AS first_seen, max(collected_at) AS last_seen,
  regexp_full_match(path, CASE kind
    WHEN 'traffic' THEN '(status|message|description|evaluation([.]status(_desc)?)?|road_traffic(\\[\\]([.]road_name|[.]congestion_sections'
      '(\\[\\]([.](section_desc|road_type|congestion_distance|speed|status|congestion_trend))?)?)?)?)'
    ELSE '(status|message|result([.]location([.](country|province|city|name|id))?|[.]now([.](text|temp|feels_like|rh|wind_class|wind_dir'
      '|prec_1h|clouds|vis|aqi|pm25|pm10|pressure|uptime))?)?)' END) AS known
FROM found GROUP BY ALL"""

_QUARTERS = f"""{_SERIES.replace('INTERVAL 21 DAY', _WHOLE_LOG)},
q AS (SELECT road_id, slot, to_timestamp(slot)::TIMESTAMP AS t, speed FROM res WHERE granularity = '15m' AND speed IS NOT NULL)"""

CONGESTION_SPREAD = f"""WITH {_QUARTERS},
dev AS (SELECT road_id, slot, speed - avg(speed) OVER (PARTITION BY road_id, slot % 86400, isodow(t) > 5) AS d FROM q),
pairs AS (
  SELECT DISTINCT a.road_id, b.road_id AS source_id FROM minute_speed_log a JOIN minute_speed_log b ON a.city = b.city AND a.road_id <> b.road_id),
lagged AS (
  SELECT p.road_id, p.source_id, k AS lag, corr(x.d, y.d) AS r
  FROM pairs p CROSS JOIN range(0, 5) lags(k) JOIN dev x ON x.road_id = p.source_id
  JOIN dev y ON y.road_id = p.road_id AND y.slot = x.slot + 900 * k
  GROUP BY ALL HAVING count(*) >= 96 AND var_pop(x.d) > 1e-9 AND var_pop(y.d) > 1e-9),
best AS (SELECT * FROM lagged QUALIFY row_number() OVER (PARTITION BY road_id, source_id ORDER BY r DESC, lag) = 1)
SELECT road_id, source_id, (15 * lag)::INTEGER AS lag_minutes, r AS correlation FROM best WHERE lag > 0 AND r > 0
QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY r DESC, source_id) <= 5"""

CALENDAR_FORECAST = f"""WITH {_SERIES},
q AS (
  SELECT road_id, slot % 86400 AS tod, speed, to_timestamp(slot)::TIMESTAMP::DATE AS day
  FROM res WHERE granularity = '15m' AND speed IS NOT NULL),
ahead AS (
  SELECT road_id, to_timestamp((floor(epoch(now) / 900) + k) * 900)::TIMESTAMP AS predict_time
  FROM (SELECT DISTINCT road_id FROM q), params, range(1, 97) steps(k)),
days AS (SELECT DISTINCT day FROM q UNION SELECT DISTINCT predict_time::DATE FROM ahead),
kinds AS (
  SELECT day, CASE WHEN day = DATE '2026-03-14' THEN 'workday' WHEN day = DATE '2026-03-23' THEN 'rest'
                   WHEN isodow(day) < 6 THEN 'workday' ELSE 'rest' END AS day_kind FROM days),
cand AS (
  SELECT a.road_id, a.predict_time, ka.day_kind, q.speed,
         CASE WHEN epoch(a.predict_time)::BIGINT % 86400 <> q.tod THEN 3 WHEN kq.day_kind = ka.day_kind THEN 1 ELSE 2 END AS tier
  FROM ahead a JOIN kinds ka ON ka.day = a.predict_time::DATE JOIN q USING (road_id) JOIN kinds kq ON kq.day = q.day),
tiers AS (SELECT *, min(tier) OVER (PARTITION BY road_id, predict_time) AS best FROM cand)
SELECT road_id, predict_time, day_kind, count(*) AS samples, quantile_cont(speed, 0.5) AS pred_speed,
       quantile_cont(speed, 0.1) AS lower_ci, quantile_cont(speed, 0.9) AS upper_ci
FROM tiers WHERE tier <= best GROUP BY ALL"""

LIVE_CONGESTION_ALERTS = f"""WITH {_DECODED}, {_RATED}, {_CAT_FF},
once AS (SELECT min(msg_id) AS msg_id FROM traffic_messages GROUP BY value),
mins AS (
  SELECT road_id, date_trunc('minute', collect_ts) AS t, avg(final_speed) AS speed
  FROM rated JOIN once USING (msg_id) WHERE final_speed IS NOT NULL GROUP BY ALL),
nxt AS (SELECT *, lead(t) OVER (PARTITION BY road_id ORDER BY t) AS following, max(t) OVER () AS latest FROM mins),
slow AS (SELECT nxt.* FROM nxt JOIN cat_ff USING (road_id) WHERE speed <= 0.75::DOUBLE * catalog_free_flow + 1e-6),
new AS (
  SELECT *, t - lag(t) OVER (PARTITION BY road_id ORDER BY t) <= INTERVAL 15 MINUTE AS joined FROM slow),
runs AS (SELECT *, count(*) FILTER (WHERE joined IS NOT TRUE) OVER (PARTITION BY road_id ORDER BY t) AS run FROM new)
SELECT road_id, min(t) AS start_time, max(t) AS last_time, count(*) AS slow_minutes, min(speed) AS lowest_speed,
       CASE WHEN max(latest) <= max(t) + INTERVAL 15 MINUTE THEN 'open'
            WHEN max_by(coalesce(following <= t + INTERVAL 15 MINUTE, false), t) THEN 'cleared' ELSE 'silent' END AS state
FROM runs GROUP BY road_id, run"""

TRAFFIC_WEATHER_STREAM = f"""WITH {_DECODED}, {_RATED},
weather AS (
  SELECT city, try_strptime(collect_time, '%Y-%m-%d %H:%M:%S') AS weather_time, max(weather_text) AS weather_text,
         max(temperature) AS temperature, max(precipitation_1h) AS precipitation_1h, max(visibility) AS visibility
  FROM ({WEATHER_DETAIL}) WHERE try_strptime(collect_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY ALL)
SELECT msg_id, road_id, collect_ts, final_speed, weather_time, weather_text, temperature, precipitation_1h, visibility
FROM (SELECT * FROM rated WHERE final_speed IS NOT NULL) r
ASOF LEFT JOIN weather w ON r.city = w.city AND w.weather_time <= r.collect_ts"""
# Weather older than an hour does not count.
TRAFFIC_WEATHER_STREAM = f"""SELECT msg_id, road_id, collect_ts, final_speed,
  {", ".join(f"CASE WHEN weather_time >= collect_ts - INTERVAL 60 MINUTE THEN {c} END AS {c}"
             for c in ("weather_time", "weather_text", "temperature", "precipitation_1h", "visibility"))}
FROM ({TRAFFIC_WEATHER_STREAM})"""

MINUTE_SPEED_COMPACT = """
WITH keys AS (
  SELECT *, max(record_count) OVER (PARTITION BY dt, minute_bucket, city, district, road_id, road_name) AS top
  FROM minute_speed_log)
SELECT dt, minute_bucket, city, district, road_id, road_name, avg(avg_speed) AS avg_speed, any_value(record_count) AS record_count,
       max({'a': api_count, 'e': estimated_count}).a AS api_count, max({'a': api_count, 'e': estimated_count}).e AS estimated_count
FROM keys WHERE record_count IS NOT DISTINCT FROM top
GROUP BY dt, minute_bucket, city, district, road_id, road_name"""

REFERENCE_SQL = {
    "traffic_decode": TRAFFIC_DECODE,
    "weather_ingest": WEATHER_INGEST_FIELDS,
    "traffic_detail_stream": TRAFFIC_DETAIL,
    "weather_detail_stream": WEATHER_DETAIL,
    "minute_speed_stream": MINUTE_SPEED,
    "deduplicated_minute_stream": DEDUPLICATED_MINUTES,
    "active_roads": ACTIVE_ROADS,
    "traffic_flatten": TRAFFIC_FLATTEN,
    "weather_flatten": WEATHER_FLATTEN,
    "road_enrich": ROAD_ENRICH,
    "collection_stamp": COLLECTION_STAMP,
    "payload_rejects": PAYLOAD_REJECTS,
    "raw_archive": RAW_ARCHIVE,
    "traffic_detail": TRAFFIC_DETAIL,
    "weather_detail": WEATHER_DETAIL,
    "speed_validate": SPEED_VALIDATE,
    "speed_impute": SPEED_IMPUTE,
    "minute_speed": MINUTE_SPEED,
    "imputation_mix": IMPUTATION_MIX,
    "traffic_reject_report": TRAFFIC_REJECT_REPORT,
    "current_congestion": CURRENT_CONGESTION,
    "weather_speed_effect": WEATHER_SPEED_EFFECT,
    "minute_speed_reconcile": MINUTE_SPEED_RECONCILE,
    "congestion_episodes": CONGESTION_EPISODES,
    "minute_speed_compact": MINUTE_SPEED_COMPACT,
    "weather_decode": WEATHER_DECODE,
    "weather_hourly": WEATHER_HOURLY,
    "road_name_variants": ROAD_NAME_VARIANTS,
    "payload_schema_drift": PAYLOAD_SCHEMA_DRIFT,
    "congestion_spread": CONGESTION_SPREAD,
    "calendar_forecast": CALENDAR_FORECAST,
    "live_congestion_alerts": LIVE_CONGESTION_ALERTS,
    "traffic_weather_stream": TRAFFIC_WEATHER_STREAM,
    "history_scan": HISTORY_SCAN,
    "history_normalize": HISTORY_NORMALIZE,
    "series_resample": SERIES_RESAMPLE,
    "series_grid": SERIES_GRID,
    "fill_seasonal": FILL_SEASONAL,
    "fill_interpolate": FILL_INTERPOLATE,
    "series_fill": SERIES_FILL,
    "series_profile": SERIES_PROFILE,
    "road_name_resolve": ROAD_NAME_RESOLVE,
    "free_flow_resolve": FREE_FLOW_RESOLVE,
    "stale_series_report": STALE_SERIES_REPORT,
    "peak_flag": PEAK_FLAG,
    "future_grid": FUTURE_GRID,
    "seasonal_lookup": SEASONAL_LOOKUP,
    "weighted_baseline": WEIGHTED_BASELINE,
    "fallback_forecast": FALLBACK_FORECAST,
    "fallback_interval": FALLBACK_INTERVAL,
    "congestion_index": CONGESTION_INDEX,
    "baseline_residuals": BASELINE_RESIDUALS,
    "forecast_mae": FORECAST_MAE,
    "model_gate": MODEL_GATE,
    "forecast_fallback_run": FORECAST_FALLBACK_RUN,
}
