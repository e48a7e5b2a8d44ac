"""Reference SQL (DuckDB dialect) stating what each job returns.

The tables are views named after the Parquet tables. These statements are an
independent, straightforward formulation of each job's semantics (global
windows, no skew handling) used to check the Spark plans on small tables.
"""

from __future__ import annotations

_METRICS = (
    "soil_temperature_c",
    "air_temperature_c",
    "soil_humidity_percent",
    "air_humidity_percent",
    "soil_ph",
    "soil_salinity_ds_m",
    "light_intensity_lux",
    "water_level_percent",
)
_TEXT = ("timestamp", "date", "time", "season", "day_period")
_FIELDS = _TEXT + ("daytime", "is_error") + _METRICS + ("location",)


def _text(name: str) -> str:
    return f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END AS \"{name}\""


def _bool(name: str) -> str:
    return f"CASE WHEN json_type(j, '$.{name}') = 'BOOLEAN' THEN json_extract_string(j, '$.{name}') = 'true' END AS {name}"


def _metric(name: str) -> str:
    x = f"CAST(json_extract(j, '$.{name}') AS DOUBLE)"
    return (
        f"CASE WHEN json_type(j, '$.{name}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND NOT isnan({x}) "
        f"THEN {x} END AS {name}"
    )


_TS_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
_READING_SELECT = ",\n    ".join(
    [_text(n) for n in _TEXT] + [_bool(n) for n in ("daytime", "is_error")] + [_metric(n) for n in _METRICS] + [_text("location")]
)

# Decoded messages, valid readings, the registry by name, enriched readings.
BASE_CTES = f"""
WITH raw AS (
  SELECT msg_offset, msg_partition, broker_ts, value,
         CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
  FROM farm_messages
), chk AS (
  SELECT *, value IS NOT NULL AND (txt IS NULL OR NOT coalesce(json_valid(txt), false)
            OR coalesce(json_type(CASE WHEN json_valid(txt) THEN txt END), '') <> 'OBJECT') AS bad
  FROM raw
), fields AS (
  SELECT msg_offset, msg_partition, broker_ts, value, bad, value IS NULL AS empty,
         CASE WHEN NOT bad THEN txt END AS j
  FROM chk
), typed AS (
  SELECT msg_offset, msg_partition, broker_ts, value, bad, empty,
    {_READING_SELECT}
  FROM fields
), decoded AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '{_TS_PATTERN}')
         THEN try_cast(replace("timestamp", ' ', 'T') AS TIMESTAMP) END AS event_ts
  FROM typed
), decoded_r AS (
  SELECT *, CASE WHEN empty THEN 'empty' WHEN bad THEN 'malformed'
                 WHEN event_ts IS NULL THEN 'bad_time' END AS reject_reason
  FROM decoded
), valid AS (
  SELECT * EXCLUDE (reject_reason) FROM decoded_r WHERE reject_reason IS NULL
), dim AS (
  SELECT location_name, location_id, crop_type, latitude, longitude
  FROM site_registry r
  WHERE location_name IS NOT NULL
    AND location_id = (SELECT min(location_id) FROM site_registry r2 WHERE r2.location_name = r.location_name)
), cleaned AS (
  SELECT * REPLACE (
    CASE WHEN soil_temperature_c BETWEEN -10 AND 60 THEN soil_temperature_c END AS soil_temperature_c,
    CASE WHEN soil_ph BETWEEN 0 AND 14 THEN soil_ph END AS soil_ph)
  FROM valid
), enriched AS (
  SELECT c.msg_offset, c.event_ts, c.location, d.location_id, d.crop_type, d.latitude, d.longitude,
    c.season, c.day_period, c.is_error, c.soil_temperature_c, c.air_temperature_c, c.soil_humidity_percent,
    c.air_humidity_percent, c.soil_ph, c.soil_salinity_ds_m, c.light_intensity_lux, c.water_level_percent,
    c.air_temperature_c - c.soil_temperature_c AS temp_diff_air_soil,
    c.air_humidity_percent - c.soil_humidity_percent AS humidity_diff_air_soil,
    CASE WHEN c.soil_ph IS NULL THEN 'Unknown' WHEN c.soil_ph < 6 THEN 'Acidic'
         WHEN c.soil_ph > 8 THEN 'Alkaline' ELSE 'Normal' END AS ph_status,
    CASE WHEN c.soil_salinity_ds_m < 2 THEN 'Low' WHEN c.soil_salinity_ds_m < 4 THEN 'Moderate'
         ELSE 'High' END AS salinity_status,
    CASE WHEN c.soil_temperature_c > 40 OR c.air_temperature_c > 40 OR c.soil_temperature_c < -20
         THEN 1 ELSE 0 END AS is_anomaly_temp,
    CASE WHEN c.soil_humidity_percent < 30 OR c.soil_humidity_percent > 100 THEN 1 ELSE 0 END AS is_anomaly_humidity,
    CASE WHEN c.is_error THEN 1 ELSE 0 END AS is_sensor_error,
    CASE WHEN c.soil_humidity_percent < 30 THEN 1 ELSE 0 END AS needs_watering,
    CASE WHEN c.soil_temperature_c > 40 OR c.air_temperature_c > 40 THEN 1 ELSE 0 END AS possible_overheating,
    CASE WHEN c.soil_ph < 6 OR c.soil_ph > 8 THEN 1 ELSE 0 END AS ph_not_optimal,
    100e0 - 12e0 * abs(c.soil_ph - 7) - 6e0 * c.soil_salinity_ds_m
      - CASE WHEN c.soil_humidity_percent < 30 THEN 12e0 ELSE 0e0 END AS env_health_score
  FROM cleaned c LEFT JOIN dim d ON c.location = d.location_name
)"""

DECODE_READINGS = BASE_CTES + """
SELECT msg_offset, broker_ts, reject_reason, "timestamp", event_ts, "date", "time", season, day_period,
  daytime, is_error, soil_temperature_c, air_temperature_c, soil_humidity_percent, air_humidity_percent,
  soil_ph, soil_salinity_ds_m, light_intensity_lux, water_level_percent, location
FROM decoded_r"""

QUARANTINE_BAD_MESSAGES = BASE_CTES + """
SELECT msg_offset, msg_partition, broker_ts, value, reject_reason AS reason
FROM decoded_r WHERE reject_reason IS NOT NULL"""

LOCATION_DIMENSION_LOAD = """
SELECT location_id, location_name, crop_type, latitude, longitude FROM site_registry"""

UNMATCHED_SITE_READINGS = BASE_CTES + """
SELECT location, CAST(event_ts AS DATE) AS day, count(*) AS readings,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM valid v
WHERE location IS NULL OR NOT EXISTS (SELECT 1 FROM site_registry r WHERE r.location_name = v.location)
GROUP BY ALL"""

LATE_ARRIVALS = BASE_CTES + """
, prog AS (
  SELECT msg_offset, location, event_ts, broker_ts,
    max(event_ts) OVER (ORDER BY broker_ts, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress
  FROM valid)
SELECT msg_offset, location, event_ts, broker_ts,
  (epoch_us(progress) - epoch_us(event_ts)) / 1e6 AS lateness_seconds
FROM prog WHERE event_ts < progress - INTERVAL 1 HOUR"""

DEDUP_RESENT_MESSAGES = BASE_CTES + f"""
SELECT min(msg_offset) AS msg_offset, arg_min(event_ts, msg_offset) AS event_ts,
       arg_min(location, msg_offset) AS location, count(*) AS copies
FROM valid GROUP BY {", ".join(f'"{f}"' for f in _FIELDS)}"""

_CALC = """
  strftime(event_ts, '%Y-%m-%d') AS calc_date, strftime(event_ts, '%H:%M:%S') AS calc_time,
  CASE WHEN month(event_ts) IN (12, 1, 2) THEN 'winter' WHEN month(event_ts) IN (3, 4, 5) THEN 'spring'
       WHEN month(event_ts) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS calc_season,
  CASE WHEN hour(event_ts) BETWEEN 5 AND 11 THEN 'morning' WHEN hour(event_ts) BETWEEN 12 AND 17 THEN 'afternoon'
       WHEN hour(event_ts) BETWEEN 18 AND 21 THEN 'evening' ELSE 'night' END AS calc_day_period,
  hour(event_ts) BETWEEN 6 AND 18 AS calc_daytime"""

CALENDAR_CHECK = BASE_CTES + f"""
, c AS (SELECT *, {_CALC} FROM valid)
SELECT msg_offset, event_ts, calc_date, calc_time, calc_season, calc_day_period, calc_daytime,
  ("date" IS NULL OR "date" <> calc_date) OR ("time" IS NULL OR "time" <> calc_time)
  OR (season IS NULL OR season <> calc_season) OR (day_period IS NULL OR day_period <> calc_day_period)
  OR (daytime IS NOT NULL AND daytime <> calc_daytime) AS mismatch
FROM c"""

ENRICHED_READINGS = BASE_CTES + """
SELECT * FROM enriched"""

_KPI = """
  SELECT time_bucket(INTERVAL 1 DAY, event_ts) AS window_start,
    time_bucket(INTERVAL 1 DAY, event_ts) + INTERVAL 1 DAY AS window_end, location,
    avg(env_health_score) AS avg_env_health_score_day,
    sum(needs_watering) / count(*) AS pct_time_dry,
    CAST(sum(is_anomaly_temp) AS BIGINT) AS anomaly_count_day,
    CAST(sum(is_sensor_error) AS BIGINT) AS error_count_day, count(*) AS records_day
  FROM enriched GROUP BY ALL"""

_GRADE = """CASE WHEN avg_env_health_score_day >= 80 THEN 'A' WHEN avg_env_health_score_day >= 60 THEN 'B'
       WHEN avg_env_health_score_day >= 40 THEN 'C' ELSE 'D' END"""

DAILY_KPIS = BASE_CTES + f"""
, k AS ({_KPI})
SELECT *, {_GRADE} AS farm_health_grade FROM k"""

CROP_DAILY_KPIS = BASE_CTES + """
SELECT CAST(event_ts AS DATE) AS day, crop_type, count(DISTINCT location_id) AS sites,
  avg(env_health_score) AS avg_env_health_score, sum(needs_watering) / count(*) AS pct_time_dry,
  CAST(sum(is_anomaly_temp) AS BIGINT) AS anomaly_count, CAST(sum(is_sensor_error) AS BIGINT) AS error_count,
  count(*) AS records
FROM enriched GROUP BY ALL"""

GRADE_CHANGES = BASE_CTES + f"""
, k AS ({_KPI}), g AS (SELECT *, {_GRADE} AS farm_health_grade FROM k WHERE location IS NOT NULL),
p AS (SELECT location, window_start, farm_health_grade,
        lag(window_start) OVER (PARTITION BY location ORDER BY window_start) AS prev_window_start,
        lag(farm_health_grade) OVER (PARTITION BY location ORDER BY window_start) AS prev_grade FROM g)
SELECT location, window_start, prev_window_start, prev_grade, farm_health_grade,
  CASE WHEN farm_health_grade > prev_grade THEN 'worse' ELSE 'better' END AS direction,
  CAST(date_diff('day', prev_window_start, window_start) AS INTEGER) AS days_between
FROM p WHERE prev_grade IS NOT NULL AND prev_grade <> farm_health_grade"""

ABNORMAL_SHARE_DAILY = BASE_CTES + """
, d AS (SELECT CAST(event_ts AS DATE) AS day, location, count(*) AS records,
    count(*) FILTER (WHERE is_anomaly_temp = 1 OR is_anomaly_humidity = 1 OR is_sensor_error = 1) AS abnormal
  FROM enriched GROUP BY ALL)
SELECT *, 100e0 * (records - abnormal) / records AS pct_normal, 100e0 * abnormal / records AS pct_abnormal FROM d"""

SOIL_STATUS_DAILY = BASE_CTES + """
, d AS (SELECT CAST(event_ts AS DATE) AS day, location, ph_status, salinity_status, count(*) AS readings
  FROM enriched GROUP BY ALL)
SELECT *, readings / sum(readings) OVER (PARTITION BY day, location) AS share FROM d"""

_STATS = """
  avg(soil_temperature_c) AS avg_soil_temp, min(soil_temperature_c) AS min_soil_temp, max(soil_temperature_c) AS max_soil_temp,
  avg(air_temperature_c) AS avg_air_temp, min(air_temperature_c) AS min_air_temp, max(air_temperature_c) AS max_air_temp,
  avg(soil_humidity_percent) AS avg_soil_humidity, min(soil_humidity_percent) AS min_soil_humidity,
  max(soil_humidity_percent) AS max_soil_humidity,
  avg(air_humidity_percent) AS avg_air_humidity, min(air_humidity_percent) AS min_air_humidity,
  max(air_humidity_percent) AS max_air_humidity, count(*) AS records"""

DAILY_STATS_BY_DATE = BASE_CTES + f"""
, firsts AS (SELECT min(msg_offset) AS msg_offset FROM valid GROUP BY {", ".join(f'"{f}"' for f in _FIELDS)})
SELECT "date", {_STATS} FROM valid WHERE msg_offset IN (SELECT msg_offset FROM firsts) GROUP BY "date" """

ANOMALY_LABEL_COUNTS = BASE_CTES + """
SELECT location, CAST(event_ts AS DATE) AS day,
  CASE WHEN soil_temperature_c < 0 OR soil_temperature_c > 60 THEN 'temp_anomaly'
       WHEN air_temperature_c < -10 OR air_temperature_c > 50 THEN 'air_anomaly'
       WHEN soil_ph < 3 OR soil_ph > 9 THEN 'ph_anomaly'
       WHEN soil_humidity_percent < 10 OR soil_humidity_percent > 90 THEN 'humidity_anomaly'
       ELSE 'normal' END AS anomaly_flag, count(*) AS readings
FROM valid GROUP BY ALL"""

_ALERTS = """
  SELECT msg_offset, event_ts, location, 'soil_hot' AS alert, soil_temperature_c AS value FROM valid WHERE soil_temperature_c > 35
  UNION ALL SELECT msg_offset, event_ts, location, 'air_hot', air_temperature_c FROM valid WHERE air_temperature_c > 40
  UNION ALL SELECT msg_offset, event_ts, location, 'soil_dry', soil_humidity_percent FROM valid WHERE soil_humidity_percent < 40
  UNION ALL SELECT msg_offset, event_ts, location, 'water_low', water_level_percent FROM valid WHERE water_level_percent < 20
  UNION ALL SELECT msg_offset, event_ts, location, 'ph_out', soil_ph FROM valid WHERE soil_ph < 6 OR soil_ph > 7.5"""

READING_ALERTS = BASE_CTES + _ALERTS

ALERT_COUNTS_DAILY = BASE_CTES + f"""
, a AS ({_ALERTS})
SELECT location, CAST(event_ts AS DATE) AS day, alert, count(*) AS alerts, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM a GROUP BY ALL"""

READING_CHANGES = BASE_CTES + """
, p AS (SELECT msg_offset, location, event_ts, soil_temperature_c, air_temperature_c,
    row_number() OVER w AS rn, lag(soil_temperature_c) OVER w AS ps, lag(air_temperature_c) OVER w AS pa
  FROM valid WHERE location IS NOT NULL WINDOW w AS (PARTITION BY location ORDER BY event_ts, msg_offset)),
c AS (SELECT msg_offset, location, event_ts,
    CASE WHEN rn = 1 THEN 0e0 ELSE round(soil_temperature_c - ps, 2) END AS soil_change,
    CASE WHEN rn = 1 THEN 0e0 ELSE round(air_temperature_c - pa, 2) END AS air_change FROM p)
SELECT *, CASE WHEN soil_change > 0.01 THEN 'up' WHEN soil_change < -0.01 THEN 'down'
               WHEN soil_change IS NOT NULL THEN 'flat' END AS soil_trend,
          CASE WHEN air_change > 0.01 THEN 'up' WHEN air_change < -0.01 THEN 'down'
               WHEN air_change IS NOT NULL THEN 'flat' END AS air_trend
FROM c"""


def _sessions(flag_filter: str, measures: str) -> str:
    return f"""
, s0 AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 15 MINUTE
                   THEN 1 ELSE 0 END AS new_s
  FROM enriched WHERE {flag_filter} WINDOW w AS (PARTITION BY location ORDER BY event_ts)),
s1 AS (SELECT *, sum(new_s) OVER (PARTITION BY location ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM s0),
s2 AS (SELECT location, sid, min(event_ts) AS session_start, max(event_ts) AS last_ts, count(*) AS n, {measures}
  FROM s1 GROUP BY location, sid)"""


_DURATION = "(epoch(date_trunc('second', last_ts)) - epoch(date_trunc('second', session_start))) / 60e0"

DRY_SESSIONS_LOAD = BASE_CTES + _sessions("needs_watering = 1", "avg(soil_humidity_percent) AS h") + f"""
SELECT session_start, last_ts + INTERVAL 15 MINUTE AS session_end, location, h AS avg_humidity_during_dry_session,
  n AS event_count_in_session, {_DURATION} AS session_duration_minutes
FROM s2 WHERE {_DURATION} > 2"""

OVERHEATING_SESSIONS = BASE_CTES + _sessions(
    "possible_overheating = 1", "max(soil_temperature_c) AS ms, max(air_temperature_c) AS ma"
) + f"""
SELECT session_start, last_ts + INTERVAL 15 MINUTE AS session_end, location, n AS event_count_in_session,
  ms AS max_soil_temperature, ma AS max_air_temperature, {_DURATION} AS session_duration_minutes
FROM s2 WHERE {_DURATION} > 2"""

SENSOR_ERROR_SESSIONS = BASE_CTES + _sessions("is_sensor_error = 1", "0 AS unused") + f"""
SELECT session_start, last_ts AS last_error, last_ts + INTERVAL 15 MINUTE AS session_end, location, n AS errors,
  {_DURATION} AS session_duration_minutes
FROM s2"""

ACTIVITY_SESSIONS = BASE_CTES + """
, s0 AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 15 MINUTE
                   THEN 1 ELSE 0 END AS new_s
  FROM valid WHERE location IS NOT NULL WINDOW w AS (PARTITION BY location ORDER BY event_ts)),
s1 AS (SELECT *, sum(new_s) OVER (PARTITION BY location ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM s0),
s2 AS (SELECT location, sid, min(event_ts) AS session_start, max(event_ts) AS last_reading, count(*) AS readings
  FROM s1 GROUP BY location, sid)
SELECT location, session_start, last_reading, readings,
  (epoch_us(session_start) - epoch_us(lag(last_reading) OVER (PARTITION BY location ORDER BY session_start))) / 6e7
    AS gap_before_minutes
FROM s2"""

DRY_MINUTES_DAILY = DRY_SESSIONS_LOAD.replace(
    f"""
SELECT session_start, last_ts + INTERVAL 15 MINUTE AS session_end, location, h AS avg_humidity_during_dry_session,
  n AS event_count_in_session, {_DURATION} AS session_duration_minutes
FROM s2 WHERE {_DURATION} > 2""",
    f"""
, d AS (SELECT location, CAST(session_start AS DATE) AS day, n, {_DURATION} AS mins FROM s2 WHERE {_DURATION} > 2)
SELECT location, day, count(*) AS sessions, sum(mins) AS dry_minutes, max(mins) AS longest_minutes,
  CAST(sum(n) AS BIGINT) AS dry_readings FROM d GROUP BY ALL""",
)

SITE_LAST_SEEN = BASE_CTES + """
SELECT location, arg_max(location_id, (event_ts, msg_offset)) AS location_id, max(event_ts) AS last_event_ts,
  arg_max(msg_offset, (event_ts, msg_offset)) AS msg_offset,
  arg_max(soil_temperature_c, (event_ts, msg_offset)) AS soil_temperature_c,
  arg_max(soil_humidity_percent, (event_ts, msg_offset)) AS soil_humidity_percent,
  arg_max(env_health_score, (event_ts, msg_offset)) AS env_health_score,
  arg_max(needs_watering, (event_ts, msg_offset)) AS needs_watering,
  arg_max(is_sensor_error, (event_ts, msg_offset)) AS is_sensor_error, count(*) AS readings_total
FROM enriched WHERE location IS NOT NULL GROUP BY location"""

IQR_OUTLIERS_DAILY = BASE_CTES + """
, b AS (SELECT msg_offset, location, CAST(event_ts AS DATE) AS day, soil_temperature_c FROM enriched
        WHERE location IS NOT NULL AND soil_temperature_c IS NOT NULL),
q AS (SELECT location, day, quantile_cont(soil_temperature_c, 0.25) AS q1, quantile_cont(soil_temperature_c, 0.75) AS q3
      FROM b GROUP BY ALL)
SELECT b.msg_offset, b.location, b.day, b.soil_temperature_c, q.q1, q.q3
FROM b JOIN q USING (location, day)
WHERE b.soil_temperature_c < q.q1 - 1.5 * (q.q3 - q.q1) OR b.soil_temperature_c > q.q3 + 1.5 * (q.q3 - q.q1)"""

ENRICHED_READINGS_UNCLEANED = BASE_CTES + """
SELECT msg_offset, event_ts, location,
  air_temperature_c - soil_temperature_c AS temp_diff_air_soil,
  air_humidity_percent - soil_humidity_percent AS humidity_diff_air_soil,
  CASE WHEN soil_ph IS NULL THEN 'Unknown' WHEN soil_ph < 6 THEN 'Acidic' WHEN soil_ph > 8 THEN 'Alkaline'
       ELSE 'Normal' END AS ph_status,
  CASE WHEN soil_salinity_ds_m < 2 THEN 'Low' WHEN soil_salinity_ds_m < 4 THEN 'Moderate' ELSE 'High' END AS salinity_status,
  CASE WHEN soil_temperature_c > 40 OR air_temperature_c > 40 OR soil_temperature_c < -20 THEN 1 ELSE 0 END AS is_anomaly_temp,
  CASE WHEN soil_humidity_percent < 30 OR soil_humidity_percent > 100 THEN 1 ELSE 0 END AS is_anomaly_humidity,
  CASE WHEN is_error THEN 1 ELSE 0 END AS is_sensor_error,
  CASE WHEN soil_humidity_percent < 30 THEN 1 ELSE 0 END AS needs_watering,
  CASE WHEN soil_temperature_c > 40 OR air_temperature_c > 40 THEN 1 ELSE 0 END AS possible_overheating,
  CASE WHEN soil_ph < 6 OR soil_ph > 8 THEN 1 ELSE 0 END AS ph_not_optimal,
  100e0 - 12e0 * abs(soil_ph - 7) - 6e0 * soil_salinity_ds_m
    - CASE WHEN soil_humidity_percent < 30 THEN 12e0 ELSE 0e0 END AS env_health_score
FROM valid"""

_CHECKED = ("daytime", "is_error") + _METRICS
FIELD_COMPLETENESS_DAILY = BASE_CTES + """
, d AS (SELECT CAST(event_ts AS DATE) AS day, location, count(*) AS readings, """ + ", ".join(
    f"count(*) FILTER (WHERE {f} IS NULL) AS {f}" for f in _CHECKED
) + """ FROM valid GROUP BY ALL),
u AS (UNPIVOT d ON """ + ", ".join(_CHECKED) + """ INTO NAME field VALUE missing)
SELECT day, location, field, readings, missing, missing / readings AS missing_share FROM u"""

REGISTRY_NAME_CONFLICTS = """
WITH n AS (SELECT location_id, location_name, count(*) OVER (PARTITION BY location_name) AS cnt FROM site_registry),
i AS (SELECT location_id, location_name,
  CASE WHEN location_name IS NULL THEN 'null_name'
       WHEN regexp_matches(location_name, '^\\s|\\s$') THEN 'padded'
       WHEN cnt > 1 THEN 'shared' END AS issue,
  CASE WHEN location_name IS NULL THEN 1 ELSE cnt END AS ids_with_name FROM n)
SELECT * FROM i WHERE issue IS NOT NULL"""


def _sliding(size_min: int, slide_min: int) -> str:
    k = size_min // slide_min - 1
    return f"""
, x AS (SELECT e.*, epoch_us(event_ts) - epoch_us(event_ts) % {slide_min * 60_000_000}
          - k * {slide_min * 60_000_000} AS ws
        FROM enriched e, range(0, {k + 1}) t(k))"""


_WIN = "make_timestamp(ws) AS window_start, make_timestamp(ws + {us}) AS window_end"

SLIDING_STATS_5M = BASE_CTES + _sliding(5, 1) + """
SELECT """ + _WIN.format(us=300_000_000) + """, location,
  avg(soil_temperature_c) AS avg_soil_temp_5m, avg(soil_humidity_percent) AS avg_soil_humidity_5m,
  avg(soil_salinity_ds_m) AS avg_salinity_5m, avg(env_health_score) AS avg_env_health_score_5m,
  stddev_samp(soil_temperature_c) AS std_soil_temp_5m, stddev_samp(soil_humidity_percent) AS std_soil_humidity_5m,
  CAST(sum(is_anomaly_temp) AS BIGINT) AS anomaly_temp_count_5m,
  CAST(sum(is_anomaly_humidity) AS BIGINT) AS anomaly_humidity_count_5m,
  CAST(sum(is_sensor_error) AS BIGINT) AS error_count_5m, count(*) AS records_5m
FROM x GROUP BY ws, location"""

SLIDING_STATS_1H = BASE_CTES + _sliding(60, 5) + """
SELECT """ + _WIN.format(us=3_600_000_000) + """, location,
  avg(soil_temperature_c) AS avg_soil_temp_1h, avg(soil_humidity_percent) AS avg_soil_humidity_1h,
  avg(soil_salinity_ds_m) AS avg_salinity_1h, avg(env_health_score) AS avg_env_health_score_1h,
  stddev_samp(soil_temperature_c) AS std_soil_temp_1h, CAST(sum(is_sensor_error) AS BIGINT) AS error_count_1h,
  count(*) AS records_1h, CAST(sum(is_anomaly_temp) AS BIGINT) AS anomaly_temp_count_1h
FROM x GROUP BY ws, location"""

_S5 = SLIDING_STATS_5M[len(BASE_CTES):]
_S1 = SLIDING_STATS_1H[len(BASE_CTES):]


def _with(stats: str, name: str) -> str:
    """Wrap a stats statement (after BASE_CTES) as a further CTE ``name``."""
    head, select = stats.split("\nSELECT ", 1)
    return f"{head}\n, {name} AS (SELECT {select})"


TREND_DELTAS = BASE_CTES + _with(_S5, "s") + """
SELECT window_start, window_end, location, avg_soil_temp_5m,
  coalesce(avg_soil_temp_5m - lag(avg_soil_temp_5m) OVER w, 0e0) AS delta_temp_5m, avg_soil_humidity_5m,
  coalesce(avg_soil_humidity_5m - lag(avg_soil_humidity_5m) OVER w, 0e0) AS delta_humidity_5m,
  anomaly_temp_count_5m, error_count_5m
FROM s WINDOW w AS (PARTITION BY location ORDER BY window_start)"""

TREND_LABELS_5M = BASE_CTES + _with(_S5, "s") + """
, d AS (SELECT window_start, location,
  coalesce(avg_soil_temp_5m - lag(avg_soil_temp_5m) OVER w, 0e0) AS delta_temp_5m,
  coalesce(avg_soil_humidity_5m - lag(avg_soil_humidity_5m) OVER w, 0e0) AS delta_humidity_5m
  FROM s WINDOW w AS (PARTITION BY location ORDER BY window_start))
SELECT window_start, location, delta_temp_5m,
  CASE WHEN delta_temp_5m > 0.01 + 1e-9 THEN 'rising' WHEN delta_temp_5m < -0.01 - 1e-9 THEN 'falling'
       ELSE 'stable' END AS temp_trend,
  delta_humidity_5m,
  CASE WHEN delta_humidity_5m > 0.01 + 1e-9 THEN 'rising' WHEN delta_humidity_5m < -0.01 - 1e-9 THEN 'falling'
       ELSE 'stable' END
    AS humidity_trend
FROM d"""

ANOMALY_RATES_HOURLY = BASE_CTES + _with(_S1, "s") + """
SELECT window_start, location, anomaly_temp_count_1h, records_1h, anomaly_temp_count_1h / records_1h AS anomaly_rate_1h
FROM s"""

_RELIABILITY = """
, r AS (SELECT *, error_count_1h / records_1h AS error_ratio_1h,
    CASE WHEN avg_soil_temp_1h + 0.0001 <> 0 THEN std_soil_temp_1h / (avg_soil_temp_1h + 0.0001) END AS variance_ratio_temp
  FROM s)"""

RELIABILITY_HOURLY = BASE_CTES + _with(_S1, "s") + _RELIABILITY + """
SELECT window_start, window_end, location, avg_soil_temp_1h, avg_soil_humidity_1h, avg_salinity_1h, std_soil_temp_1h,
  error_count_1h, records_1h, error_ratio_1h, variance_ratio_temp,
  100e0 - 200e0 * error_ratio_1h - 50e0 * variance_ratio_temp AS sensor_reliability_score
FROM r"""

TOP_ANOMALY_SITES = BASE_CTES + _with(_S1, "s") + """
SELECT CAST(row_number() OVER (ORDER BY anomaly_temp_count_1h / records_1h DESC, window_start, location NULLS LAST)
         AS INTEGER) AS rank,
  window_start, location, anomaly_temp_count_1h / records_1h AS anomaly_rate_1h, anomaly_temp_count_1h, records_1h
FROM s ORDER BY rank LIMIT 5"""

TOP_ANOMALY_SITES_PER_WINDOW = BASE_CTES + _with(_S1, "s") + """
, r AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start
          ORDER BY anomaly_temp_count_1h / records_1h DESC, location NULLS LAST) AS INTEGER) AS rank,
   location, anomaly_temp_count_1h / records_1h AS anomaly_rate_1h, records_1h FROM s)
SELECT * FROM r WHERE rank <= 5"""

LEAST_RELIABLE_SITES_DAILY = BASE_CTES + _with(_S1, "s") + _RELIABILITY + """
, sc AS (SELECT window_start, location, 100e0 - 200e0 * error_ratio_1h - 50e0 * variance_ratio_temp AS score FROM r),
d AS (SELECT CAST(window_start AS DATE) AS day, location, avg(score) AS avg_reliability, count(*) AS windows
  FROM sc WHERE score IS NOT NULL AND location IS NOT NULL GROUP BY ALL),
k AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY avg_reliability, location) AS INTEGER) AS rank,
  location, avg_reliability, windows FROM d)
SELECT * FROM k WHERE rank <= 5"""

DAILY_SITE_STATS = BASE_CTES + """
SELECT time_bucket(INTERVAL 1 DAY, event_ts) AS window_start, time_bucket(INTERVAL 1 DAY, event_ts) + INTERVAL 1 DAY AS window_end,
  location, avg(env_health_score) AS avg_env_health_score_1d, avg(soil_humidity_percent) AS avg_soil_humidity_1d,
  avg(soil_temperature_c) AS avg_soil_temp_1d, avg(soil_salinity_ds_m) AS avg_salinity_1d,
  CAST(sum(needs_watering) AS BIGINT) AS needs_watering_count_1d, CAST(sum(possible_overheating) AS BIGINT) AS overheat_count_1d,
  CAST(sum(is_sensor_error) AS BIGINT) AS error_count_1d, count(*) AS records_1d
FROM enriched GROUP BY ALL"""

WEEKLY_KPIS = BASE_CTES + """
, w AS (SELECT *, make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 604800000000) AS window_start FROM enriched)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, location,
  avg(env_health_score) AS avg_env_health_score_week, sum(needs_watering) / count(*) AS pct_time_dry_week,
  CAST(sum(is_anomaly_temp) AS BIGINT) AS anomaly_count_week, count(*) AS records_week
FROM w GROUP BY ALL"""

_SCORED = """
, t AS (SELECT e.*, make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 300000000) AS ws FROM enriched e),
st AS (SELECT *,
  avg(soil_temperature_c) OVER p AS a_t, stddev_samp(soil_temperature_c) OVER p AS s_t,
  avg(soil_humidity_percent) OVER p AS a_h, stddev_samp(soil_humidity_percent) OVER p AS s_h
  FROM t WINDOW p AS (PARTITION BY location, ws)),
sc AS (SELECT * EXCLUDE (ws, a_t, s_t, a_h, s_h),
  CASE WHEN location IS NOT NULL THEN ws END AS window_start,
  CASE WHEN location IS NOT NULL THEN ws + INTERVAL 5 MINUTE END AS window_end,
  CASE WHEN location IS NOT NULL THEN a_t END AS avg_soil_temp_5m, CASE WHEN location IS NOT NULL THEN s_t END AS std_soil_temp_5m,
  CASE WHEN location IS NOT NULL THEN a_h END AS avg_soil_humidity_5m, CASE WHEN location IS NOT NULL THEN s_h END AS std_soil_humidity_5m,
  CASE WHEN location IS NULL OR s_t IS NULL OR s_t = 0 THEN 0e0 ELSE (soil_temperature_c - a_t) / s_t END AS z_temp,
  CASE WHEN location IS NULL OR s_h IS NULL OR s_h = 0 THEN 0e0 ELSE (soil_humidity_percent - a_h) / s_h END AS z_hum
  FROM st),
scored AS (SELECT *, CASE WHEN abs(z_temp) > 3 THEN 1 ELSE 0 END AS is_outlier_temp_z,
  CASE WHEN abs(z_hum) > 3 THEN 1 ELSE 0 END AS is_outlier_hum_z,
  CASE WHEN soil_temperature_c > 35 AND soil_humidity_percent < 40 THEN 1 ELSE 0 END AS ml_anomaly_score FROM sc)"""

SCORED_EVENTS_LAKE = BASE_CTES + _SCORED + """
SELECT * FROM scored"""

FACT_SENSOR_EVENTS_LOAD = BASE_CTES + _SCORED + """
SELECT msg_offset, event_ts, location_id, season, day_period, soil_temperature_c, air_temperature_c,
  soil_humidity_percent, air_humidity_percent, soil_ph, soil_salinity_ds_m, light_intensity_lux, water_level_percent,
  env_health_score, is_outlier_temp_z, is_outlier_hum_z, ml_anomaly_score, is_sensor_error
FROM scored"""

OUTLIER_COUNTS_DAILY = BASE_CTES + _SCORED + """
, d AS (SELECT location, CAST(event_ts AS DATE) AS day, count(*) AS readings,
  CAST(sum(is_outlier_temp_z) AS BIGINT) AS temp_outliers, CAST(sum(is_outlier_hum_z) AS BIGINT) AS hum_outliers
  FROM scored GROUP BY ALL)
SELECT *, (temp_outliers + hum_outliers) / (2e0 * readings) AS outlier_share FROM d"""

SEASON_PERIOD_PROFILE = BASE_CTES + _SCORED + """
SELECT r.crop_type, s.season, s.day_period, count(*) AS facts, avg(s.soil_temperature_c) AS avg_soil_temperature,
  avg(s.soil_humidity_percent) AS avg_soil_humidity, avg(s.env_health_score) AS avg_env_health_score,
  (sum(s.is_outlier_temp_z) + sum(s.is_outlier_hum_z)) / (2e0 * count(*)) AS outlier_rate,
  sum(s.ml_anomaly_score) / count(*) AS ml_anomaly_rate, sum(s.is_sensor_error) / count(*) AS error_rate
FROM scored s LEFT JOIN site_registry r ON s.location_id = r.location_id
GROUP BY ALL"""

_STORE_LATEST = """
, store AS (SELECT window_start, window_end, location, avg_env_health_score_day, pct_time_dry, anomaly_count_day,
    error_count_day, records_day, farm_health_grade,
    row_number() OVER (PARTITION BY window_start, location ORDER BY records_day DESC,
      avg_env_health_score_day DESC NULLS LAST, pct_time_dry DESC, anomaly_count_day DESC,
      window_end DESC, error_count_day DESC, farm_health_grade DESC) AS rn
  FROM kpi_store)"""

KPI_STORE_REPAIR = "WITH x AS (SELECT 1)" + _STORE_LATEST + """
SELECT * EXCLUDE (rn) FROM store WHERE rn = 1"""

DAILY_KPIS_UPSERT = BASE_CTES + f"""
, k AS ({_KPI}), fresh AS (SELECT *, {_GRADE} AS farm_health_grade FROM k)""" + _STORE_LATEST + """
SELECT * FROM fresh
UNION ALL
SELECT * EXCLUDE (rn) FROM store s WHERE rn = 1 AND NOT EXISTS
  (SELECT 1 FROM fresh f WHERE f.window_start = s.window_start AND f.location IS NOT DISTINCT FROM s.location)"""

ACTIVE_SITES_HOURLY = BASE_CTES + """
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS readings, count(DISTINCT location) AS sites
FROM valid WHERE location IS NOT NULL GROUP BY ALL"""

_NORMALS = """
, n(season, day_period, air_n, soil_n) AS (VALUES
  ('winter', 'morning', 18, 16), ('winter', 'afternoon', 25, 22), ('winter', 'evening', 20, 19), ('winter', 'night', 12, 15),
  ('spring', 'morning', 25, 22), ('spring', 'afternoon', 32, 28), ('spring', 'evening', 28, 26), ('spring', 'night', 20, 23),
  ('summer', 'morning', 30, 28), ('summer', 'afternoon', 38, 35), ('summer', 'evening', 35, 33), ('summer', 'night', 26, 30),
  ('autumn', 'morning', 22, 20), ('autumn', 'afternoon', 28, 25), ('autumn', 'evening', 24, 23), ('autumn', 'night', 18, 21)),
b(season, hb, lf) AS (VALUES ('winter', 70, 0.7), ('spring', 60, 1.0), ('summer', 50, 1.2), ('autumn', 65, 0.9))"""

SEASONAL_DEVIATION = BASE_CTES + _NORMALS + f"""
, c AS (SELECT msg_offset, air_temperature_c, air_humidity_percent, light_intensity_lux,
    CASE WHEN soil_temperature_c BETWEEN -10 AND 60 THEN soil_temperature_c END AS soil_temperature_c,
    hour(event_ts) AS h, {_CALC} FROM valid),
e AS (SELECT c.msg_offset, c.calc_season AS season, c.calc_day_period AS day_period,
    CAST(n.air_n AS DOUBLE) AS normal_air_temp, CAST(n.soil_n AS DOUBLE) AS normal_soil_temp,
    CASE WHEN c.air_temperature_c IS NOT NULL THEN least(greatest(b.hb - 0.5 * (c.air_temperature_c - 25), 30), 90) END
      AS expected_air_humidity,
    CASE WHEN c.h BETWEEN 6 AND 18 THEN least(greatest(80000 * sin(pi() * (c.h - 6) / 12) * b.lf, 0), 100000)
         ELSE 550 END AS expected_light,
    c.air_temperature_c, c.soil_temperature_c, c.air_humidity_percent, c.light_intensity_lux
  FROM c JOIN n ON n.season = c.calc_season AND n.day_period = c.calc_day_period JOIN b ON b.season = c.calc_season)
SELECT msg_offset, season, day_period, normal_air_temp, normal_soil_temp, CAST(expected_air_humidity AS DOUBLE) AS expected_air_humidity,
  CAST(expected_light AS DOUBLE) AS expected_light, air_temperature_c - normal_air_temp AS air_temp_dev,
  soil_temperature_c - normal_soil_temp AS soil_temp_dev, air_humidity_percent - expected_air_humidity AS air_humidity_dev,
  light_intensity_lux - expected_light AS light_dev
FROM e"""

# Every minute with a value of an alert's metric, and runs of alarmed ones.
ALERT_EPISODES = BASE_CTES + """
, watched AS (
  SELECT location, event_ts, 'soil_hot' AS alert, soil_temperature_c AS v, soil_temperature_c > 35 AS up FROM valid
  UNION ALL SELECT location, event_ts, 'air_hot', air_temperature_c, air_temperature_c > 40 FROM valid
  UNION ALL SELECT location, event_ts, 'soil_dry', soil_humidity_percent, soil_humidity_percent < 40 FROM valid
  UNION ALL SELECT location, event_ts, 'water_low', water_level_percent, water_level_percent < 20 FROM valid
  UNION ALL SELECT location, event_ts, 'ph_out', soil_ph, soil_ph < 6 OR soil_ph > 7.5 FROM valid
), minutes AS (
  SELECT location, alert, date_trunc('minute', event_ts) AS minute, bool_or(up) AS up, min(event_ts) FILTER (up) AS first,
    max(event_ts) FILTER (up) AS last, min(v) FILTER (up) AS low, max(v) FILTER (up) AS high
  FROM watched WHERE location IS NOT NULL AND v IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, up AND NOT coalesce(lag(up) OVER w AND minute <= lag(minute) OVER w + INTERVAL 15 MINUTE, false) AS begins,
    coalesce(NOT lead(up) OVER w AND lead(minute) OVER w <= minute + INTERVAL 15 MINUTE, false) AS recovers
  FROM minutes WINDOW w AS (PARTITION BY location, alert ORDER BY minute)
), numbered AS (SELECT *, sum(begins::int) OVER (PARTITION BY location, alert ORDER BY minute) AS n FROM marked)
SELECT location, alert, min(first) AS raised_ts, max(last) AS last_ts, min(low) AS lowest, max(high) AS highest,
  CASE WHEN arg_max(recovers, minute) THEN 'recovered' ELSE 'silent' END AS ended_by
FROM numbered WHERE up GROUP BY location, alert, n"""

IRRIGATION_PLAN_DAILY = BASE_CTES + """
, r AS (
  SELECT location, event_ts, msg_offset, CASE WHEN soil_humidity_percent BETWEEN 0 AND 100 THEN soil_humidity_percent END AS h,
    CASE WHEN water_level_percent BETWEEN 0 AND 100 THEN water_level_percent END AS water
  FROM valid WHERE location IS NOT NULL
), days AS (
  SELECT location, CAST(event_ts AS DATE) AS day, max(event_ts) AS last_ts, arg_max(h, (event_ts, msg_offset)) AS last_h
  FROM r WHERE h IS NOT NULL GROUP BY ALL
), trends AS (
  SELECT day, d.location, last_ts, last_h, arg_max(water, (event_ts, msg_offset)) FILTER (water IS NOT NULL) AS water,
    CASE WHEN min(h) < max(h) AND min(event_ts) FILTER (h IS NOT NULL) < last_ts
         THEN regr_slope(h, (epoch_us(event_ts) - epoch_us(last_ts)) / 3.6e9) END AS trend
  FROM days d JOIN r ON r.location = d.location AND event_ts BETWEEN last_ts - INTERVAL 1 HOUR AND last_ts
  GROUP BY day, d.location, last_ts, last_h
), due AS (
  SELECT *, CASE WHEN last_h <= 30 THEN 0e0 WHEN trend < 0 THEN (last_h - 30) / -trend END AS hours_left FROM trends
)
SELECT day, location, last_ts, last_h AS last_soil_humidity, hours_left, CASE WHEN water < 20 THEN 1 ELSE 0 END AS refill_first,
  CAST(row_number() OVER (PARTITION BY day ORDER BY hours_left, last_h, location) AS INT) AS priority
FROM due WHERE hours_left <= 24"""

_LABELS = """
, verdicts AS (
  SELECT msg_offset, CASE WHEN arg_max(verdict, (inspected_ts, inspection_id)) = 'faulty' THEN 1 ELSE 0 END AS label
  FROM field_inspections WHERE verdict IN ('faulty', 'ok') AND msg_offset IS NOT NULL GROUP BY msg_offset
)"""

# Every value of every metric tried as a threshold on either side.
ALARM_THRESHOLD_TUNING = BASE_CTES + _LABELS + f"""
, long AS (UNPIVOT (SELECT label, {", ".join(_METRICS)} FROM valid JOIN verdicts USING (msg_offset)) ON {", ".join(_METRICS)} INTO NAME metric VALUE v)
, tried AS (
  SELECT t.metric, side, t.v AS threshold,
    count(*) FILTER (label = 1 AND beyond) AS true_alarms, count(*) FILTER (label = 0 AND beyond) AS false_alarms,
    count(*) FILTER (label = 1 AND NOT beyond) AS missed, count(*) FILTER (label = 0 AND NOT beyond) AS true_quiet
  FROM (SELECT DISTINCT metric, v FROM long) t CROSS JOIN (VALUES ('above'), ('below')) sides(side) JOIN long l ON l.metric = t.metric,
    LATERAL (SELECT CASE side WHEN 'above' THEN l.v > t.v ELSE l.v < t.v END AS beyond)
  GROUP BY ALL
), best AS (
  SELECT * FROM tried WHERE true_alarms + missed > 0 AND false_alarms + true_quiet > 0
  QUALIFY row_number() OVER (PARTITION BY metric, side ORDER BY
    true_alarms * (false_alarms + true_quiet) - false_alarms * (true_alarms + missed) DESC, true_alarms + false_alarms) = 1
)
SELECT m.metric, s.side, threshold, true_alarms, false_alarms, missed, true_quiet,
  true_alarms / (true_alarms + missed) - false_alarms / (false_alarms + true_quiet) AS youden
FROM (SELECT unnest([{", ".join(f"'{m}'" for m in _METRICS)}]) AS metric) m CROSS JOIN (VALUES ('above'), ('below')) s(side) LEFT JOIN best b ON b.metric = m.metric AND b.side = s.side"""

WAREHOUSE_REBUILD = BASE_CTES + _sessions("needs_watering = 1", "avg(soil_humidity_percent) AS h") + f"""
, spells AS (SELECT CAST(session_start AS DATE) AS day, count(*) AS n FROM s2 WHERE {_DURATION} > 2 GROUP BY ALL)
, sites AS (SELECT CAST(event_ts AS DATE) AS day, location, count(*) AS n, count(*) FILTER (location_id IS NULL) AS unkeyed FROM enriched GROUP BY ALL)
SELECT day, CAST(sum(sites.n) AS BIGINT) AS facts, CAST(sum(unkeyed) AS BIGINT) AS unkeyed_facts, count(*) AS kpi_rows,
  CAST(sum(sites.n) AS BIGINT) AS kpi_records, coalesce(any_value(spells.n), 0) AS dry_sessions
FROM sites LEFT JOIN spells USING (day) GROUP BY day"""

_PLAIN = "lower(trim(nfc_normalize({}), ' ' || chr(9) || chr(10) || chr(13) || chr(160)))"
SITE_NAME_REPAIR = BASE_CTES + f"""
, alike AS (SELECT {_PLAIN.format("location_name")} AS name, min(location_id) AS id FROM site_registry WHERE location_name IS NOT NULL GROUP BY ALL)
, homes AS (
  SELECT CAST(event_ts AS DATE) AS day, coalesce(e.location_id, a.id) AS location_id, e.location_id IS NULL AS moved, env_health_score AS s
  FROM enriched e LEFT JOIN alike a ON a.name = {_PLAIN.format("location")} WHERE location IS NOT NULL
), k AS (
  SELECT day, location_id, count(*) FILTER (moved) AS readings_moved, count(*) FILTER (NOT moved) AS records_before, count(*) AS records_after,
    avg(s) FILTER (NOT moved) AS score_before, avg(s) AS score_after
  FROM homes WHERE location_id IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN records_before > 0 THEN {_GRADE.replace("avg_env_health_score_day", "score_before")} END AS grade_before,
  {_GRADE.replace("avg_env_health_score_day", "score_after")} AS grade_after
FROM k WHERE readings_moved > 0"""
