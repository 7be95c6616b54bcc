"""SQL statements (DuckDB dialect) for the batch jobs of the alert chain.

Each constant states in plain SQL what the job of the same name returns, over
views named after the tables.  The test suite runs both and compares them.
"""

# Records with the payload kept only when it is a JSON object.
_PAYLOADS = """
  SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset",
         "timestamp" AS record_time,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM sensor_records
"""

# Typed readings: JSON types checked before a value is used.
READINGS_SQL = f"""
WITH p AS ({_PAYLOADS}),
f AS (
  SELECT key, topic, "partition", "offset", record_time,
    CASE WHEN json_type(j, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(j, '$.sensor_id')
         WHEN json_type(j, '$.sensor_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN CAST(json_extract(j, '$.sensor_id') AS VARCHAR) END AS sensor_id,
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN CAST(json_extract(j, '$.timestamp') AS DOUBLE) END AS epoch_seconds,
    CASE WHEN json_type(j, '$.temperature') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(CAST(json_extract(j, '$.temperature') AS VARCHAR) AS INTEGER) END AS temperature,
    CASE WHEN json_type(j, '$.humidity') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(CAST(json_extract(j, '$.humidity') AS VARCHAR) AS INTEGER) END AS humidity
  FROM p
)
SELECT key, topic, "partition", "offset", record_time, sensor_id,
  CASE WHEN epoch_seconds >= -62135596800 AND epoch_seconds < 253402300800
       THEN to_timestamp(floor(epoch_seconds)) END AS event_time,
  temperature, humidity, epoch_seconds
FROM f
"""

DECODE_RECORDS_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset",
       "timestamp", "timestampType"
FROM sensor_records
"""

PARSE_READING_JSON_SQL = f"""
SELECT key, topic, "partition", "offset", record_time, sensor_id, event_time, temperature, humidity
FROM ({READINGS_SQL})
"""

EPOCH_EVENT_TIME_SQL = f"""
SELECT topic, "partition", "offset", epoch_seconds, event_time FROM ({READINGS_SQL})
"""

FLATTEN_READINGS_SQL = f"""
SELECT event_time, sensor_id, temperature, humidity FROM ({READINGS_SQL})
"""

# Each timed reading in the windows starting at the two multiples of 30 s
# at or before it.
_WINDOWED = f"""
  SELECT r.*, to_timestamp((floor(epoch(event_time) / 30) - hop.i) * 30) AS window_start,
         to_timestamp((floor(epoch(event_time) / 30) - hop.i) * 30 + 60) AS window_end
  FROM ({READINGS_SQL}) r CROSS JOIN (VALUES (0), (1)) AS hop(i)
  WHERE event_time IS NOT NULL
"""

SLIDING_WINDOWS_SQL = f"""
SELECT topic, "partition", "offset", event_time, window_start, window_end FROM ({_WINDOWED})
"""

WINDOW_AVERAGES_SQL = f"""
SELECT window_start, window_end, avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM ({_WINDOWED}) GROUP BY window_start, window_end
"""

SENSOR_WINDOW_AVERAGES_SQL = f"""
SELECT sensor_id, window_start, window_end, avg(temperature) AS t_avg, avg(humidity) AS h_avg,
       count(*) AS readings
FROM ({_WINDOWED}) GROUP BY sensor_id, window_start, window_end
"""

WINDOW_READING_COUNTS_SQL = f"""
SELECT window_start, count(*) AS readings, count(temperature) AS t_count,
       count(humidity) AS h_count, count(DISTINCT sensor_id) AS sensors
FROM ({_WINDOWED}) GROUP BY window_start
"""

HOURLY_TUMBLING_AVERAGES_SQL = f"""
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour, count(*) AS readings,
       avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM ({READINGS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1
"""


def _strict_int(cell: str) -> str:
    return f"CASE WHEN regexp_full_match({cell}, '-?[0-9]+') THEN TRY_CAST({cell} AS INTEGER) END"


RULES_TYPED_SQL = f"""
SELECT {_strict_int('id')} AS id, {_strict_int('humidity_min')} AS humidity_min,
       {_strict_int('humidity_max')} AS humidity_max, {_strict_int('temperature_min')} AS temperature_min,
       {_strict_int('temperature_max')} AS temperature_max, {_strict_int('code')} AS code, message
FROM alert_rules
"""

RULES_LOAD_SQL = f"""
SELECT id, coalesce(humidity_min, -999) AS humidity_min, coalesce(humidity_max, -999) AS humidity_max,
       coalesce(temperature_min, -999) AS temperature_min,
       coalesce(temperature_max, -999) AS temperature_max, code, message
FROM ({RULES_TYPED_SQL})
"""

RULES_FILL_BOUNDS_SQL = RULES_LOAD_SQL

RULES_ACTIVE_SQL = f"""
SELECT * FROM (
  SELECT id, nullif(humidity_min, -999) AS humidity_min, nullif(humidity_max, -999) AS humidity_max,
         nullif(temperature_min, -999) AS temperature_min, nullif(temperature_max, -999) AS temperature_max,
         code, message,
         (humidity_min <> -999 OR humidity_max <> -999) AS uses_humidity,
         (temperature_min <> -999 OR temperature_max <> -999) AS uses_temperature
  FROM ({RULES_LOAD_SQL})
) WHERE uses_humidity OR uses_temperature
"""

ALERT_ROUTING_SQL = f"""
SELECT id AS rule_id, code, message,
       CASE WHEN uses_temperature THEN 'bms_temperature_alerts' ELSE 'bms_humidity_alerts' END AS topic
FROM ({RULES_ACTIVE_SQL})
"""

HUMIDITY_RANGE_FILTER_SQL = f"""
SELECT * FROM ({WINDOW_AVERAGES_SQL}) WHERE h_avg >= 60 AND h_avg <= 100
"""

TEMPERATURE_RANGE_FILTER_SQL = f"""
SELECT * FROM ({WINDOW_AVERAGES_SQL}) WHERE t_avg >= 30 AND t_avg <= 300
"""

COMBINED_RANGE_FILTER_SQL = f"""
SELECT * FROM ({WINDOW_AVERAGES_SQL})
WHERE h_avg >= 55 AND h_avg <= 100 AND t_avg >= 28 AND t_avg <= 300
"""

_MATCH = """
  (NOT r.uses_humidity OR (w.h_avg IS NOT NULL
     AND (r.humidity_min IS NULL OR w.h_avg >= r.humidity_min)
     AND (r.humidity_max IS NULL OR w.h_avg <= r.humidity_max)))
  AND (NOT r.uses_temperature OR (w.t_avg IS NOT NULL
     AND (r.temperature_min IS NULL OR w.t_avg >= r.temperature_min)
     AND (r.temperature_max IS NULL OR w.t_avg <= r.temperature_max)))
"""

RULE_RANGE_JOIN_SQL = f"""
SELECT w.window_start, w.window_end, w.t_avg, w.h_avg, r.id AS rule_id, r.code, r.message
FROM ({WINDOW_AVERAGES_SQL}) w JOIN ({RULES_ACTIVE_SQL}) r ON {_MATCH}
"""

_TOPIC = "CASE WHEN r.uses_temperature THEN 'bms_temperature_alerts' ELSE 'bms_humidity_alerts' END"

BUILDING_ALERTS_BATCH_SQL = f"""
SELECT w.window_start, w.window_end, w.t_avg, w.h_avg, r.code, r.message, {_TOPIC} AS topic
FROM ({WINDOW_AVERAGES_SQL}) w JOIN ({RULES_ACTIVE_SQL}) r ON {_MATCH}
"""

SENSOR_WINDOW_ALERTS_SQL = f"""
SELECT w.sensor_id, w.window_start, w.window_end, w.t_avg, w.h_avg, r.code, r.message, {_TOPIC} AS topic
FROM ({SENSOR_WINDOW_AVERAGES_SQL}) w JOIN ({RULES_ACTIVE_SQL}) r ON {_MATCH}
"""

SAMPLES_WINDOW_ALERTS_SQL = f"""
WITH s AS (
  SELECT CASE WHEN "timestamp" >= -62135596800 AND "timestamp" < 253402300800
              THEN to_timestamp(floor("timestamp")) END AS event_time, temperature, humidity
  FROM sensor_samples
), win AS (
  SELECT to_timestamp((floor(epoch(event_time) / 30) - hop.i) * 30) AS window_start,
         to_timestamp((floor(epoch(event_time) / 30) - hop.i) * 30 + 60) AS window_end,
         temperature, humidity
  FROM s CROSS JOIN (VALUES (0), (1)) AS hop(i) WHERE event_time IS NOT NULL
), w AS (
  SELECT window_start, window_end, avg(temperature) AS t_avg, avg(humidity) AS h_avg
  FROM win GROUP BY 1, 2
)
SELECT w.window_start, w.window_end, w.t_avg, w.h_avg, r.code, r.message, {_TOPIC} AS topic
FROM w JOIN ({RULES_ACTIVE_SQL}) r ON {_MATCH}
"""

ALERT_RECORD_KEY_SQL = f"""
SELECT window_start, code, strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS key
FROM ({BUILDING_ALERTS_BATCH_SQL})
"""

ALERT_EMIT_TIME_SQL = f"""
SELECT window_start, code, TIMESTAMPTZ '2024-03-12 00:00:00+00' AS emitted_at
FROM ({BUILDING_ALERTS_BATCH_SQL})
"""


def _json_instant(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '{path}') AS TIMESTAMPTZ) END"


def _json_number(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '{path}') AS DOUBLE) END"


ALERTS_DECODED_SQL = f"""
WITH p AS (
  SELECT topic, "partition", "offset", decode(key) AS key,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM alert_records
)
SELECT topic, "partition", "offset", key,
  {_json_instant('$.window.start')} AS window_start,
  {_json_instant('$.window.end')} AS window_end,
  {_json_number('$.t_avg')} AS t_avg,
  {_json_number('$.h_avg')} AS h_avg,
  CASE WHEN json_type(j, '$.code') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(CAST(json_extract(j, '$.code') AS VARCHAR) AS INTEGER) END AS code,
  CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN json_extract_string(j, '$.message') END AS message,
  {_json_instant('$.timestamp')} AS emitted_at
FROM p
"""

ALERT_RECORDS_DECODE_SQL = ALERTS_DECODED_SQL

_ISO = "'%Y-%m-%dT%H:%M:%S.%gZ'"


def _iso(ts: str) -> str:
    return f"strftime({ts} AT TIME ZONE 'UTC', {_ISO})"


def _member(name: str, value: str, text: bool = False) -> str:
    shown = f"to_json({value})" if text else f"CAST({value} AS VARCHAR)"
    return f"""CASE WHEN {value} IS NOT NULL THEN ',"{name}":' || {shown} ELSE '' END"""


ALERT_JSON_ENCODE_SQL = f"""
SELECT strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS key,
  '{{"window":{{"start":"' || {_iso('window_start')} || '","end":"' || {_iso('window_end')} || '"}}'
  || {_member('t_avg', 't_avg')} || {_member('h_avg', 'h_avg')} || {_member('code', 'code')}
  || {_member('message', 'message', text=True)}
  || ',"timestamp":"2024-03-12T00:00:00.000Z"}}' AS value,
  topic
FROM ({BUILDING_ALERTS_BATCH_SQL})
"""

_LINE = f"""
  coalesce({_iso('emitted_at')}, 'null') || ' --- ' || coalesce(message, 'null') || ' --- '
  || coalesce(CAST(code AS VARCHAR), 'null') || ' --- TEMP: ' || coalesce(CAST(t_avg AS VARCHAR), 'null')
  || ' --- HUM: ' || coalesce(CAST(h_avg AS VARCHAR), 'null')
"""

ALERT_TEXT_LINES_SQL = f"""
SELECT topic, "partition", "offset", {_LINE} AS line FROM ({ALERTS_DECODED_SQL})
"""

ALERTS_WITH_LINES_SQL = f"""
SELECT *, {_LINE} AS line FROM ({ALERTS_DECODED_SQL})
"""
