"""SQL statements (DuckDB dialect) for the analytics jobs.

The per-sensor sequence jobs are stated here the direct way, with window
functions over each sensor's whole history; the jobs themselves compute the
same results in two levels so that no sensor lands in one task.
"""

from sensorwatch.plans.alerting_sql import (
    ALERTS_DECODED_SQL,
    BUILDING_ALERTS_BATCH_SQL,
    SENSOR_WINDOW_ALERTS_SQL,
    READINGS_SQL,
    RULES_ACTIVE_SQL,
    RULES_TYPED_SQL,
    WINDOW_AVERAGES_SQL,
    _MATCH,
    _WINDOWED,
)

DEDUP_READINGS_SQL = f"""
SELECT key, topic, "partition", "offset", record_time, sensor_id, event_time, temperature, humidity
FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition", "offset") AS rn
  FROM ({READINGS_SQL}) WHERE key IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT key, topic, "partition", "offset", record_time, sensor_id, event_time, temperature, humidity
FROM ({READINGS_SQL}) WHERE key IS NULL
"""

BAD_PAYLOAD_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT s.topic, s."partition", s."offset", decode(s.key) AS key, decode(s.value) AS value,
         s.value IS NULL OR octet_length(s.value) = 0 AS empty,
         p.event_time, p.temperature, p.humidity,
         CASE WHEN s.value IS NOT NULL AND json_valid(decode(s.value))
                   AND json_type(decode(s.value)) = 'OBJECT' THEN decode(s.value) END AS j
  FROM sensor_records s JOIN ({READINGS_SQL}) p
    ON s.topic = p.topic AND s."partition" = p."partition" AND s."offset" = p."offset"
), c AS (
  SELECT *, CASE
    WHEN empty THEN 'empty'
    WHEN j IS NULL THEN 'malformed'
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN (coalesce(json_type(j, '$.temperature'), 'NULL') <> 'NULL' AND temperature IS NULL)
      OR (coalesce(json_type(j, '$.humidity'), 'NULL') <> 'NULL' AND humidity IS NULL) THEN 'bad_measure'
    WHEN temperature IS NULL AND humidity IS NULL THEN 'no_measure'
  END AS reason FROM r
)
SELECT topic, "partition", "offset", key, value, reason FROM c WHERE reason IS NOT NULL
"""

def _redeliveries_sql(table: str) -> str:
    return f"""
SELECT topic, "partition", "offset", key, value, "timestamp", copies FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY key, value) AS copies
  FROM {table} WHERE key IS NOT NULL
  WINDOW w AS (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset")
) WHERE rn = 1
UNION ALL
SELECT topic, "partition", "offset", key, value, "timestamp", 1 AS copies
FROM {table} WHERE key IS NULL
"""


REDELIVERED_RECORDS_DEDUP_SQL = _redeliveries_sql("sensor_records")

ALERT_REDELIVERIES_DEDUP_SQL = _redeliveries_sql("alert_records")

OUT_OF_RANGE_READINGS_SQL = f"""
SELECT topic, "partition", "offset", sensor_id, event_time, temperature, humidity
FROM ({READINGS_SQL})
WHERE humidity < 0 OR humidity > 100 OR temperature < -40 OR temperature > 85
"""

LATE_READINGS_QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset", sensor_id, event_time, record_time, window_start, window_end,
       (epoch_us(record_time) - epoch_us(window_end)) / 1000000.0 AS delay_seconds
FROM ({_WINDOWED})
WHERE (epoch_us(record_time) - epoch_us(window_end)) / 1000000.0 > 10
"""

EVENT_TIME_SKEW_SQL = f"""
SELECT "partition", to_timestamp(floor(epoch(record_time) / 3600) * 3600) AS hour, count(*) AS records,
       count(*) FILTER (WHERE (epoch_us(record_time) - epoch_us(event_time)) / 1000000.0 > 60) AS late,
       count(*) FILTER (WHERE (epoch_us(record_time) - epoch_us(event_time)) / 1000000.0 < 0) AS ahead,
       max((epoch_us(record_time) - epoch_us(event_time)) / 1000000.0) AS max_delay,
       min((epoch_us(record_time) - epoch_us(event_time)) / 1000000.0) AS min_delay
FROM ({READINGS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

PARTITION_OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS records, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM sensor_records GROUP BY topic, "partition"
"""


def _not_integer(column: str) -> str:
    return f"""
SELECT id, 'not_integer' AS issue, '{column}' AS "column", {column} AS value FROM alert_rules
WHERE {column} IS NOT NULL AND {column} <> ''
  AND NOT (regexp_full_match({column}, '-?[0-9]+') AND TRY_CAST({column} AS INTEGER) IS NOT NULL)"""


RULE_VALIDATION_REPORT_SQL = f"""
WITH t AS (
  SELECT c.id AS id_text, r.*
  FROM (SELECT row_number() OVER () AS rn, * FROM alert_rules) c
  JOIN (SELECT row_number() OVER () AS rn, * FROM ({RULES_TYPED_SQL})) r ON c.rn = r.rn
), b AS (
  SELECT id_text, id, nullif(humidity_min, -999) AS hmin, nullif(humidity_max, -999) AS hmax,
         nullif(temperature_min, -999) AS tmin, nullif(temperature_max, -999) AS tmax,
         count(*) FILTER (WHERE id IS NOT NULL) OVER (PARTITION BY id) AS id_rows
  FROM t
)
{' UNION ALL '.join(_not_integer(c) for c in ['id', 'humidity_min', 'humidity_max', 'temperature_min', 'temperature_max', 'code'])}
UNION ALL SELECT id, 'missing_id', NULL, NULL FROM alert_rules WHERE id IS NULL OR id = ''
UNION ALL SELECT id, 'missing_code', NULL, NULL FROM alert_rules WHERE code IS NULL OR code = ''
UNION ALL SELECT id_text, 'duplicate_id', NULL, NULL FROM b WHERE id IS NOT NULL AND id_rows > 1
UNION ALL SELECT id_text, 'inverted_range', NULL, NULL FROM b WHERE hmin > hmax
UNION ALL SELECT id_text, 'inverted_range', NULL, NULL FROM b WHERE tmin > tmax
UNION ALL SELECT id_text, 'no_bounds', NULL, NULL FROM b
  WHERE hmin IS NULL AND hmax IS NULL AND tmin IS NULL AND tmax IS NULL
"""

SENSOR_LATEST_READING_SQL = f"""
SELECT sensor_id, event_time, record_time, temperature, humidity, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id
           ORDER BY event_time DESC, record_time DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({READINGS_SQL}) WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
) WHERE rn = 1
"""

SENSOR_READING_RATES_SQL = f"""
SELECT sensor_id, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour, count(*) AS readings,
       count(DISTINCT key) AS distinct_keys
FROM ({READINGS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

SENSOR_DAILY_SUMMARY_SQL = f"""
SELECT sensor_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
       min(temperature) AS t_min, max(temperature) AS t_max, avg(temperature) AS t_mean,
       min(humidity) AS h_min, max(humidity) AS h_max, avg(humidity) AS h_mean
FROM ({DEDUP_READINGS_SQL}) WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""

SILENT_SENSORS_SQL = f"""
SELECT sensor_id, gap_start, gap_end, CAST((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS BIGINT) AS gap_seconds
FROM (
  SELECT sensor_id, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS gap_start,
         event_time AS gap_end
  FROM (SELECT DISTINCT sensor_id, event_time FROM ({READINGS_SQL})
        WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL)
) WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 > 1800
"""

SENSOR_ACTIVITY_SESSIONS_SQL = f"""
WITH r AS (
  SELECT sensor_id, event_time, temperature, humidity,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) >= 300000000 THEN 1 ELSE 0 END AS new
  FROM ({READINGS_SQL}) WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY sensor_id ORDER BY event_time, new DESC
                           ROWS UNBOUNDED PRECEDING) AS session FROM r
)
SELECT sensor_id, min(event_time) AS session_start, max(event_time) + INTERVAL 300 SECOND AS session_end,
       count(*) AS readings, avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM s GROUP BY sensor_id, session
"""

STUCK_SENSORS_SQL = f"""
WITH r AS (
  SELECT sensor_id, event_time, "partition", "offset", temperature, humidity,
         CASE WHEN lag(temperature) OVER w = temperature AND lag(humidity) OVER w = humidity
              THEN 0 ELSE 1 END AS new
  FROM ({DEDUP_READINGS_SQL})
  WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time, "partition", "offset")
), g AS (
  SELECT *, sum(new) OVER (PARTITION BY sensor_id ORDER BY event_time, "partition", "offset"
                           ROWS UNBOUNDED PRECEDING) AS run FROM r
)
SELECT sensor_id, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS run_length,
       min(temperature) AS temperature, min(humidity) AS humidity
FROM g GROUP BY sensor_id, run HAVING count(*) >= 20
"""

SENSOR_BASELINE_ANOMALIES_SQL = f"""
WITH r AS (
  SELECT * FROM ({DEDUP_READINGS_SQL})
  WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL
), s AS (
  SELECT sensor_id, count(*) AS n, avg(temperature) AS mean, stddev_samp(temperature) AS sd
  FROM r GROUP BY sensor_id
)
SELECT r.topic, r."partition", r."offset", r.sensor_id, r.event_time, r.temperature, s.mean,
       (r.temperature - s.mean) / s.sd AS z
FROM r JOIN s ON r.sensor_id = s.sensor_id
WHERE s.n >= 30 AND s.sd > 0 AND abs(r.temperature - s.mean) > 4 * s.sd
"""

HEAVY_HITTER_SENSORS_SQL = f"""
WITH c AS (
  SELECT sensor_id, count(*) AS n FROM ({READINGS_SQL}) WHERE sensor_id IS NOT NULL GROUP BY sensor_id
)
SELECT sensor_id, CAST(n AS DOUBLE) AS readings_estimate FROM c
WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

ALERT_COUNTS_DAILY_SQL = f"""
SELECT topic, code, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS alerts,
       count(DISTINCT window_start) AS windows
FROM ({BUILDING_ALERTS_BATCH_SQL}) GROUP BY 1, 2, 3
"""

ALERT_SUBTOTALS_SQL = f"""
WITH a AS (SELECT *, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day FROM ({BUILDING_ALERTS_BATCH_SQL}))
SELECT grouping(topic) = 0 AS by_topic, grouping(code) = 0 AS by_code, grouping(day) = 0 AS by_day,
       topic, code, day, count(*) AS alerts, count(DISTINCT window_start) AS windows
FROM a GROUP BY CUBE (topic, code, day)
"""

HOTTEST_SENSORS_HOURLY_SQL = f"""
WITH m AS (
  SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour, sensor_id, avg(temperature) AS t_avg, count(*) AS readings
  FROM ({READINGS_SQL}) WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2
)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY t_avg DESC, sensor_id) AS INTEGER) AS place, sensor_id, t_avg, readings
FROM m QUALIFY place <= 10
"""

SENSOR_ALERT_PRIOR_READINGS_SQL = f"""
WITH a AS (SELECT DISTINCT sensor_id, topic, code, message, window_start, t_avg, h_avg
           FROM ({SENSOR_WINDOW_ALERTS_SQL}) WHERE sensor_id IS NOT NULL),
r AS (SELECT * FROM ({READINGS_SQL}) WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY record_time DESC, "partition" DESC, "offset" DESC) = 1)
SELECT a.*, r.event_time AS prior_time, r.temperature AS prior_temperature, r.humidity AS prior_humidity,
       epoch(a.window_start)::BIGINT - epoch(r.event_time)::BIGINT AS seconds_before
FROM a ASOF LEFT JOIN r ON a.sensor_id = r.sensor_id AND a.window_start > r.event_time
"""

# The exact counts that the sketches estimate.
DISTINCT_SENSORS_BY_SPAN_SQL = f"""
WITH r AS (SELECT DISTINCT sensor_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day
           FROM ({READINGS_SQL}) WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL),
d AS (SELECT DISTINCT day FROM r)
SELECT f.day AS first_day, l.day AS last_day, count(DISTINCT sensor_id)::DOUBLE AS sensors_estimate
FROM d f JOIN d l ON f.day <= l.day JOIN r ON r.day BETWEEN f.day AND l.day
GROUP BY ALL
"""

ALERT_EPISODES_SQL = f"""
WITH d AS (SELECT DISTINCT topic, code, message, window_start FROM ({BUILDING_ALERTS_BATCH_SQL})),
e AS (
  SELECT *, epoch(window_start) / 30 - row_number() OVER (
           PARTITION BY topic, code, message ORDER BY window_start) AS episode
  FROM d
)
SELECT topic, code, message, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 60 SECOND AS episode_end, count(*) AS windows
FROM e GROUP BY topic, code, message, episode
"""

SENSOR_ALERT_EPISODES_SQL = f"""
WITH d AS (SELECT DISTINCT sensor_id, topic, code, message, window_start FROM ({SENSOR_WINDOW_ALERTS_SQL})),
e AS (
  SELECT *, epoch(window_start) / 30 - row_number() OVER (
           PARTITION BY sensor_id, topic, code, message ORDER BY window_start) AS episode
  FROM d
)
SELECT sensor_id, topic, code, message, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 60 SECOND AS episode_end, count(*) AS windows
FROM e GROUP BY sensor_id, topic, code, message, episode
"""

ALERT_EMIT_LAG_SQL = f"""
SELECT topic, code, count(*) AS records, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS mean_lag
FROM (SELECT topic, code, (epoch_us(emitted_at) - epoch_us(window_end)) / 1000000.0 AS lag FROM ({ALERTS_DECODED_SQL})
      WHERE window_end IS NOT NULL AND emitted_at IS NOT NULL)
GROUP BY topic, code
"""

_ROUTED = f"""
  SELECT *, CASE WHEN uses_temperature THEN 'bms_temperature_alerts' ELSE 'bms_humidity_alerts' END AS topic
  FROM ({RULES_ACTIVE_SQL})
"""

RULE_HIT_RATES_SQL = f"""
WITH w AS ({WINDOW_AVERAGES_SQL}),
r AS ({_ROUTED}),
cond AS (SELECT DISTINCT code, message, topic FROM r),
hits AS (
  SELECT r.code, r.message, r.topic, count(DISTINCT w.window_start) AS matched
  FROM w JOIN r ON {_MATCH} GROUP BY 1, 2, 3
)
SELECT c.code, c.message, c.topic, coalesce(h.matched, 0) AS matched,
       coalesce(h.matched, 0) / (SELECT count(*) FROM w) AS share
FROM cond c LEFT JOIN hits h
  ON c.code IS NOT DISTINCT FROM h.code AND c.message IS NOT DISTINCT FROM h.message
 AND c.topic = h.topic
"""

ALERT_TOPIC_MISMATCH_SQL = f"""
WITH a AS (SELECT * FROM ({ALERTS_DECODED_SQL}) WHERE code IS NOT NULL),
r AS ({_ROUTED})
SELECT a.topic, a."partition", a."offset", a.code, a.message,
       CASE WHEN EXISTS (SELECT 1 FROM r WHERE r.code = a.code AND r.message IS NOT DISTINCT FROM a.message)
            THEN 'wrong_topic' ELSE 'unknown_rule' END AS reason
FROM a
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.code = a.code AND r.message IS NOT DISTINCT FROM a.message
                  AND r.topic = a.topic)
"""
