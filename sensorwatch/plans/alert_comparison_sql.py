"""SQL statements (DuckDB dialect) for the jobs that compare alert sets."""

from sensorwatch.plans.alerting_sql import (
    BUILDING_ALERTS_BATCH_SQL,
    RULES_ACTIVE_SQL,
    WINDOW_AVERAGES_SQL,
    _MATCH,
    _TOPIC,
    _WINDOWED,
    _strict_int,
)
from sensorwatch.plans.analytics_sql import DEDUP_READINGS_SQL

_BOUNDS = ["humidity_min", "humidity_max", "temperature_min", "temperature_max"]

# Typed rule versions that constrain a measure, unset bounds as NULL.
_VERSIONS = f"""
SELECT *, (humidity_min IS NOT NULL OR humidity_max IS NOT NULL) AS uses_humidity,
       (temperature_min IS NOT NULL OR temperature_max IS NOT NULL) AS uses_temperature
FROM (
  SELECT version_id, valid_from, valid_to, {_strict_int('code')} AS code, message,
         {', '.join(f"nullif({_strict_int(c)}, -999) AS {c}" for c in _BOUNDS)}
  FROM alert_rule_versions
)
WHERE uses_humidity OR uses_temperature
"""

BUILDING_ALERTS_DATED_RULES_SQL = f"""
SELECT r.version_id, w.window_start, w.window_end, w.t_avg, w.h_avg, r.code, r.message, {_TOPIC} AS topic
FROM ({WINDOW_AVERAGES_SQL}) w JOIN ({_VERSIONS}) r ON {_MATCH}
WHERE (r.valid_from IS NULL OR r.valid_from <= w.window_start)
  AND (r.valid_to IS NULL OR w.window_start < r.valid_to)
"""

RULE_CHANGE_IMPACT_SQL = f"""
WITH both_sets AS (
  SELECT topic, code, message, window_start, 1 AS before, 0 AS after FROM ({BUILDING_ALERTS_DATED_RULES_SQL})
  UNION ALL
  SELECT topic, code, message, window_start, 0, 1 FROM ({BUILDING_ALERTS_BATCH_SQL})
),
windows AS (
  SELECT topic, code, message, window_start, max(before) AS b, max(after) AS a FROM both_sets GROUP BY ALL
)
SELECT topic, code, message, CAST(sum(b) AS BIGINT) AS windows_then, CAST(sum(a) AS BIGINT) AS windows_now,
       count(*) FILTER (b = 0) AS gained, count(*) FILTER (a = 0) AS lost
FROM windows GROUP BY topic, code, message
"""


def _alerts(means: str) -> str:
    return f"""
SELECT DISTINCT {_TOPIC} AS topic, r.code, r.message, w.window_start
FROM ({means}) w JOIN ({RULES_ACTIVE_SQL}) r ON {_MATCH}
"""


def _compared(first: str, second: str) -> str:
    """Alerts of either set of means, with both means and whether each set has them."""
    return f"""
WITH a AS ({_alerts(first)}), b AS ({_alerts(second)}), e AS (SELECT * FROM a UNION SELECT * FROM b)
SELECT e.*, e.window_start + INTERVAL 60 SECOND AS window_end,
       f.t_avg AS first_t, f.h_avg AS first_h, s.t_avg, s.h_avg,
       EXISTS (SELECT 1 FROM a WHERE a.topic = e.topic AND a.window_start = e.window_start
               AND a.code IS NOT DISTINCT FROM e.code AND a.message IS NOT DISTINCT FROM e.message) AS in_first,
       EXISTS (SELECT 1 FROM b WHERE b.topic = e.topic AND b.window_start = e.window_start
               AND b.code IS NOT DISTINCT FROM e.code AND b.message IS NOT DISTINCT FROM e.message) AS in_second
FROM e LEFT JOIN ({first}) f USING (window_start) LEFT JOIN ({second}) s USING (window_start)
"""


_LIVE_MEANS = f"""
SELECT window_start, avg(temperature) AS t_avg, avg(humidity) AS h_avg FROM ({_WINDOWED})
WHERE record_time <= window_end + INTERVAL 10 SECOND GROUP BY window_start
"""

LATE_ALERT_CORRECTIONS_SQL = f"""
SELECT * FROM (
  SELECT window_start, window_end, code, message, topic,
         CASE WHEN NOT in_first THEN 'missed' WHEN NOT in_second THEN 'retract'
              WHEN first_t IS DISTINCT FROM t_avg OR first_h IS DISTINCT FROM h_avg THEN 'changed' END AS correction,
         first_t AS live_t_avg, first_h AS live_h_avg, t_avg, h_avg
  FROM ({_compared(_LIVE_MEANS, WINDOW_AVERAGES_SQL)})
) WHERE correction IS NOT NULL
"""

_PLAUSIBLE_MEANS = f"""
SELECT to_timestamp((floor(epoch(event_time) / 30) - hop.i) * 30) AS window_start,
       avg(CASE WHEN temperature BETWEEN -40 AND 85 THEN temperature END) AS t_avg,
       avg(CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END) AS h_avg
FROM ({DEDUP_READINGS_SQL}) CROSS JOIN (VALUES (0), (1)) AS hop(i)
WHERE event_time IS NOT NULL GROUP BY 1
"""

FALSE_ALERT_AUDIT_SQL = f"""
SELECT window_start, window_end, code, message, topic,
       CASE WHEN NOT in_second THEN 'false' WHEN NOT in_first THEN 'hidden' ELSE 'confirmed' END AS verdict,
       first_t AS raw_t_avg, first_h AS raw_h_avg, t_avg, h_avg
FROM ({_compared(WINDOW_AVERAGES_SQL, _PLAUSIBLE_MEANS)})
"""

ALERT_DECISIVE_SENSORS_SQL = f"""
WITH readings AS MATERIALIZED ({_WINDOWED}),
totals AS (
  SELECT window_start, window_end, avg(temperature) AS t_avg, avg(humidity) AS h_avg, sum(temperature) AS ts,
         count(temperature) AS tn, sum(humidity) AS hs, count(humidity) AS hn
  FROM readings GROUP BY window_start, window_end
),
others AS (
  SELECT s.sensor_id, s.readings, t.window_start, t.window_end, t.t_avg AS t_all, t.h_avg AS h_all,
         (coalesce(t.ts, 0) - coalesce(s.ts, 0)) / nullif(t.tn - s.tn, 0) AS t_avg,
         (coalesce(t.hs, 0) - coalesce(s.hs, 0)) / nullif(t.hn - s.hn, 0) AS h_avg
  FROM totals t JOIN (
    SELECT sensor_id, window_start, count(*) AS readings, sum(temperature) AS ts, count(temperature) AS tn,
           sum(humidity) AS hs, count(humidity) AS hn
    FROM readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id, window_start
  ) s USING (window_start)
),
alerts AS (SELECT DISTINCT {_TOPIC} AS topic, r.code, r.message, w.window_start FROM totals w JOIN ({RULES_ACTIVE_SQL}) r ON {_MATCH}),
still AS (
  SELECT DISTINCT {_TOPIC} AS topic, r.code, r.message, w.window_start, w.sensor_id
  FROM others w JOIN ({RULES_ACTIVE_SQL}) r ON {_MATCH}
)
SELECT a.window_start, o.window_end, a.code, a.message, a.topic, o.sensor_id, o.readings, o.t_all AS t_avg, o.h_all AS h_avg,
       o.t_avg AS t_avg_without, o.h_avg AS h_avg_without
FROM alerts a JOIN others o USING (window_start)
WHERE NOT EXISTS (
  SELECT 1 FROM still s WHERE s.window_start = a.window_start AND s.sensor_id = o.sensor_id AND s.topic = a.topic
    AND s.code IS NOT DISTINCT FROM a.code AND s.message IS NOT DISTINCT FROM a.message
)
"""
