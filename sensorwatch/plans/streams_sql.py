"""SQL statements (DuckDB dialect) for the stream, sink and merge jobs whose
result does not depend on the run's clock or random keys."""

from sensorwatch.plans.alerting_sql import (
    ALERTS_DECODED_SQL,
    ALERTS_WITH_LINES_SQL,
    BUILDING_ALERTS_BATCH_SQL,
    PARSE_READING_JSON_SQL,
    READINGS_SQL,
)
from sensorwatch.plans.analytics_sql import DEDUP_READINGS_SQL

RECORD_STREAM_SOURCE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM sensor_records
"""

AVAILABLE_NOW_DRAIN_SQL = BUILDING_ALERTS_BATCH_SQL

APPEND_MODE_ALERTS_SQL = f"""
SELECT * FROM ({BUILDING_ALERTS_BATCH_SQL})
WHERE window_end <= (SELECT max(event_time) FROM ({READINGS_SQL})) - INTERVAL 10 SECOND
"""

PARSED_READINGS_CONSOLE_SQL = PARSE_READING_JSON_SQL

ALERTS_SUBSCRIBE_SQL = ALERTS_WITH_LINES_SQL

TOPIC_FAN_OUT_SQL = f"""
SELECT topic, strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS key, window_start, code
FROM ({BUILDING_ALERTS_BATCH_SQL})
"""

READINGS_TABLE_UPSERT_SQL = DEDUP_READINGS_SQL

ALERTS_TABLE_UPSERT_SQL = f"""
SELECT topic, window_start, window_end, code, message, t_avg, h_avg, emitted_at, updates FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, window_start, code, message
                               ORDER BY emitted_at DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY topic, window_start, code, message) AS updates
  FROM ({ALERTS_DECODED_SQL}) WHERE window_start IS NOT NULL AND code IS NOT NULL
) WHERE rn = 1
"""
