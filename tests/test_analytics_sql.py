"""Analytics jobs against their SQL statements."""

import pytest

from sensorwatch.plans import analytics, analytics_sql

JOBS = [
    "bad_payload_quarantine",
    "redelivered_records_dedup",
    "alert_redeliveries_dedup",
    "out_of_range_readings",
    "late_readings_quarantine",
    "event_time_skew",
    "partition_offset_gaps",
    "rule_validation_report",
    "sensor_latest_reading",
    "sensor_reading_rates",
    "sensor_daily_summary",
    "silent_sensors",
    "sensor_activity_sessions",
    "stuck_sensors",
    "sensor_baseline_anomalies",
    "heavy_hitter_sensors",
    "alert_counts_daily",
    "alert_subtotals",
    "hottest_sensors_hourly",
    "sensor_alert_prior_readings",
    "alert_episodes",
    "sensor_alert_episodes",
    "alert_emit_lag",
    "rule_hit_rates",
    "alert_topic_mismatch",
]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, same_as_sql, request, job, folder):
    tables = request.getfixturevalue(folder)
    df = getattr(analytics, job)(spark, tables)
    same_as_sql(df, getattr(analytics_sql, job.upper() + "_SQL"), tables)
