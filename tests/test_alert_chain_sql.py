"""Batch jobs of the alert chain against their SQL statements."""

import pytest

from sensorwatch.plans import alerting, alerting_sql

JOBS = [
    "decode_records",
    "parse_reading_json",
    "epoch_event_time",
    "flatten_readings",
    "sliding_windows",
    "window_averages",
    "sensor_window_averages",
    "window_reading_counts",
    "hourly_tumbling_averages",
    "rules_load",
    "rules_fill_bounds",
    "rules_active",
    "alert_routing",
    "humidity_range_filter",
    "temperature_range_filter",
    "combined_range_filter",
    "rule_range_join",
    "building_alerts_batch",
    "sensor_window_alerts",
    "samples_window_alerts",
    "alert_record_key",
    "alert_emit_time",
    "alert_records_decode",
]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, same_as_sql, request, job, folder):
    tables = request.getfixturevalue(folder)
    df = getattr(alerting, job)(spark, tables)
    same_as_sql(df, getattr(alerting_sql, job.upper() + "_SQL"), tables)
