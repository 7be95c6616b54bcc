"""Batch jobs: data quality, per-sensor analytics, sketches and alert analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.functions.alerts import decode_alerts
from sensorwatch.functions.readings import parse_readings
from sensorwatch.operators import alert_analytics, alert_comparison, quality, sensors, sketches
from sensorwatch.operators.windows import window_averages
from sensorwatch.operators.matching import match_conditions, match_rules
from sensorwatch.pipeline import ALERT_COLUMNS, DEFAULT_PREFIX, routed_rules, sensor_alerts
from sensorwatch.session import run_folder
from sensorwatch.sources.sinks import quarantine
from sensorwatch.sources.rules import load_rules
from sensorwatch.sources.tables import ALERT_RECORDS, ALERT_RULE_VERSIONS, ALERT_RULES, read_records, read_table


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return parse_readings(read_records(spark, tables))


def _deduped(spark: SparkSession, tables: str) -> DataFrame:
    return sensors.dedup_readings(_readings(spark, tables))


def _routed(spark: SparkSession, tables: str) -> DataFrame:
    return routed_rules(load_rules(read_table(spark, tables, ALERT_RULES)), DEFAULT_PREFIX)


def _decoded_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return decode_alerts(read_records(spark, tables, ALERT_RECORDS))


def _batch_alerts(spark: SparkSession, tables: str) -> DataFrame:
    rules = load_rules(read_table(spark, tables, ALERT_RULES))
    return sensor_alerts(read_records(spark, tables), rules, DEFAULT_PREFIX)


# Data quality


def bad_payload_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Reading records that cannot yield a usable reading, written to a
    quarantine table and read back."""
    bad = quality.bad_payloads(read_records(spark, tables))
    return quarantine(spark, bad, run_folder(spark, "bad_payload_quarantine"))


def late_readings_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """(reading, window) pairs that arrived after the window closed under 10 s
    of lateness, written to a quarantine table and read back."""
    late = quality.late_readings(_readings(spark, tables), lateness_seconds=10)
    return quarantine(spark, late, run_folder(spark, "late_readings_quarantine"))


def redelivered_records_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Records with producer redeliveries collapsed."""
    return quality.redelivered_records_dedup(read_records(spark, tables))


def alert_redeliveries_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Captured alert records with exact redeliveries (same key and value)
    collapsed; update-mode repeats with new means stay separate."""
    return quality.redelivered_records_dedup(read_records(spark, tables, ALERT_RECORDS))


def out_of_range_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings outside humidity 0 to 100 or temperature -40 to 85."""
    return quality.out_of_range_readings(_readings(spark, tables))


def event_time_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Event-time lag and lead per partition and hour of arrival."""
    return quality.event_time_skew(_readings(spark, tables))


def partition_offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Offset range and missing offsets per topic partition."""
    return quality.partition_offset_gaps(read_records(spark, tables))


def rule_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every problem of the rule cells."""
    return quality.rule_validation_report(read_table(spark, tables, ALERT_RULES))


# Per-sensor analytics


def sensor_latest_reading(spark: SparkSession, tables: str) -> DataFrame:
    """Last known reading of every sensor."""
    return sensors.latest_readings(_readings(spark, tables))


def sensor_reading_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Readings and distinct keys per sensor and event-time hour."""
    return sensors.reading_rates(_readings(spark, tables))


def sensor_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor and UTC day, with redeliveries removed."""
    return sensors.daily_summary(_deduped(spark, tables))


def silent_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Gaps of more than 30 minutes between a sensor's readings."""
    return sensors.silent_gaps(_readings(spark, tables), 1800)


def sensor_activity_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Activity sessions per sensor with a 5-minute gap."""
    return sensors.activity_sessions(_readings(spark, tables), 300)


def stuck_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of at least 20 identical consecutive readings, redeliveries removed."""
    return sensors.stuck_runs(_deduped(spark, tables), 20)


def sensor_baseline_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Readings more than four standard deviations from their sensor's mean."""
    return sensors.baseline_anomalies(_deduped(spark, tables), 4.0, 30)


def sensor_alert_prior_readings(spark: SparkSession, tables: str) -> DataFrame:
    """What each sensor last reported before each of its alerts."""
    alerts = match_conditions(sensors.averages_with_prior(_readings(spark, tables)), _routed(spark, tables))
    return alerts.select(
        "sensor_id", "topic", "code", "message", "window_start", "t_avg", "h_avg",
        F.col("prior.event_time").alias("prior_time"),
        F.col("prior.temperature").alias("prior_temperature"),
        F.col("prior.humidity").alias("prior_humidity"),
        (F.unix_seconds("window_start") - F.unix_seconds("prior.event_time")).alias("seconds_before"),
    )


# Sketches


def approx_distinct_sensors_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct reporting sensors per UTC hour."""
    return sketches.distinct_sensors_hourly(_readings(spark, tables))


def distinct_sensors_by_span(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct reporting sensors in every span of UTC days, from
    one stored sketch a day."""
    folder = run_folder(spark, "daily_sensor_sketches")
    sketches.daily_sensor_sketches(_readings(spark, tables)).write.parquet(folder)
    return sketches.distinct_sensors_by_span(spark.read.parquet(folder))


def approx_temperature_quantiles_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 95th percentile of temperature per UTC hour."""
    return sketches.temperature_quantiles_hourly(_readings(spark, tables))


def heavy_hitter_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Sensors sending at least 1% of all readings."""
    return sketches.heavy_hitters(_readings(spark, tables), 0.01)


# Alert analytics


def alert_counts_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts per topic, code and UTC day of the batch alert result."""
    return alert_analytics.daily_counts(_batch_alerts(spark, tables))


def alert_subtotals(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts by topic, code and day, in every combination down to the grand total."""
    return alert_analytics.subtotals(_batch_alerts(spark, tables))


def hottest_sensors_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """The ten hottest sensors of every UTC hour."""
    return sensors.hottest_sensors(_readings(spark, tables))


def alert_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Consecutive alert windows of each alert condition merged into episodes."""
    routed = _routed(spark, tables)
    conditions = alert_analytics.numbered_conditions(routed)
    averages = window_averages(_readings(spark, tables))
    matched = match_rules(averages, alert_analytics.with_condition(routed, conditions))
    return alert_analytics.condition_episodes(matched, conditions)


def sensor_alert_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, consecutive windows in which it keeps matching one alert
    condition, merged into episodes."""
    averages = window_averages(_readings(spark, tables), keys=("sensor_id",))
    return alert_analytics.sensor_episodes(averages, _routed(spark, tables))


def alert_emit_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds from window end to emission of captured alerts."""
    return alert_analytics.emit_lag(_decoded_alerts(spark, tables))


def rule_hit_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Windows matched by each alert condition and their share."""
    averages = window_averages(_readings(spark, tables))
    return alert_analytics.rule_hit_rates(averages, _routed(spark, tables))


def _routed_versions(spark: SparkSession, tables: str) -> DataFrame:
    keep = ["version_id", "valid_from", "valid_to"]
    return routed_rules(load_rules(read_table(spark, tables, ALERT_RULE_VERSIONS), keep), DEFAULT_PREFIX)


def building_alerts_dated_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The alert job with the rule versions in force when each window began."""
    averages = window_averages(_readings(spark, tables))
    matched = match_rules(averages, _routed_versions(spark, tables)).where(alert_comparison.in_force(F.col("window_start")))
    return matched.select("version_id", *ALERT_COLUMNS)


def rule_change_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Windows flagged by the rules of the time and by the present ones."""
    averages = window_averages(_readings(spark, tables))
    return alert_comparison.rule_change_impact(averages, _routed_versions(spark, tables), _routed(spark, tables))


def late_alert_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts missed, wrongly sent or sent with other means because readings came late."""
    return alert_comparison.late_corrections(_readings(spark, tables), _routed(spark, tables))


def false_alert_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts that stand, fall or appear once redelivered and impossible readings are out."""
    return alert_comparison.audit(_readings(spark, tables), _routed(spark, tables))


def alert_decisive_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Sensors without which an alert would not have been raised."""
    return alert_comparison.decisive_sensors(_readings(spark, tables), _routed(spark, tables))


def alert_topic_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Captured alerts whose topic disagrees with the rule routing."""
    return alert_analytics.topic_mismatches(_decoded_alerts(spark, tables), _routed(spark, tables))
