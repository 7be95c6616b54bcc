"""Batch jobs of the alert chain: parsing, windows, rules, matching, encoding."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.functions import readings as rd
from sensorwatch.functions.alerts import (
    decode_alerts,
    encode_alert_records,
    emit_time,
    record_key,
    with_alert_lines,
)
from sensorwatch.functions.rules import active_rules, fill_bounds, route_rules, type_rules
from sensorwatch.operators import matching, windows
from sensorwatch.pipeline import DEFAULT_PREFIX, readings_alerts, sensor_alerts
from sensorwatch.sources.rules import load_rules
from sensorwatch.sources.tables import (
    ALERT_RECORDS,
    ALERT_RULES,
    SENSOR_SAMPLES,
    read_records,
    read_table,
)

# Fixed clock used where a job's output must not depend on when it runs.
FIXED_CLOCK = dt.datetime(2024, 3, 12, tzinfo=dt.timezone.utc)


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return rd.parse_readings(read_records(spark, tables))


def _rules(spark: SparkSession, tables: str) -> DataFrame:
    return load_rules(read_table(spark, tables, ALERT_RULES))


def _averages(spark: SparkSession, tables: str) -> DataFrame:
    return windows.window_averages(_readings(spark, tables))


def decode_records(spark: SparkSession, tables: str) -> DataFrame:
    """Record key and value as UTF-8 text, metadata unchanged."""
    return rd.decode_records(read_records(spark, tables))


def parse_reading_json(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings, one per record; bad payloads give NULL fields."""
    return _readings(spark, tables)


def epoch_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Payload epoch seconds and the event time cut to whole seconds."""
    return rd.epoch_event_time(read_records(spark, tables))


def flatten_readings(spark: SparkSession, tables: str) -> DataFrame:
    """The four-column typed reading stream."""
    return rd.flatten_readings(_readings(spark, tables))


def sliding_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Each timed reading in its two 60 s windows sliding by 30 s."""
    readings = _readings(spark, tables).where(F.col("event_time").isNotNull())
    return windows.sliding_windows(readings).select(
        "topic", "partition", "offset", "event_time", "window_start", "window_end"
    )


def window_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Mean temperature and humidity over all sensors per sliding window."""
    return _averages(spark, tables)


def sensor_window_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Means and reading counts per sensor and sliding window."""
    return windows.window_averages(_readings(spark, tables), keys=("sensor_id",), counts=True)


def window_reading_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Readings, non-NULL measures and distinct sensors per sliding window."""
    return windows.window_reading_counts(_readings(spark, tables))


def hourly_tumbling_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Readings and means over all sensors per UTC hour."""
    return windows.tumbling_averages(_readings(spark, tables), "1 hour", "hour")


def rules_load(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rules with blank bounds read as -999."""
    return _rules(spark, tables)


def rules_fill_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rules whose NULL bounds are filled with -999."""
    return fill_bounds(type_rules(read_table(spark, tables, ALERT_RULES)))


def rules_active(spark: SparkSession, tables: str) -> DataFrame:
    """Rules constraining at least one measure, unset bounds as NULL."""
    return active_rules(_rules(spark, tables))


def alert_routing(spark: SparkSession, tables: str) -> DataFrame:
    """The topic each active rule's alerts go to."""
    routed = route_rules(active_rules(_rules(spark, tables)), DEFAULT_PREFIX)
    return routed.select(F.col("id").alias("rule_id"), "code", "message", "topic")


def humidity_range_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Windows with mean humidity in [60, 100]."""
    return matching.humidity_range_filter(_averages(spark, tables), 60, 100)


def temperature_range_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Windows with mean temperature in [30, 300]."""
    return matching.temperature_range_filter(_averages(spark, tables), 30, 300)


def combined_range_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Windows with humidity in [55, 100] and temperature in [28, 300]."""
    return matching.combined_range_filter(_averages(spark, tables), (55, 100), (28, 300))


def rule_range_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every (window, active rule row) match."""
    matched = matching.match_rules(_averages(spark, tables), active_rules(_rules(spark, tables)))
    return matched.select(
        "window_start", "window_end", "t_avg", "h_avg", F.col("id").alias("rule_id"), "code", "message"
    )


def building_alerts_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The whole alert job in batch: one alert per window and matching rule."""
    return sensor_alerts(read_records(spark, tables), _rules(spark, tables), DEFAULT_PREFIX)


def sensor_window_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts per sensor: each sensor's window means against the rules."""
    return readings_alerts(_readings(spark, tables), _rules(spark, tables), keys=("sensor_id",))


def samples_window_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """The alert job over typed samples that were never encoded as records."""
    readings = rd.samples_as_readings(read_table(spark, tables, SENSOR_SAMPLES))
    return readings_alerts(readings, _rules(spark, tables))


def alert_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Matches shaped as alerts with a window struct and an emit time."""
    matched = matching.match_rules(_averages(spark, tables), active_rules(_rules(spark, tables)))
    return matched.select(
        "code",
        "message",
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"),
        "t_avg",
        "h_avg",
        emit_time().alias("timestamp"),
    )


def alert_emit_time(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts stamped with a fixed clock."""
    alerts = building_alerts_batch(spark, tables)
    return alerts.select("window_start", "code", emit_time(FIXED_CLOCK).alias("emitted_at"))


def alert_record_key(spark: SparkSession, tables: str) -> DataFrame:
    """Each alert's record key: its window start as UTC text."""
    alerts = building_alerts_batch(spark, tables)
    return alerts.select("window_start", "code", record_key(F.col("window_start")).alias("key"))


def alert_json_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts as keyed wire JSON, with a fixed clock."""
    return encode_alert_records(building_alerts_batch(spark, tables), FIXED_CLOCK)


def alert_records_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Captured alert records decoded into typed alert columns."""
    return decode_alerts(read_records(spark, tables, ALERT_RECORDS))


def alert_text_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The human-readable line of each captured alert record."""
    decoded = with_alert_lines(decode_alerts(read_records(spark, tables, ALERT_RECORDS)))
    return decoded.select("topic", "partition", "offset", "line")

