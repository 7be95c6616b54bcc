"""Streams about sensors and alerts against the batch jobs and hand-worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorwatch.functions.readings import parse_readings
from sensorwatch.operators.windows import window_averages
from sensorwatch.pipeline import alerts_from_averages
from sensorwatch.plans import alerting, analytics, streams
from sensorwatch.sources.rules import load_rules
from sensorwatch.sources.tables import read_records, read_table
from tests.compare import assert_same_rows, spark_frame
from tests.records import RULE_CELLS, SAMPLE_RULES, T0, reading_value, records_frame


def _closed(spark, tables):
    """The watermark after all readings."""
    latest = parse_readings(read_records(spark, tables)).agg(F.max("event_time")).first()[0]
    return latest - dt.timedelta(seconds=10)


def _tables(spark, tmp_path, values, **kwargs):
    records_frame(spark, values, **kwargs).write.parquet(str(tmp_path / "sensor_records.parquet"))
    spark.createDataFrame(SAMPLE_RULES + SAMPLE_RULES[:1], RULE_CELLS).write.parquet(str(tmp_path / "alert_rules.parquet"))
    return str(tmp_path)


def _seconds(moment):
    return int(moment.replace(tzinfo=dt.timezone.utc).timestamp() if moment.tzinfo is None else moment.timestamp()) - T0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sessions_equal_the_batch_job(spark, request, folder):
    tables = request.getfixturevalue(folder)
    batch = analytics.sensor_activity_sessions(spark, tables).where(F.col("session_end") <= F.lit(_closed(spark, tables)))
    assert_same_rows(spark_frame(streams.sensor_sessions_stream(spark, tables)), spark_frame(batch))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_silence_has_its_alarm(spark, request, folder):
    tables = request.getfixturevalue(folder)
    closed = F.lit(_closed(spark, tables))
    alarms = streams.silent_sensor_alarms_stream(spark, tables)
    gaps = analytics.silent_sensors(spark, tables).select("sensor_id", F.col("gap_start").alias("last_seen"))
    last = parse_readings(read_records(spark, tables)).where("sensor_id IS NOT NULL").groupBy("sensor_id").agg(F.max("event_time").alias("last_seen"))
    wanted = gaps.union(last.where("last_seen IS NOT NULL")).withColumn("alarm_time", F.col("last_seen") + F.expr("INTERVAL 30 MINUTES"))
    assert_same_rows(spark_frame(alarms), spark_frame(wanted.where(F.col("alarm_time") <= closed)))


def test_sessions_and_silences_at_their_limits(spark, tmp_path):
    seconds = [0, 299, 599, 2399, 4200]  # 300 s part sessions, 1,800 s are no silence yet
    values = [reading_value(s, 20, 50) for s in seconds[::-1]] + [reading_value(6009, 20, 50, None)]
    tables = _tables(spark, tmp_path, values)
    found = streams.sensor_sessions_stream(spark, tables).collect()
    assert sorted((_seconds(r.session_start), _seconds(r.session_end), r.readings) for r in found) == [(0, 599, 2), (599, 899, 1), (2399, 2699, 1), (4200, 4500, 1)]
    assert [_seconds(r.last_seen) for r in streams.silent_sensor_alarms_stream(spark, tables).collect()] == [2399]


def test_redeliveries_count_once(spark, sf001):
    records = read_records(spark, sf001)
    sent_once = records.where("key IS NOT NULL").groupBy("key", "value").agg(F.first(F.struct(*[c for c in records.columns if c not in ("key", "value")])).alias("r"))
    once = sent_once.select("key", "value", "r.*").select(records.columns).union(records.where("key IS NULL"))
    batch = alerts_from_averages(window_averages(parse_readings(once)), load_rules(read_table(spark, sf001, "alert_rules")))
    found = streams.building_alerts_once_stream(spark, sf001)
    assert_same_rows(spark_frame(found), spark_frame(batch.select(found.columns)))


def test_alerts_come_with_their_readings(spark, tmp_path):
    # made-up readings: two in the hot window, one of them without humidity, and a later one that closes it
    values = [reading_value(0, 50, 50), reading_value(10, 60, None), reading_value(200, 35, 50)]
    found = streams.alert_readings_stream(spark, _tables(spark, tmp_path, values)).collect()
    rows = sorted((r.code, _seconds(r.window_start), r.offset, r.temperature, r.humidity, r.t_avg, r.h_avg) for r in found)
    assert rows == [(104, start, *reading, 55.0, 50.0) for start in (-30, 0) for reading in ((0, 50, 50), (1, 60, None))]


def test_readings_behind_alerts_give_their_means(spark, sf001):
    found = streams.alert_readings_stream(spark, sf001)
    key = ["topic", "code", "message", "window_start"]
    means = found.groupBy(*key).agg(F.first("t_avg").alias("t"), F.avg("temperature").alias("t_again"), F.first("h_avg").alias("h"), F.avg("humidity").alias("h_again"))
    wrong = means.where("NOT (coalesce(abs(t - t_again), 0) < 1e-9 AND coalesce(abs(h - h_again), 0) < 1e-9)")
    assert wrong.count() == 0
    assert_same_rows(spark_frame(means.select(key)), spark_frame(streams.append_mode_alerts(spark, sf001).select(key).distinct()))


def test_stream_alerts_per_sensor_equal_the_batch_job(spark, sf001):
    found = streams.sensor_window_alerts_stream(spark, sf001)
    assert_same_rows(spark_frame(found), spark_frame(alerting.sensor_window_alerts(spark, sf001).select(found.columns)))
