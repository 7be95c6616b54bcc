"""Payloads that are not exactly one JSON object, numbers as written, and jobs
that have nothing to write.  All payloads are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from sensorwatch.functions.alerts import decode_alerts
from sensorwatch.functions.readings import parse_readings
from sensorwatch.functions.rules import active_rules, route_rules
from sensorwatch.operators.alert_analytics import rule_hit_rates
from sensorwatch.operators.quality import payload_reasons
from sensorwatch.plans import alerting, streams
from sensorwatch.schemas import RECORD_SCHEMA
from sensorwatch.sources.rules import load_rules
from sensorwatch.sources.tables import ALERT_RULES, read_table
from tests.records import records_frame

READING = '{"sensor_id": 7, "timestamp": 1709550000.5, "temperature": 30, "humidity": 40}'


def _records(spark, values):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    return rows.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        "offset",
        F.timestamp_seconds(F.lit(1709550001)).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


@pytest.mark.parametrize(
    "value", [READING + " xyz", READING + '{"a":1}', READING + "," + READING, READING + "}", "{'sensor_id': 7, 'timestamp': 1709550000}"]
)
def test_anything_but_one_json_object_is_malformed(spark, value):
    records = _records(spark, [value])
    row = parse_readings(records).first()
    assert (row.sensor_id, row.event_time, row.temperature, row.humidity) == (None, None, None, None)
    assert payload_reasons(records).first().reason == "malformed"


def test_white_space_and_braces_inside_strings_are_fine(spark):
    values = [f" {READING} \n", READING[:-1] + ', "note": "a } b"}', READING[:-1] + ', "more": {"x": 1}}']
    records = _records(spark, values)
    assert [r.sensor_id for r in parse_readings(records).collect()] == ["7"] * 3
    assert [r.reason for r in payload_reasons(records).collect()] == [None] * 3


def test_alert_with_text_behind_it_decodes_to_nulls(spark):
    row = decode_alerts(_records(spark, ['{"code": 3, "message": "m"} xyz', '{"code": 3, "message": "m"}'])).orderBy("offset").collect()
    assert [(r.code, r.message) for r in row] == [(None, None), (3, "m")]


def test_numeric_sensor_ids_stay_as_written(spark):
    ids = ["7", "7.0", "12.50", "1e3"]
    records = _records(spark, [READING.replace('"sensor_id": 7', f'"sensor_id": {i}') for i in ids])
    assert [r.sensor_id for r in parse_readings(records).orderBy("offset").collect()] == ids


@pytest.fixture(scope="module")
def quiet(spark, tmp_path_factory):
    """Readings, but no rules and no captured alerts."""
    folder = str(tmp_path_factory.mktemp("quiet"))
    _records(spark, [READING]).write.parquet(f"{folder}/sensor_records.parquet")
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{folder}/alert_records.parquet")
    cells = "id string, humidity_min string, humidity_max string, temperature_min string, temperature_max string, code string, message string"
    spark.createDataFrame([], cells).write.parquet(f"{folder}/alert_rules.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        streams.alerts_folder_sink,
        streams.topic_fan_out,
        streams.building_alerts_stream,
        streams.append_mode_alerts,
        streams.alert_stream_sink,
        streams.alerts_subscribe,
        streams.alerts_table_upsert,
        streams.available_now_drain,
    ],
)
def test_jobs_without_alerts_return_no_rows(spark, quiet, sf001, job):
    result = job(spark, quiet)
    assert result.count() == 0
    assert len(result.columns) >= 3


def test_hit_rates_without_windows_have_no_share(spark, sf001):
    averages = alerting.window_averages(spark, sf001).where("false")
    rates = rule_hit_rates(averages, route_rules(active_rules(load_rules(read_table(spark, sf001, ALERT_RULES))), None)).collect()
    assert rates and all(r.matched == 0 and r.share is None for r in rates)


def test_alert_projection_shapes_matches(spark, sf001):
    rows = alerting.alert_projection(spark, sf001)
    assert "id" not in rows.columns and {"code", "message", "window", "t_avg", "h_avg", "timestamp"} <= set(rows.columns)
    assert rows.count() == alerting.building_alerts_batch(spark, sf001).count()


def test_only_the_top_level_sensor_id_counts(spark):
    values = ['{"meta":{"sensor_id":1.5},"sensor_id":2.50}', '{"sensor_id":7.0,"meta":{"sensor_id":1.5}}', '{"meta":{"sensor_id":1.5}}']
    found = parse_readings(records_frame(spark, values)).orderBy("offset").collect()
    assert [r.sensor_id for r in found] == ["2.50", "7.0", None]
