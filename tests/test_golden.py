"""Hand-worked cases: payload parsing, window boundaries, unusual rules, wire format."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sensorwatch.functions.alerts import decode_alerts, encode_alert_records, with_alert_lines
from sensorwatch.functions.readings import epoch_event_time, parse_readings
from sensorwatch.operators.quality import bad_payloads
from sensorwatch.operators.windows import window_averages
from sensorwatch.pipeline import sensor_alerts
from sensorwatch.sources.rules import load_rules
from tests.records import RULE_CELLS, SAMPLE_RULES, T0, reading_value, records_frame

UTC = dt.timezone.utc


def _at(seconds):
    return dt.datetime.fromtimestamp(T0 + seconds, UTC).replace(tzinfo=None)


def _parse_one(spark, value):
    return parse_readings(records_frame(spark, [value])).first()


def test_typical_payload(spark):
    row = _parse_one(spark, '{"sensor_id": 7, "timestamp": 1704067229.9, "temperature": 30, "humidity": 40}')
    assert row.sensor_id == "7"
    assert row.event_time == _at(29)
    assert (row.temperature, row.humidity) == (30, 40)


@pytest.mark.parametrize("measure", ["3.5", '"3"', "3000000000", "null", "true", "[1]"])
def test_bad_measure_is_null_and_others_survive(spark, measure):
    row = _parse_one(spark, f'{{"temperature": {measure}, "humidity": 40, "sensor_id": 7, "timestamp": {T0}}}')
    assert row.temperature is None
    assert row.humidity == 40 and row.sensor_id == "7" and row.event_time == _at(0)


@pytest.mark.parametrize(
    "stamp", ['"2024-01-01"', "NaN", "1e15", "1e30", "1704067229900", "-1e12", "null", '"NaN"']
)
def test_impossible_time_is_null(spark, stamp):
    row = _parse_one(spark, f'{{"sensor_id": 7, "timestamp": {stamp}, "temperature": 1, "humidity": 2}}')
    assert row.event_time is None
    assert row.temperature == 1


def test_missing_time_is_null(spark):
    assert _parse_one(spark, '{"sensor_id": 7, "temperature": 1}').event_time is None


@pytest.mark.parametrize("value", ["nope", "[1]", "42", "null", '{"sensor_id": 7, "timest', "", "  ", None])
def test_not_an_object_gives_null_fields(spark, value):
    row = _parse_one(spark, value)
    assert (row.sensor_id, row.event_time, row.temperature, row.humidity) == (None, None, None, None)


@pytest.mark.parametrize(
    "sensor, expected",
    [('"  7 "', "  7 "), ('"Raum-\\u00c4501"', "Raum-Ä501"), ("501", "501"), ("true", None), ('{"a": 1}', None), ("null", None)],
)
def test_sensor_id_text(spark, sensor, expected):
    row = _parse_one(spark, f'{{"sensor_id": {sensor}, "timestamp": {T0}}}')
    assert row.sensor_id == expected


def test_unknown_fields_and_white_space(spark):
    value = '\n { "note": "x", "sensor_id" : 1 ,\r\n "timestamp" : 1704067200.5, "temperature" : 19, "humidity": 2 } \n'
    row = _parse_one(spark, value)
    assert (row.sensor_id, row.event_time, row.temperature) == ("1", _at(0), 19)


def test_quarantine_reasons(spark):
    values = [
        None,
        "",
        "nope",
        '{"sensor_id": 1, "timestamp": "2024-01-01", "temperature": 1}',
        f'{{"sensor_id": 1, "timestamp": {T0}, "temperature": 3.5, "humidity": 1}}',
        f'{{"sensor_id": 1, "timestamp": {T0}, "status": "heartbeat"}}',
        f'{{"sensor_id": 1, "timestamp": {T0}, "temperature": null, "humidity": 4}}',
    ]
    got = {r.offset: r.reason for r in bad_payloads(records_frame(spark, values)).collect()}
    assert got == {0: "empty", 1: "empty", 2: "malformed", 3: "bad_time", 4: "bad_measure", 5: "no_measure"}


# Window boundaries: every match sits exactly on a rule bound.
BOUNDARY_READINGS = [(0.0, 30, 40), (29.9, 30, 40), (30.0, 45, 85), (59.9, 35, 35), (60.0, 40, None), (None, 99, 99)]


def _boundary_records(spark):
    return records_frame(spark, [reading_value(s, t, h) for s, t, h in BOUNDARY_READINGS])


def test_window_means_on_boundaries(spark):
    means = window_averages(parse_readings(_boundary_records(spark)))
    got = {(r.window_start, r.t_avg, r.h_avg) for r in means.collect()}
    assert got == {
        (_at(-30), 30.0, 40.0),
        (_at(0), 35.0, 50.0),
        (_at(30), 40.0, 60.0),
        (_at(60), 40.0, None),
    }


def _rules(spark, rows):
    return load_rules(spark.createDataFrame(rows, RULE_CELLS))


def test_sample_rules_on_boundaries(spark):
    alerts = sensor_alerts(_boundary_records(spark), _rules(spark, SAMPLE_RULES))
    got = sorted((r.window_start, r.code, r.topic) for r in alerts.collect())
    assert got == [
        (_at(-30), 101, "bms_humidity_alerts"),
        (_at(-30), 103, "bms_temperature_alerts"),
        (_at(30), 102, "bms_humidity_alerts"),
        (_at(30), 104, "bms_temperature_alerts"),
        (_at(60), 104, "bms_temperature_alerts"),
    ]


@pytest.mark.parametrize(
    "lo, hi, windows",
    [
        ("-999", "40", {-30, 0, 30, 60}),  # at most 40
        ("60", "-999", set()),  # at least 60 on temperature: never
        ("0", "100", {-30, 0, 30, 60}),
        ("24", "30", {-30}),
        ("-10", "-1", set()),
        ("50", "40", set()),  # inverted range never matches
        ("", None, set()),  # blank bounds: no rule at all
    ],
)
def test_unusual_temperature_ranges(spark, lo, hi, windows):
    rules = _rules(spark, [("9", "-999", "-999", lo, hi, "900", "x")])
    got = {int(r.window_start.replace(tzinfo=UTC).timestamp()) - T0 for r in sensor_alerts(_boundary_records(spark), rules).collect()}
    assert got == windows


def test_rule_on_both_measures_goes_to_temperature_topic(spark):
    rules = _rules(spark, [("5", "60", "100", "40", "300", "500", "warm and wet")])
    got = [(r.window_start, r.topic) for r in sensor_alerts(_boundary_records(spark), rules).collect()]
    assert got == [(_at(30), "bms_temperature_alerts")]


def test_identical_rules_fire_twice(spark):
    rules = _rules(spark, [SAMPLE_RULES[3], SAMPLE_RULES[3]])
    assert sensor_alerts(_boundary_records(spark), rules).where(F.col("window_start") == _at(30)).count() == 2


def test_wire_format(spark):
    alerts = sensor_alerts(_boundary_records(spark), _rules(spark, SAMPLE_RULES))
    clock = dt.datetime(2024, 2, 1, tzinfo=UTC)
    encoded = encode_alert_records(alerts.where((F.col("code") == 104)), clock).orderBy("key").collect()
    assert encoded[0].key == "2024-01-01 00:00:30"
    assert encoded[0].value == (
        '{"window":{"start":"2024-01-01T00:00:30.000Z","end":"2024-01-01T00:01:30.000Z"},'
        '"t_avg":40.0,"h_avg":60.0,"code":104,"message":"It\'s too hot","timestamp":"2024-02-01T00:00:00.000Z"}'
    )
    assert "h_avg" not in json.loads(encoded[1].value)
    records = spark.createDataFrame(
        [(r.key.encode(), r.value.encode(), r.topic, 0, i) for i, r in enumerate(encoded)],
        "key binary, value binary, topic string, partition int, offset bigint",
    )
    lines = [r.line for r in with_alert_lines(decode_alerts(records)).orderBy("offset").collect()]
    assert lines == [
        "2024-02-01T00:00:00.000Z --- It's too hot --- 104 --- TEMP: 40.0 --- HUM: 60.0",
        "2024-02-01T00:00:00.000Z --- It's too hot --- 104 --- TEMP: 40.0 --- HUM: null",
    ]


def test_decode_round_trip_keeps_fields(spark):
    alerts = sensor_alerts(_boundary_records(spark), _rules(spark, SAMPLE_RULES))
    encoded = encode_alert_records(alerts).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("long"))
    decoded = decode_alerts(encoded.withColumn("key", F.col("key").cast("binary")).withColumn("value", F.col("value").cast("binary")))
    back = {(r.window_start, r.window_end, r.t_avg, r.h_avg, r.code, r.message, r.topic) for r in decoded.collect()}
    original = {(r.window_start, r.window_end, r.t_avg, r.h_avg, r.code, r.message, r.topic) for r in alerts.collect()}
    assert back == original


def test_epoch_seconds_only_from_json_numbers(spark):
    values = ['{"timestamp": "NaN"}', '{"timestamp": NaN}', '{"timestamp": 1704067200.75}', '{"timestamp": "1704067200"}']
    rows = {r.offset: r for r in epoch_event_time(records_frame(spark, values)).collect()}
    assert rows[0].epoch_seconds is None and rows[0].event_time is None
    assert rows[1].epoch_seconds != rows[1].epoch_seconds and rows[1].event_time is None
    assert rows[2].epoch_seconds == 1704067200.75 and rows[2].event_time == _at(0)
    assert rows[3].epoch_seconds is None
