"""Sinks, merges and round trips that have no clock-free SQL statement."""

from collections import Counter

from pyspark.sql import functions as F

from sensorwatch.functions.alerts import decode_alerts
from sensorwatch.functions.readings import parse_readings
from sensorwatch.operators.upserts import merge_alerts, merge_readings, read_alert_table
from sensorwatch.plans import alerting, streams
from sensorwatch.session import run_folder
from sensorwatch.sources.streams import as_record_columns, kafka_options, write_batch_partitions
from sensorwatch.sources.tables import ALERT_RECORDS, SENSOR_SAMPLES, read_records, read_table


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_readings_publish_round_trip(spark, sf001):
    back = streams.readings_publish(spark, sf001)
    samples = read_table(spark, sf001, SENSOR_SAMPLES)
    expected = samples.select(F.col("sensor_id").cast("string"), "timestamp", "temperature", "humidity")
    assert _rows(back, ["sensor_id", "timestamp", "temperature", "humidity"]) == _rows(
        expected, expected.columns
    )
    keys = [r.key for r in back.select("key").collect()]
    assert len(set(keys)) == len(keys)
    assert all(k.startswith('"') and k.endswith('"') and len(k) == 38 and k[15] == "4" for k in keys)
    assert {r.topic for r in back.select("topic").distinct().collect()} == {"bms_building_sensors"}


def test_stream_final_alerts_equal_batch(spark, sf001):
    batch = alerting.building_alerts_batch(spark, sf001)
    stream = streams.building_alerts_stream(spark, sf001)
    cols = ["window_start", "code", "message", "topic", "t_avg", "h_avg"]
    assert _rows(stream, cols) == _rows(batch, cols)
    assert stream.where(F.col("key") != F.date_format("window_start", "yyyy-MM-dd HH:mm:ss")).count() == 0


def test_available_now_drain_equals_batch(spark, sf001):
    cols = alerting.building_alerts_batch(spark, sf001).columns
    assert _rows(streams.available_now_drain(spark, sf001), cols) == _rows(
        alerting.building_alerts_batch(spark, sf001), cols
    )


def test_one_topic_sink(spark, sf001):
    back = streams.alert_stream_sink(spark, sf001)
    batch = alerting.alert_record_key(spark, sf001)
    expected = alerting.building_alerts_batch(spark, sf001).where(F.col("topic") == "bms_temperature_alerts")
    assert back.count() == expected.count() > 0
    assert {r.topic for r in back.select("topic").distinct().collect()} == {"bms_temperature_alerts"}
    assert batch.count() >= back.count()


def test_folder_sink_rewrite_adds_no_copies(spark, sf001):
    back = streams.alerts_folder_sink(spark, sf001)
    batch = alerting.building_alerts_batch(spark, sf001)
    assert _rows(back, ["topic", "key"]) == _rows(
        batch.select("topic", F.date_format("window_start", "yyyy-MM-dd HH:mm:ss").alias("key")), ["topic", "key"]
    )


def test_folder_sink_batch_retry_replaces_files(spark, sf001):
    folder = run_folder(spark, "test-folder-sink")
    records = alerting.alert_json_encode(spark, sf001)
    write_batch_partitions(records, folder, 0, ("topic",))
    write_batch_partitions(records, folder, 0, ("topic",))
    write_batch_partitions(records.limit(3), folder, 1, ("topic",))
    back = spark.read.parquet(folder)
    assert back.where("batch = 0").count() == records.count()
    assert back.where("batch = 1").count() == 3


def test_readings_merge_is_idempotent(spark, sf001):
    table = f"{run_folder(spark, 'test-readings')}/readings"
    readings = parse_readings(read_records(spark, sf001))
    merge_readings(spark, readings, table)
    first = _rows(spark.read.parquet(table), ["topic", "partition", "offset"])
    merge_readings(spark, readings.where(F.col("offset") % 2 == 0), table)
    merge_readings(spark, readings, table)
    assert _rows(spark.read.parquet(table), ["topic", "partition", "offset"]) == first
    keyed = spark.read.parquet(table).where(F.col("key").isNotNull())
    assert keyed.count() == keyed.select("key").distinct().count()


def test_alerts_merge_is_idempotent(spark, sf001):
    table = f"{run_folder(spark, 'test-alerts')}/alerts"
    decoded = decode_alerts(read_records(spark, sf001, ALERT_RECORDS))
    merge_alerts(spark, decoded.where(F.col("offset") % 2 == 0), table)
    merge_alerts(spark, decoded, table)
    merged = read_alert_table(spark, table)
    once = f"{run_folder(spark, 'test-alerts')}/alerts"
    merge_alerts(spark, decoded, once)
    cols = merged.columns
    assert _rows(merged, cols) == _rows(read_alert_table(spark, once), cols)
    merge_alerts(spark, decoded, once)
    assert _rows(read_alert_table(spark, once), cols) == _rows(merged, cols)


def test_kafka_options_come_from_the_caller():
    opts = kafka_options(
        "b1:9092,b2:9092",
        ["bms_building_sensors"],
        max_offsets_per_trigger=5,
        extra={"kafka.security.protocol": "SASL_SSL"},
    )
    assert opts == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "bms_building_sensors",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
        "kafka.security.protocol": "SASL_SSL",
    }


def test_topic_sink_rows_are_bytes(spark, sf001):
    encoded = alerting.alert_json_encode(spark, sf001)
    rows = as_record_columns(encoded)
    assert [f.dataType.simpleString() for f in rows.schema.fields] == ["binary", "binary", "string"]
