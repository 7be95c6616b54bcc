"""Jobs that run streams, write sinks or merge tables, then read the result.

Each run writes under a new folder of the session's checkpoint folder; the
returned DataFrame reads what the run wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.functions.alerts import decode_alerts, encode_alert_records, with_decoded_value
from sensorwatch.functions.readings import parse_readings
from sensorwatch.operators.upserts import merge_alerts, merge_readings, read_alert_table
from sensorwatch.operators.windows import LATENESS
from sensorwatch.pipeline import DEFAULT_PREFIX, sensor_alerts
from sensorwatch.schemas import READING_SCHEMA, TEMPERATURE_TOPIC, WRITTEN_RECORDS_DDL, topic_name
from sensorwatch.session import run_folder
from sensorwatch.sources.rules import load_rules
from sensorwatch.sources.sinks import read_written
from sensorwatch.sources.streams import (
    as_record_columns,
    await_all,
    read_file_stream,
    read_table_stream,
    write_batch_partitions,
    write_each_batch,
    write_parquet_stream,
)
from sensorwatch.sources.tables import (
    ALERT_RECORDS,
    ALERT_RULES,
    SENSOR_RECORDS,
    SENSOR_SAMPLES,
    read_records,
    read_table,
)
from sensorwatch.streaming import jobs, sensors

STREAM_COLUMNS = ["key", "value", "topic", "window_start", "code", "message", "t_avg", "h_avg"]
BATCH_ALERT_COLUMNS = ["window_start", "window_end", "t_avg", "h_avg", "code", "message", "topic"]


def _rules(spark: SparkSession, tables: str) -> DataFrame:
    return load_rules(read_table(spark, tables, ALERT_RULES))


def _record_stream(spark: SparkSession, tables: str, table: str = SENSOR_RECORDS) -> DataFrame:
    return read_table_stream(spark, tables, table)


def run_alert_stream(
    spark: SparkSession,
    source: str,
    rules: DataFrame,
    folder: str,
    mode: str = "update",
    table: str | None = SENSOR_RECORDS,
    lateness: str | None = LATENESS,
    max_files_per_trigger: int | None = None,
) -> None:
    """One run of the folder alert job over the records of table ``table``
    in ``source`` (or every record file of ``source`` when ``table`` is None)
    until it has drained what is there; output and checkpoint under ``folder``.
    ``max_files_per_trigger`` caps each micro-batch, never the whole.

    Run again with the same ``folder`` it resumes after the last processed
    file and restores the window state."""
    if table is None:
        stream = read_file_stream(spark, source, None, max_files_per_trigger)
    else:
        stream = read_table_stream(spark, source, table, max_files_per_trigger)
    query = jobs.start_folder_alert_job(
        stream, rules, f"{folder}/out", f"{folder}/checkpoint", lateness=lateness, mode=mode
    )
    await_all([query])


def record_stream_source(spark: SparkSession, tables: str) -> DataFrame:
    """The readings topic read as a stream from the earliest offset, every
    record once and unaltered."""
    folder = run_folder(spark, "record_stream_source")
    query = write_parquet_stream(_record_stream(spark, tables), f"{folder}/out", f"{folder}/checkpoint")
    await_all([query])
    return spark.read.parquet(f"{folder}/out")


def building_alerts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The alert job as a stream in update mode: the alert records that carry
    each window's final means."""
    folder = run_folder(spark, "building_alerts_stream")
    run_alert_stream(spark, tables, _rules(spark, tables), folder)
    return jobs.final_alerts(spark, f"{folder}/out").select(*STREAM_COLUMNS)


def sensor_window_alerts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The alert job per sensor as a stream: alerts at each sensor's final window means."""
    folder = run_folder(spark, "sensor_window_alerts_stream")
    query = jobs.start_sensor_alert_job(
        _record_stream(spark, tables), _rules(spark, tables), f"{folder}/out", f"{folder}/checkpoint"
    )
    await_all([query])
    return jobs.final_sensor_alerts(spark, f"{folder}/out")


def _drained(spark: SparkSession, stream: DataFrame, job: str) -> DataFrame:
    """What a stream in append mode has given out once it has read all there is."""
    folder = run_folder(spark, job)
    await_all([write_parquet_stream(stream, f"{folder}/out", f"{folder}/checkpoint")])
    return read_written(spark, f"{folder}/out", stream.schema)


def sensor_sessions_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Each sensor's session of activity, reported once it is over."""
    sessions = _drained(spark, sensors.closed_sessions(_record_stream(spark, tables)), "sensor_sessions_stream")
    return sessions.where("sensor_id IS NOT NULL")


def silent_sensor_alarms_stream(spark: SparkSession, tables: str) -> DataFrame:
    """An alarm while a sensor is silent, 30 minutes after its last reading."""
    alarms = _drained(spark, sensors.silence_alarms(_record_stream(spark, tables)), "silent_sensor_alarms_stream")
    return alarms.where("sensor_id IS NOT NULL")


def alert_readings_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Each final alert with the readings behind it."""
    folder = run_folder(spark, "alert_readings_stream")
    rules, _ = jobs.freeze_rules(_rules(spark, tables))
    found = sensors.windows_with_readings(_record_stream(spark, tables))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        write_batch_partitions(sensors.alerts_with_readings(batch, rules), f"{folder}/out", batch_id, ())

    await_all([write_each_batch(found, deliver, f"{folder}/checkpoint")])
    schema = sensors.alerts_with_readings(spark.createDataFrame([], found.schema), rules).schema
    return read_written(spark, f"{folder}/out", schema).select(*schema.fieldNames())


def building_alerts_once_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The alert job as a stream that counts redelivered readings once."""
    folder = run_folder(spark, "building_alerts_once_stream")
    # the readings come with their watermark
    query = jobs.start_folder_alert_job(
        _record_stream(spark, tables), _rules(spark, tables), f"{folder}/out", f"{folder}/checkpoint", lateness=None, read=sensors.readings_once
    )
    await_all([query])
    return jobs.final_alerts(spark, f"{folder}/out").select(*BATCH_ALERT_COLUMNS)


def available_now_drain(spark: SparkSession, tables: str) -> DataFrame:
    """The alert stream over what exists at start, stopping by itself; the
    last alerts of every window."""
    folder = run_folder(spark, "available_now_drain")
    run_alert_stream(spark, tables, _rules(spark, tables), folder)
    return jobs.final_alerts(spark, f"{folder}/out").select(*BATCH_ALERT_COLUMNS)


def append_mode_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Final-only alerts: each window once, after the watermark closes it."""
    folder = run_folder(spark, "append_mode_alerts")
    run_alert_stream(spark, tables, _rules(spark, tables), folder, mode="append")
    return jobs.decoded_emitted_alerts(spark, f"{folder}/out").select(*BATCH_ALERT_COLUMNS)


def parsed_readings_console(spark: SparkSession, tables: str) -> DataFrame:
    """The opt-in reading tap in append mode, drained and read back."""
    folder = run_folder(spark, "parsed_readings_console")
    query = jobs.start_readings_tap(_record_stream(spark, tables), f"{folder}/out", f"{folder}/checkpoint")
    await_all([query])
    return spark.read.parquet(f"{folder}/out")


def alerts_subscribe(spark: SparkSession, tables: str) -> DataFrame:
    """Both alert topics consumed as a stream: decoded alerts with their text
    lines, as handed to the consumer."""
    folder = run_folder(spark, "alerts_subscribe")
    out = f"{folder}/out"

    def consumer(batch: DataFrame, batch_id: int) -> None:
        write_batch_partitions(batch, out, batch_id, ())

    stream = _record_stream(spark, tables, ALERT_RECORDS)
    await_all([jobs.start_alert_consumer(stream, consumer, f"{folder}/checkpoint")])
    schema = jobs.subscribed_alerts(stream).schema
    return read_written(spark, out, schema).select(*schema.fieldNames())


def _batch_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return sensor_alerts(read_records(spark, tables), _rules(spark, tables), DEFAULT_PREFIX)


def topic_fan_out(spark: SparkSession, tables: str) -> DataFrame:
    """Every alert delivered through one writer to the topic in its topic
    column; both topics read back."""
    folder = run_folder(spark, "topic_fan_out")
    write_batch_partitions(encode_alert_records(_batch_alerts(spark, tables)), folder, 0, ("topic",))
    back = with_decoded_value(read_written(spark, folder, WRITTEN_RECORDS_DDL), ["topic", "key"])
    return back.select("topic", "key", "window_start", "code")


def alert_stream_sink(spark: SparkSession, tables: str) -> DataFrame:
    """The temperature alerts written by a stream to that one topic and read
    back from it."""
    folder = run_folder(spark, "alert_stream_sink")
    topic = topic_name(DEFAULT_PREFIX, TEMPERATURE_TOPIC)
    rules, size = jobs.freeze_rules(_rules(spark, tables))
    stream = jobs.alert_stream(_record_stream(spark, tables), rules, DEFAULT_PREFIX, rule_bytes=size)
    query = jobs.start_topic_sink(stream.where(F.col("topic") == topic), f"{folder}/out", topic, f"{folder}/checkpoint")
    await_all([query])
    return jobs.read_topic(spark, f"{folder}/out", topic).select("topic", "key", "value")


def alerts_folder_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Alert records written to one folder per topic as batch 0; a retry of
    the same batch would replace its files."""
    folder = run_folder(spark, "alerts_folder_sink")
    records = encode_alert_records(_batch_alerts(spark, tables))
    write_batch_partitions(records, folder, 0, ("topic",))
    return read_written(spark, folder, WRITTEN_RECORDS_DDL).select("topic", "key", "value")


def readings_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Typed samples published as reading records, read back and decoded."""
    folder = run_folder(spark, "readings_publish")
    records = jobs.reading_records(read_table(spark, tables, SENSOR_SAMPLES), DEFAULT_PREFIX)
    write_batch_partitions(as_record_columns(records), folder, 0, ("topic",))
    back = read_written(spark, folder, "key BINARY, value BINARY, topic STRING")
    payload = F.from_json(F.col("value").cast("string"), READING_SCHEMA)
    return back.select(
        F.col("key").cast("string").alias("key"),
        "topic",
        payload["sensor_id"].alias("sensor_id"),
        payload["timestamp"].alias("timestamp"),
        payload["temperature"].alias("temperature"),
        payload["humidity"].alias("humidity"),
    )


def readings_table_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed readings merged into a new reading table keyed by record key;
    merging them again would add nothing."""
    table = f"{run_folder(spark, 'readings_table_upsert')}/readings"
    readings = parse_readings(read_records(spark, tables))
    merge_readings(spark, readings, table)
    return spark.read.parquet(table)


def alerts_table_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Captured alerts merged into a new table of current alerts."""
    table = f"{run_folder(spark, 'alerts_table_upsert')}/alerts"
    decoded = decode_alerts(read_records(spark, tables, ALERT_RECORDS))
    merge_alerts(spark, decoded, table)
    return read_alert_table(spark, table)
