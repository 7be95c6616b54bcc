"""From reading records to typed readings.

A reading record carries a UTF-8 JSON payload such as
``{"sensor_id": 7, "timestamp": 1704067229.9, "temperature": 30, "humidity": 40}``.
Bad input never raises: a field that is missing or of the wrong JSON type is
NULL, and a payload that is not a JSON object makes every field NULL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.json import STRICT_JSON, json_double, json_text_or_number, parse_once, whole_json
from sensorwatch.functions.time import epoch_to_timestamp
from sensorwatch.schemas import READING_COLUMNS, READING_PAYLOAD_DDL

RECORD_METADATA = ["topic", "partition", "offset", "timestamp", "timestampType"]


def decode_records(records: DataFrame) -> DataFrame:
    """Binary key and value read as UTF-8 text; record metadata unchanged."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        *RECORD_METADATA,
    )


def parse_payload(value: Column) -> Column:
    """Parse a reading payload into its typed struct (never an error)."""
    return F.from_json(whole_json(value), READING_PAYLOAD_DDL, STRICT_JSON)


def payload_fields(payload: Column, text: Column) -> dict[str, Column]:
    """Typed fields of a payload parsed from ``text``.

    ``sensor_id`` keeps a JSON string's text or a JSON number's text;
    measures are JSON integers within 32-bit range; ``epoch_seconds`` is any
    JSON number, NaN included.
    """
    return {
        "sensor_id": json_text_or_number(payload["sensor_id"], text, "sensor_id"),
        "epoch_seconds": payload["timestamp"],
        "temperature": payload["temperature"],
        "humidity": payload["humidity"],
    }


def with_payload(records: DataFrame, name: str = "_payload") -> DataFrame:
    """Records with the parsed payload as one struct column.

    The payload is parsed once; every field is then read from that column
    instead of parsing the JSON again.
    """
    return parse_once(records, parse_payload(F.col("value").cast("string")), name)


def typed_payload(records: DataFrame, keep: list, name: str = "_payload") -> DataFrame:
    """The ``keep`` columns plus typed payload fields and ``event_time``."""
    fields = payload_fields(F.col(name), F.col("value").cast("string"))
    typed = with_payload(records, name).select(*keep, *[c.alias(n) for n, c in fields.items()])
    return typed.withColumn("event_time", epoch_to_timestamp(F.col("epoch_seconds")))


def parse_readings(records: DataFrame) -> DataFrame:
    """Typed readings, one row per record, repeats included.

    Columns: key, topic, partition, offset, record_time, sensor_id,
    event_time, temperature, humidity.  The record's own timestamp becomes
    ``record_time``; the payload's epoch seconds become ``event_time``.
    """
    keep = [
        F.col("key").cast("string").alias("key"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
    ]
    return typed_payload(records, keep).select(*READING_COLUMNS)


def epoch_event_time(records: DataFrame) -> DataFrame:
    """The payload's epoch seconds and the event time made from them.

    Here the time is read as a JSON value first, so that only a JSON number
    counts: a quoted ``"NaN"`` gives NULL seconds, an unquoted NaN stays NaN.
    """
    parsed = parse_once(records, F.from_json(whole_json(F.col("value").cast("string")), "timestamp VARIANT", STRICT_JSON), "_payload")
    seconds = parsed.select("topic", "partition", "offset", json_double(F.col("_payload.timestamp")).alias("epoch_seconds"))
    return seconds.withColumn("event_time", epoch_to_timestamp(F.col("epoch_seconds")))


def flatten_readings(readings: DataFrame) -> DataFrame:
    """The typed reading stream: event_time, sensor_id, temperature, humidity."""
    return readings.select("event_time", "sensor_id", "temperature", "humidity")


def samples_as_readings(samples: DataFrame) -> DataFrame:
    """Typed readings from a table of samples that were never encoded.

    ``timestamp`` (epoch seconds) becomes ``event_time`` as in record parsing,
    and ``sensor_id`` becomes its decimal text.
    """
    return samples.select(
        F.col("sensor_id").cast("string").alias("sensor_id"),
        epoch_to_timestamp(F.col("timestamp").cast("double")).alias("event_time"),
        F.col("temperature").cast("int").alias("temperature"),
        F.col("humidity").cast("int").alias("humidity"),
    )
