"""Schemas of the records, readings, rules and alerts."""

from pyspark.sql import types as T

# Record columns of a message-topic source, in the source's order.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Declared payload of a reading: epoch seconds, sensor id, two measures.
READING_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
    ]
)

# The payload as it is parsed.  Measures take only JSON integers within
# 32-bit range and the time only JSON numbers (NaN included); any other
# value of those fields reads as NULL while the rest of the payload
# survives.  ``sensor_id`` is kept as a JSON value so that its JSON type can
# be checked: strings and numbers are ids, other JSON values are not.
READING_PAYLOAD_DDL = "timestamp DOUBLE, sensor_id VARIANT, temperature INT, humidity INT"

# The payload with every field kept as a JSON value, for telling a missing
# or null measure from one of the wrong JSON type; no field can fail to
# convert, so only text that is not a JSON object marks the record corrupt.
READING_VALUES_DDL = "timestamp VARIANT, sensor_id VARIANT, temperature VARIANT, humidity VARIANT"

# Typed readings, the output of record parsing.
READING_COLUMNS = [
    "key",
    "topic",
    "partition",
    "offset",
    "record_time",
    "sensor_id",
    "event_time",
    "temperature",
    "humidity",
]

# Rule table as declared by the rule file.
RULE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("humidity_min", T.IntegerType()),
        T.StructField("humidity_max", T.IntegerType()),
        T.StructField("temperature_min", T.IntegerType()),
        T.StructField("temperature_max", T.IntegerType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]
)

RULE_COLUMNS = [f.name for f in RULE_SCHEMA.fields]
RULE_INT_COLUMNS = RULE_COLUMNS[:6]
RULE_BOUND_COLUMNS = RULE_COLUMNS[1:5]

# The rule file as text cells, before typing.
RULE_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in RULE_COLUMNS]
)

# Alert records as written by the sinks, one folder per topic and batch.
WRITTEN_RECORDS_DDL = "key STRING, value STRING, topic STRING, batch BIGINT"

# The alert value as it is parsed, with JSON types checked afterwards.
ALERT_PAYLOAD_DDL = (
    "window STRUCT<start: VARIANT, end: VARIANT>, t_avg VARIANT, h_avg VARIANT, "
    "code VARIANT, message VARIANT, timestamp VARIANT"
)

# Sentinel of an unset rule bound.
UNSET = -999

# Topic names, relative to a caller-given prefix.
READINGS_TOPIC = "building_sensors"
TEMPERATURE_TOPIC = "temperature_alerts"
HUMIDITY_TOPIC = "humidity_alerts"


def topic_name(prefix: str | None, name: str) -> str:
    """Full topic name: ``<prefix>_<name>``, or ``name`` without a prefix."""
    return f"{prefix}_{name}" if prefix else name
