"""Small record tables built by the tests."""

import datetime as dt
import json

from sensorwatch.schemas import RECORD_SCHEMA

T0 = 1704067200  # 2024-01-01T00:00:00Z


def reading_value(seconds, temperature, humidity, sensor_id=7):
    payload = {"sensor_id": sensor_id, "temperature": temperature, "humidity": humidity}
    if seconds is not None:
        payload["timestamp"] = T0 + seconds
    return json.dumps(payload)


def record_rows(values, topic="bms_building_sensors", keys=None):
    """Rows of the seven record columns, one per value text (or bytes, or None)."""
    rows = []
    for i, value in enumerate(values):
        key = keys[i] if keys else f'"00000000-0000-4000-8000-{i:012d}"'
        raw = value.encode("utf-8") if isinstance(value, str) else value
        rows.append(
            (
                None if key is None else key.encode("utf-8"),
                raw,
                topic,
                0,
                i,
                dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=i),
                0,
            )
        )
    return rows


def records_frame(spark, values, **kwargs):
    return spark.createDataFrame(record_rows(values, **kwargs), RECORD_SCHEMA)


# The four sample rules: too dry, too wet, too cold, too hot.
SAMPLE_RULES = [
    ("1", "0", "40", "-999", "-999", "101", "It's too dry"),
    ("2", "60", "100", "-999", "-999", "102", "It's too wet"),
    ("3", "-999", "-999", "-300", "30", "103", "It's too cold"),
    ("4", "-999", "-999", "40", "300", "104", "It's too hot"),
]

RULE_CELLS = "id string, humidity_min string, humidity_max string, temperature_min string, temperature_max string, code string, message string"
