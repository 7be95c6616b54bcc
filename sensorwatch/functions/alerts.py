"""Alert records: key, JSON value, emit time, decoding and text lines.

An alert record is keyed by its window start as ``yyyy-MM-dd HH:mm:ss`` text
and carries a JSON value with the fields ``window {start, end}``, ``t_avg``,
``h_avg``, ``code``, ``message`` and ``timestamp`` (the emit time), in that
order.  Instants are written ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC and a NULL
field is left out.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.json import STRICT_JSON, json_double, json_int, json_text, parse_once, whole_json
from sensorwatch.functions.text import float_text, null_text
from sensorwatch.functions.time import utc_iso_millis, utc_text
from sensorwatch.schemas import ALERT_PAYLOAD_DDL

JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"


def emit_time(now: dt.datetime | None = None) -> Column:
    """Processing time of the micro-batch, or a fixed clock when given."""
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp")


def record_key(window_start: Column) -> Column:
    """Record key of an alert: its window start as UTC text."""
    return utc_text(window_start)


def alert_value(
    window_start: Column,
    window_end: Column,
    t_avg: Column,
    h_avg: Column,
    code: Column,
    message: Column,
    emitted_at: Column,
) -> Column:
    """Compact JSON of an alert, fields in wire order, NULL fields omitted."""
    payload = F.struct(
        F.struct(window_start.alias("start"), window_end.alias("end")).alias("window"),
        t_avg.alias("t_avg"),
        h_avg.alias("h_avg"),
        code.alias("code"),
        message.alias("message"),
        emitted_at.alias("timestamp"),
    )
    return F.to_json(payload, JSON_OPTIONS)


def encode_alert_records(alerts: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Alert records from alerts: ``key``, JSON ``value`` and ``topic``."""
    return alerts.select(
        record_key(F.col("window_start")).alias("key"),
        alert_value(
            F.col("window_start"),
            F.col("window_end"),
            F.col("t_avg"),
            F.col("h_avg"),
            F.col("code"),
            F.col("message"),
            emit_time(now),
        ).alias("value"),
        "topic",
    )


def _instant(value: Column) -> Column:
    return F.try_to_timestamp(json_text(value), F.lit(ISO_INSTANT))


def decoded_alert_fields(parsed: Column) -> dict[str, Column]:
    """Typed fields of a parsed alert value; mistyped or missing fields are NULL."""
    return {
        "window_start": _instant(parsed["window"]["start"]),
        "window_end": _instant(parsed["window"]["end"]),
        "t_avg": json_double(parsed["t_avg"]),
        "h_avg": json_double(parsed["h_avg"]),
        "code": json_int(parsed["code"]),
        "message": json_text(parsed["message"]),
        "emitted_at": _instant(parsed["timestamp"]),
    }


def with_decoded_value(df: DataFrame, keep: list) -> DataFrame:
    """The ``keep`` columns plus the typed fields of the alert JSON in
    ``value``; the value is parsed once."""
    parsed = parse_once(df, F.from_json(whole_json(F.col("value").cast("string")), ALERT_PAYLOAD_DDL, STRICT_JSON), "_alert")
    fields = decoded_alert_fields(F.col("_alert"))
    return parsed.select(*keep, *[c.alias(name) for name, c in fields.items()])


def decode_alerts(records: DataFrame) -> DataFrame:
    """Alert records with key as text and the JSON value as typed columns."""
    keyed = records.withColumn("key", F.col("key").cast("string"))
    return with_decoded_value(keyed, ["topic", "partition", "offset", "key"])


def alert_line(emitted_at: Column, message: Column, code: Column, t_avg: Column, h_avg: Column) -> Column:
    """``<emitted_at> --- <message> --- <code> --- TEMP: <t> --- HUM: <h>``;
    a NULL prints as ``null``."""
    return F.concat(
        null_text(utc_iso_millis(emitted_at)),
        F.lit(" --- "),
        null_text(message),
        F.lit(" --- "),
        null_text(code),
        F.lit(" --- TEMP: "),
        null_text(float_text(t_avg)),
        F.lit(" --- HUM: "),
        null_text(float_text(h_avg)),
    )


def with_alert_lines(decoded: DataFrame) -> DataFrame:
    """Adds the text line of every decoded alert."""
    return decoded.withColumn(
        "line",
        alert_line(F.col("emitted_at"), F.col("message"), F.col("code"), F.col("t_avg"), F.col("h_avg")),
    )
