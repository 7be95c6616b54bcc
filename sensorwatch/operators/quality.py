"""Data-quality side outputs and checks of the reading and rule inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.json import STRICT_JSON, json_double, json_int, json_present, parse_once, whole_json
from sensorwatch.functions.rules import is_integer_text, strict_int
from sensorwatch.functions.time import epoch_to_timestamp, seconds_between, utc_hour
from sensorwatch.operators.windows import WINDOW_SIZE, WINDOW_SLIDE, sliding_windows
from sensorwatch.schemas import READING_VALUES_DDL, RULE_BOUND_COLUMNS, RULE_INT_COLUMNS, UNSET

CORRUPT = "_corrupt_record"


def payload_reasons(records: DataFrame) -> DataFrame:
    """Every record with the first reason it cannot yield a usable reading.

    ``reason`` is NULL for a usable reading, else one of ``empty`` (value
    NULL or zero bytes), ``malformed`` (not a JSON object), ``bad_time`` (no
    usable event time), ``bad_measure`` (a measure present but not a 32-bit
    JSON integer) or ``no_measure`` (both measures NULL).  The payload is
    parsed once.
    """
    text = F.col("value").cast("string")
    parsed_records = parse_once(
        records,
        F.from_json(
            whole_json(text), f"{READING_VALUES_DDL}, {CORRUPT} STRING", STRICT_JSON | {"columnNameOfCorruptRecord": CORRUPT}
        ),
        "_payload",
    )
    parsed = F.col("_payload")
    event_time = epoch_to_timestamp(json_double(parsed["timestamp"]))
    temperature = json_int(parsed["temperature"])
    humidity = json_int(parsed["humidity"])
    bad_measure = (json_present(parsed["temperature"]) & temperature.isNull()) | (
        json_present(parsed["humidity"]) & humidity.isNull()
    )
    reason = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty"))
        .when(parsed.isNull() | parsed[CORRUPT].isNotNull(), F.lit("malformed"))
        .when(event_time.isNull(), F.lit("bad_time"))
        .when(bad_measure, F.lit("bad_measure"))
        .when(temperature.isNull() & humidity.isNull(), F.lit("no_measure"))
    )
    return parsed_records.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        text.alias("value"),
        reason.alias("reason"),
    )


def bad_payloads(records: DataFrame) -> DataFrame:
    """Records that cannot yield a usable reading, with their reason."""
    return payload_reasons(records).where(F.col("reason").isNotNull())


def redelivered_records_dedup(records: DataFrame) -> DataFrame:
    """One record per (key, value) redelivery group, with the group size.

    The kept record has the earliest record time, ties by lower (partition,
    offset).  Unkeyed records are never merged.  The grouping aggregates
    partially before it shuffles, so a key repeated many times costs little.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("first")
    keyed = (
        records.where(F.col("key").isNotNull())
        .groupBy("key", "value")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select("first.topic", "first.partition", "first.offset", "key", "value", "first.timestamp", "copies")
    )
    unkeyed = records.where(F.col("key").isNull()).select(
        "topic", "partition", "offset", "key", "value", "timestamp", F.lit(1).cast("long").alias("copies")
    )
    return keyed.unionByName(unkeyed)


def out_of_range_readings(
    readings: DataFrame,
    humidity: tuple[int, int] = (0, 100),
    temperature: tuple[int, int] = (-40, 85),
) -> DataFrame:
    """Readings with a measure a building sensor cannot plausibly report."""
    h, t = F.col("humidity"), F.col("temperature")
    outside = ((h < humidity[0]) | (h > humidity[1])) | ((t < temperature[0]) | (t > temperature[1]))
    return readings.where(F.coalesce(outside, F.lit(False))).select(
        "topic", "partition", "offset", "sensor_id", "event_time", "temperature", "humidity"
    )


def late_readings(
    readings: DataFrame,
    lateness_seconds: float = 10,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """(reading, window) pairs where the record reached the topic more than
    ``lateness_seconds`` after the window closed."""
    windowed = sliding_windows(readings, size, slide)
    delay = seconds_between(F.col("record_time"), F.col("window_end"))
    return windowed.select(
        "topic",
        "partition",
        "offset",
        "sensor_id",
        "event_time",
        "record_time",
        "window_start",
        "window_end",
        delay.alias("delay_seconds"),
    ).where(F.col("delay_seconds") > lateness_seconds)


def event_time_skew(readings: DataFrame, late_after_seconds: float = 60) -> DataFrame:
    """Per partition and hour of arrival, how far event time lags or leads."""
    delay = seconds_between(F.col("record_time"), F.col("event_time"))
    timed = readings.where(F.col("event_time").isNotNull()).select(
        "partition", utc_hour(F.col("record_time")).alias("hour"), delay.alias("delay")
    )
    return timed.groupBy("partition", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("ahead"),
        F.max("delay").alias("max_delay"),
        F.min("delay").alias("min_delay"),
    )


def partition_offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, record count and missing offsets."""
    per_offset = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    summary = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("distinct_offsets"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")
    return summary.select(
        "topic", "partition", "first_offset", "last_offset", "records", missing.alias("missing")
    )


def _blank(cell: Column) -> Column:
    return cell.isNull() | (cell == "")


def _issue(id_text: Column, issue: str, column: Column | None = None, value: Column | None = None):
    return F.struct(
        id_text.alias("id"),
        F.lit(issue).alias("issue"),
        (column if column is not None else F.lit(None).cast("string")).alias("column"),
        (value if value is not None else F.lit(None).cast("string")).alias("value"),
    )


def rule_validation_report(cells: DataFrame) -> DataFrame:
    """Every problem of every row of the rule cells; the rules still load.

    Issues: ``not_integer`` (with column and cell text), ``missing_id``,
    ``missing_code``, ``duplicate_id``, ``inverted_range`` and ``no_bounds``.
    """
    text = {c: F.col(c).cast("string") for c in RULE_INT_COLUMNS}
    typed = {c: strict_int(text[c]) for c in RULE_INT_COLUMNS}
    bound = {c: F.nullif(typed[c], F.lit(UNSET)) for c in RULE_BOUND_COLUMNS}
    id_text = text["id"]

    issues = [
        F.when(~_blank(text[c]) & ~is_integer_text(text[c]), _issue(id_text, "not_integer", F.lit(c), text[c]))
        for c in RULE_INT_COLUMNS
    ]
    issues.append(F.when(_blank(text["id"]), _issue(id_text, "missing_id")))
    issues.append(F.when(_blank(text["code"]), _issue(id_text, "missing_code")))
    issues.append(F.when(F.col("_id_rows") > 1, _issue(id_text, "duplicate_id")))
    for measure in ("humidity", "temperature"):
        lo, hi = bound[f"{measure}_min"], bound[f"{measure}_max"]
        issues.append(F.when(lo > hi, _issue(id_text, "inverted_range")))
    any_bound = bound["humidity_min"].isNotNull()
    for c in RULE_BOUND_COLUMNS[1:]:
        any_bound = any_bound | bound[c].isNotNull()
    issues.append(F.when(~any_bound, _issue(id_text, "no_bounds")))

    with_id = cells.withColumn("_valid_id", typed["id"])
    id_rows = with_id.where(F.col("_valid_id").isNotNull()).groupBy("_valid_id").agg(
        F.count(F.lit(1)).alias("_id_rows")
    )
    joined = with_id.join(id_rows, "_valid_id", "left")
    exploded = joined.select(F.explode(F.filter(F.array(*issues), lambda x: x.isNotNull())).alias("i"))
    return exploded.select("i.id", "i.issue", "i.column", "i.value")

