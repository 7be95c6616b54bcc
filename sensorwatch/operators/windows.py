"""Sliding event-time windows and their means.

A reading with event time ``e`` lies in every window ``[s, s + size)`` with
``s`` a multiple of ``slide`` since the epoch and ``s <= e < s + size``: two
windows for the default 60 s sliding by 30 s.  Means skip NULL measures and
are never rounded.  Aggregation is partial per task before the shuffle, so a
window holding most of the readings costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_SIZE = "60 seconds"
WINDOW_SLIDE = "30 seconds"
LATENESS = "10 seconds"


def _window(size: str, slide: str):
    return F.window("event_time", size, slide)


def sliding_windows(
    readings: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """One row per (reading, window) with ``window_start`` and ``window_end``.

    Readings with NULL event time are in no window.
    """
    w = _window(size, slide)
    return readings.withColumn("_w", w).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")


def window_averages(
    readings: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    lateness: str | None = None,
    keys: Sequence[str] = (),
    counts: bool = False,
) -> DataFrame:
    """Mean temperature and humidity per window (and per ``keys``, if given).

    ``lateness`` declares an event-time watermark, which lets a stream evict
    closed windows and drop rows that arrive for them; ``None`` keeps every
    late row.  With ``counts`` the number of timed readings is added as
    ``readings``.
    """
    timed = readings
    if lateness is not None:
        timed = timed.withWatermark("event_time", lateness)
    aggs = [F.avg("temperature").alias("t_avg"), F.avg("humidity").alias("h_avg")]
    if counts:
        aggs.append(F.count(F.lit(1)).alias("readings"))
    grouped = timed.groupBy(*keys, _window(size, slide).alias("window")).agg(*aggs)
    return grouped.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "t_avg",
        "h_avg",
        *(["readings"] if counts else []),
    )


def window_reading_counts(
    readings: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """How many readings, non-NULL measures and distinct sensors stand behind
    each window."""
    grouped = readings.groupBy(_window(size, slide).alias("window")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("temperature").alias("t_count"),
        F.count("humidity").alias("h_count"),
        F.count_distinct("sensor_id").alias("sensors"),
    )
    return grouped.select(
        F.col("window.start").alias("window_start"), "readings", "t_count", "h_count", "sensors"
    )


def tumbling_averages(readings: DataFrame, size: str = "1 hour", name: str = "hour") -> DataFrame:
    """Readings and means per non-overlapping event-time window."""
    grouped = readings.where(F.col("event_time").isNotNull()).groupBy(
        F.window("event_time", size).alias("window")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("t_avg"),
        F.avg("humidity").alias("h_avg"),
    )
    return grouped.select(F.col("window.start").alias(name), "readings", "t_avg", "h_avg")
