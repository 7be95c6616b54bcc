"""Approximate per-hour statistics and heavy hitters.

Distinct counts use HyperLogLog++ and quantiles use Spark's streaming
quantile summaries; both merge partial states across tasks, so an hour held
mostly by one sensor is summarised in parallel before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.time import utc_date, utc_hour
from sensorwatch.session import checkpoint_root

# Relative standard deviation of the distinct-count sketch: 5% is five of
# these, so estimates fall within it in practice.
DISTINCT_RSD = 0.01
# Sketches that are stored have 2 to this power registers: a relative standard
# deviation of 0.8%.
SKETCH_LOG_SIZE = 14
# Rank accuracy of the quantile summaries: an error of 1 / 10000 of the rank.
QUANTILE_ACCURACY = 10_000


def distinct_sensors_hourly(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct sensor ids per UTC hour of event time."""
    timed = readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    return timed.groupBy(utc_hour(F.col("event_time")).alias("hour")).agg(
        F.approx_count_distinct("sensor_id", rsd).cast("double").alias("sensors_estimate")
    )


def daily_sensor_sketches(readings: DataFrame) -> DataFrame:
    """One sketch of the sensor ids of every UTC day of event time.

    A sketch takes 16 KiB at most, however many sensors there are, and
    sketches of several days can be united without the readings.
    """
    timed = readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    # sketches leave out empty texts, so they take a hash of the id
    return timed.groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("sensor_id"), SKETCH_LOG_SIZE).alias("sensors")
    )


def distinct_sensors_by_span(sketches: DataFrame) -> DataFrame:
    """Estimated distinct sensors from each day to each later one, both included.

    ``sketches`` has one row per day.  The spans that begin on one day grow by
    a day at a time, so each span costs one union, whatever its length.
    """
    # a few bytes for each calendar day
    first_days = F.broadcast(sketches.select(F.col("day").alias("first_day")))
    spans = sketches.join(first_days, F.col("first_day") <= F.col("day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    united = F.hll_union_agg("sensors").over(so_far)
    return spans.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate(united).cast("double").alias("sensors_estimate"))


def temperature_quantiles_hourly(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Reading count, approximate median and 95th percentile of temperature
    per UTC hour; each quantile is a temperature that occurs in the hour."""
    timed = readings.where(F.col("event_time").isNotNull() & F.col("temperature").isNotNull())
    grouped = timed.groupBy(utc_hour(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temperature", [0.5, 0.95], accuracy).alias("q"),
    )
    return grouped.select("hour", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def heavy_hitters(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Sensor ids holding at least ``share`` of all readings with a sensor id.

    Counts are exact: one pass over the readings aggregates per sensor with
    partial combining per task.  The per-sensor counts (one row per sensor)
    are checkpointed, and the total is taken from them, so the readings are
    read once.
    """
    counts = readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    checkpoint_root(readings.sparkSession)
    counts = counts.checkpoint(eager=True)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "sensor_id", F.col("n").cast("double").alias("readings_estimate")
    )
