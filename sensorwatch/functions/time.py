"""UTC time arithmetic that does not depend on the session time zone.

Hours, days and text forms are computed from epoch microseconds, so results
are the same whatever ``spark.sql.session.timeZone`` is set to and are never
shifted by daylight saving.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01T00:00:00Z and of 10000-01-01T00:00:00Z: the
# range of instants a timestamp may take.
MIN_EPOCH_SECONDS = -62_135_596_800
END_EPOCH_SECONDS = 253_402_300_800


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (double) to a timestamp rounded down to the whole second.

    NULL, NaN and values outside years 1 to 9999 give NULL, never an error.
    """
    in_range = (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds < F.lit(END_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(F.floor(seconds)))


def truncate(ts: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return truncate(ts, 3600)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    secs = F.unix_seconds(ts)
    days = (secs - F.pmod(secs, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, fractional."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def _clock(ts: Column) -> Column:
    secs = F.unix_seconds(ts)
    of_day = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    hours = F.floor(of_day / 3600)
    minutes = F.floor(F.pmod(of_day, F.lit(3600)) / 60)
    return F.concat(_two(hours), F.lit(":"), _two(minutes), F.lit(":"), _two(F.pmod(of_day, F.lit(60))))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, without fraction."""
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), _clock(ts))


def utc_iso_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC."""
    millis = F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND)) / 1000)
    return F.concat(
        utc_date(ts).cast("string"),
        F.lit("T"),
        _clock(ts),
        F.lit("."),
        F.lpad(millis.cast("string"), 3, "0"),
        F.lit("Z"),
    )
