"""Properties over generated inputs: event time from epoch seconds, and the
two sliding windows of every timed reading."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorwatch.functions.time import END_EPOCH_SECONDS, MIN_EPOCH_SECONDS, epoch_to_timestamp
from sensorwatch.operators.windows import sliding_windows

seconds = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True),
    st.floats(min_value=-1e10, max_value=1e10),
    st.sampled_from([float(MIN_EPOCH_SECONDS), END_EPOCH_SECONDS - 0.5, float(END_EPOCH_SECONDS), 0.0, -0.5, 29.999999, 30.0]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(seconds, min_size=1, max_size=60))
def test_event_time_law(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s double")
    rows = df.select("s", F.unix_seconds(epoch_to_timestamp(F.col("s"))).alias("t")).collect()
    for r in rows:
        s = r.s
        if s is None or math.isnan(s) or not (MIN_EPOCH_SECONDS <= s < END_EPOCH_SECONDS):
            assert r.t is None
        else:
            assert r.t == math.floor(s)
            assert r.t <= s < r.t + 1


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=4 * 10**9), min_size=1, max_size=60))
def test_each_reading_in_two_windows(spark, stamps):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "id int, s long")
    readings = df.select("id", F.timestamp_seconds("s").alias("event_time"))
    windows = sliding_windows(readings).select(
        "id", F.unix_seconds("event_time").alias("e"), F.unix_seconds("window_start").alias("ws"),
        F.unix_seconds("window_end").alias("we"),
    )
    by_id = {}
    for r in windows.collect():
        assert r.ws % 30 == 0 and r.we - r.ws == 60 and r.ws <= r.e < r.we
        by_id.setdefault(r.id, set()).add(r.ws)
    assert {i: len(v) for i, v in by_id.items()} == {i: 2 for i in range(len(stamps))}
