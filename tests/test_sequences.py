"""Two-level sequence operators against direct computations in Python, on
random sequences where runs, sessions and gaps cross many chunk edges."""

import datetime as dt
import random
from itertools import groupby

import pytest

from sensorwatch.operators.alert_analytics import sensor_episodes
from sensorwatch.pipeline import routed_rules
from sensorwatch.sources.rules import load_rules
from tests.records import RULE_CELLS

UTC = dt.timezone.utc
SCHEMA = "sensor_id string, event_time timestamp, partition int, offset bigint, temperature int, humidity int"


def _readings(seed, n=600):
    rng = random.Random(seed)
    rows, t = [], 1_700_000_000
    for i in range(n):
        sensor = rng.choice(["a", "b", " a", "c"])
        t += rng.choice([0, 1, 2, 5, 30, 299, 300, 301, 1799, 1801, 4000])
        value = rng.choice([(20, 40)] * 6 + [(21, 40), (20, 41), (None, 40)])
        rows.append((sensor, dt.datetime.fromtimestamp(t, UTC), rng.randint(0, 1), i, *value))
    return rows


def _by_sensor(rows):
    rows = sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3]))
    return {k: list(g) for k, g in groupby(rows, key=lambda r: r[0])}


def _secs(ts):
    return int(ts.timestamp())


def test_episodes_of_steady_and_changing_windows(spark):
    # made-up means: windows 0 to 2 are steady, 4 and 5 change, and 7 has no humidity
    rows = [("a", 0, 50.0, 5.0), ("a", 1, 50.0, 5.0), ("a", 2, 50.0, 5.0), ("a", 4, 41.0, 5.0), ("a", 5, 42.0, 5.0), ("a", 7, 44.0, None), (None, 1, 45.0, 5.0)]
    windows = spark.createDataFrame(rows, "sensor_id string, n int, t_avg double, h_avg double")
    windows = windows.selectExpr("sensor_id", "timestamp_seconds(30 * n) window_start", "t_avg", "h_avg")
    rules = [("1", "-999", "-999", "40", "", "9", None), ("2", "-999", "-999", "42", "60", "9", None)]
    routed = routed_rules(load_rules(spark.createDataFrame(rules, RULE_CELLS)))
    found = sensor_episodes(windows, routed)
    got = {(r.sensor_id, r.code, int(r.s), int(r.e), r.windows) for r in found.selectExpr("*", "unix_seconds(episode_start) s", "unix_seconds(episode_end) e").collect()}
    assert got == {("a", 9, 0, 120, 3), ("a", 9, 120, 210, 2), ("a", 9, 210, 270, 1), (None, 9, 30, 90, 1)}
    assert found.count() == 4
