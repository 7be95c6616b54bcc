"""Approximate per-hour statistics against exact answers."""

from collections import defaultdict

import pytest

from sensorwatch.plans import analytics, alerting
from sensorwatch.plans.analytics_sql import DISTINCT_SENSORS_BY_SPAN_SQL
from tests.compare import duck_frame


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_sensors_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    readings = alerting.parse_reading_json(spark, tables).where("sensor_id IS NOT NULL AND event_time IS NOT NULL")
    exact = defaultdict(set)
    for r in readings.select("sensor_id", "event_time").collect():
        exact[r.event_time.replace(minute=0, second=0, microsecond=0)].add(r.sensor_id)
    got = {r.hour: r.sensors_estimate for r in analytics.approx_distinct_sensors_hourly(spark, tables).collect()}
    assert set(got) == set(exact)
    for hour, ids in exact.items():
        assert abs(got[hour] - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_sensors_of_every_span_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = {(str(r.first_day)[:10], str(r.last_day)[:10]): r.sensors_estimate for r in duck_frame(DISTINCT_SENSORS_BY_SPAN_SQL, tables).itertuples()}
    got = {(str(r.first_day), str(r.last_day)): r.sensors_estimate for r in analytics.distinct_sensors_by_span(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[span] - n) <= 0.05 * n for span, n in exact.items())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, request, folder):
    tables = request.getfixturevalue(folder)
    readings = alerting.parse_reading_json(spark, tables).where("event_time IS NOT NULL AND temperature IS NOT NULL")
    values = defaultdict(list)
    for r in readings.select("event_time", "temperature").collect():
        values[r.event_time.replace(minute=0, second=0, microsecond=0)].append(r.temperature)
    rows = analytics.approx_temperature_quantiles_hourly(spark, tables).collect()
    assert {r.hour for r in rows} == set(values)
    for r in rows:
        temps = values[r.hour]
        n = len(temps)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in temps
            assert sum(t < v for t in temps) <= (q + 0.01) * n
            assert sum(t <= v for t in temps) >= (q - 0.01) * n
