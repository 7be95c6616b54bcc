"""Jobs that compare alert sets: against their SQL and on small worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorwatch.functions.readings import parse_readings
from sensorwatch.operators import alert_comparison
from sensorwatch.pipeline import routed_rules
from sensorwatch.plans import alert_comparison_sql, analytics, streams
from sensorwatch.plans.alerting_sql import SENSOR_WINDOW_ALERTS_SQL
from sensorwatch.sources.rules import load_rules
from tests.records import RULE_CELLS, SAMPLE_RULES, T0, reading_value, records_frame

JOBS = [
    "building_alerts_dated_rules",
    "rule_change_impact",
    "late_alert_corrections",
    "false_alert_audit",
    "alert_decisive_sensors",
]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, same_as_sql, request, job, folder):
    tables = request.getfixturevalue(folder)
    same_as_sql(getattr(analytics, job)(spark, tables), getattr(alert_comparison_sql, job.upper() + "_SQL"), tables)


def test_sensor_stream_ends_like_the_batch_job(spark, same_as_sql, odd):
    same_as_sql(streams.sensor_window_alerts_stream(spark, odd), SENSOR_WINDOW_ALERTS_SQL, odd)


@pytest.fixture
def routed(spark):
    return routed_rules(load_rules(spark.createDataFrame(SAMPLE_RULES, RULE_CELLS)))


def _at(seconds):
    return dt.datetime.fromtimestamp(T0 + seconds, dt.timezone.utc)


def _starts(rows, *columns):
    return {(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) - T0, *[r[c] for c in columns]) for r in rows}


def test_late_reading_takes_an_alert_back(spark, routed):
    readings = parse_readings(records_frame(spark, [reading_value(5, 44, 50), reading_value(10, 20, 50)]))
    # the second reading arrives 45 s after the start: late for the window that ended at 30 s only
    late = readings.withColumn("record_time", F.when(F.col("offset") == 1, F.lit(_at(45))).otherwise(F.lit(_at(5))))
    rows = alert_comparison.late_corrections(late, routed).collect()
    assert _starts(rows, "correction", "live_t_avg", "t_avg") == {(-30, "retract", 44.0, 32.0)}


def test_impossible_reading_is_the_cause(spark, routed):
    values = [reading_value(5, 120, 50, 1), reading_value(6, 35, 50, 2), reading_value(7, 35, 50, 3)]
    readings = parse_readings(records_frame(spark, values))
    assert _starts(alert_comparison.audit(readings, routed).collect(), "verdict", "t_avg") == {(-30, "false", 35.0), (0, "false", 35.0)}
    decisive = alert_comparison.decisive_sensors(readings, routed).collect()
    assert _starts(decisive, "sensor_id", "t_avg_without") == {(-30, "1", 35.0), (0, "1", 35.0)}


def test_sensor_is_not_decisive_if_another_rule_of_the_alert_matches(spark):
    values = [reading_value(5, 50, 50, 1), reading_value(6, 34, 50, 2), reading_value(7, 42, None, None), reading_value(8, None, 50, 3)]
    readings = parse_readings(records_frame(spark, values))
    hot, warm = ("1", "", "", "40", "45", "7", "Warm"), ("2", "", "", "30", "39", "7", "Warm")  # without sensor 1 the mean is 38
    for rules, wanted in (([hot, hot], {(s, x, m) for s in (-30, 0) for x, m in (("1", 38.0), ("2", 46.0))}), ([hot, warm], {(-30, "2", 46.0), (0, "2", 46.0)})):
        rows = alert_comparison.decisive_sensors(readings, routed_rules(load_rules(spark.createDataFrame(rules, RULE_CELLS)))).collect()
        assert len(rows) == len(wanted) and _starts(rows, "sensor_id", "t_avg_without") == wanted


def test_decisive_sensors_read_and_deal_readings_once(spark, sf001):
    plan = analytics.alert_decisive_sensors(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("sensor_records.parquet") == 1
    assert plan.count("Exchange hashpartitioning(window_start") == 1


def test_nothing_to_compare(spark, routed):
    readings = parse_readings(records_frame(spark, []))
    assert alert_comparison.audit(readings, routed).isEmpty()
    assert alert_comparison.late_corrections(readings, routed).isEmpty()
    assert alert_comparison.decisive_sensors(readings, routed).isEmpty()
