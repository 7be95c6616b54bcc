"""Plan shapes: one read and one parse of the records, rules broadcast, no
Python in any job, no cross product."""

import re

import pytest

from sensorwatch.plans import alerting, analytics


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _parses_payload_once(plan):
    """One parse into fields; the only other one checks texts with several closing braces."""
    return plan.count("from_json(StructField") <= 1 and plan.count("from_json(ArrayType") <= 1 and plan.count("from_json") <= 2


def test_alert_job_plan(spark, sf001):
    plan = _plan(alerting.building_alerts_batch(spark, sf001))
    assert plan.count("sensor_records.parquet") == 1
    assert "from_json" in plan and _parses_payload_once(plan)
    assert "BroadcastNestedLoopJoin" in plan and "BroadcastExchange" in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "CartesianProduct" not in plan


def test_alerts_with_prior_readings_are_not_compared(spark, sf001):
    plan = _plan(analytics.sensor_alert_prior_readings(spark, sf001))
    after_match = plan[: plan.index("BroadcastNestedLoopJoin")]
    assert "Aggregate" not in after_match and "Exchange" not in after_match


def test_readings_scan_is_pruned(spark, sf001):
    plan = _plan(alerting.window_averages(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in plan


@pytest.mark.parametrize(
    "job",
    [
        (alerting, "sensor_window_alerts"),
        (analytics, "stuck_sensors"),
        (analytics, "sensor_activity_sessions"),
        (analytics, "silent_sensors"),
        (analytics, "bad_payload_quarantine"),
        (analytics, "heavy_hitter_sensors"),
    ],
)
def test_no_python_and_one_parse(spark, sf001, job):
    module, name = job
    plan = _plan(getattr(module, name)(spark, sf001))
    for python in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python not in plan
    assert _parses_payload_once(plan)
    assert "CartesianProduct" not in plan
