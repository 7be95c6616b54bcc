"""The alert job: records to window means to matched, routed alerts.

``records -> parse_readings -> window_averages -> match_rules -> alerts`` is
one logical plan.  Each step maps DataFrames to a DataFrame and starts
nothing, so the same chain serves a batch table and a stream.
"""

from pyspark.sql import DataFrame

from sensorwatch.functions.alerts import emit_time
from sensorwatch.functions.readings import parse_readings
from sensorwatch.functions.rules import active_rules, route_rules
from sensorwatch.operators.matching import BROADCAST_LIMIT, match_rules
from sensorwatch.operators.windows import WINDOW_SIZE, WINDOW_SLIDE, window_averages

DEFAULT_PREFIX = "bms"
ALERT_COLUMNS = ["window_start", "window_end", "t_avg", "h_avg", "code", "message", "topic"]


def routed_rules(rules: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Active rules (bounds filled with -999 beforehand) with their topic."""
    return route_rules(active_rules(rules), prefix)


def alerts_from_averages(
    averages: DataFrame,
    rules: DataFrame,
    prefix: str | None = DEFAULT_PREFIX,
    broadcast_limit: int = BROADCAST_LIMIT,
    rule_bytes: int | None = None,
) -> DataFrame:
    """One alert per window and matching rule row, routed to its topic."""
    keys = averages.columns[: averages.columns.index("window_start")]
    matched = match_rules(averages, routed_rules(rules, prefix), broadcast_limit, rule_bytes)
    return matched.select(*keys, *ALERT_COLUMNS)


def sensor_alerts(
    records: DataFrame,
    rules: DataFrame,
    prefix: str | None = DEFAULT_PREFIX,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    lateness: str | None = None,
    broadcast_limit: int = BROADCAST_LIMIT,
    rule_bytes: int | None = None,
) -> DataFrame:
    """Alerts of all sensors together from reading records and typed rules."""
    averages = window_averages(parse_readings(records), size, slide, lateness)
    return alerts_from_averages(averages, rules, prefix, broadcast_limit, rule_bytes)


def readings_alerts(
    readings: DataFrame,
    rules: DataFrame,
    prefix: str | None = DEFAULT_PREFIX,
    keys: tuple[str, ...] = (),
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Alerts from typed readings, optionally per ``keys`` (e.g. per sensor)."""
    averages = window_averages(readings, size, slide, keys=keys)
    return alerts_from_averages(averages, rules, prefix)


def with_emit_time(alerts: DataFrame, now=None) -> DataFrame:
    """Alerts stamped with processing time, or with a fixed clock."""
    return alerts.withColumn("emitted_at", emit_time(now))
