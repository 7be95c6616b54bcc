"""Comparing two sets of building alerts: late readings, faulty readings, changed
rules, and the sensors that decide an alert.

Alerts are compared by condition (topic, code and message) and window.  A
condition travels as a small number; its texts are joined back at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.rules import rule_matches
from sensorwatch.operators.alert_analytics import CONDITION, numbered_conditions, with_condition
from sensorwatch.operators.matching import match_rules
from sensorwatch.operators.sensors import dedup_readings
from sensorwatch.operators.windows import WINDOW_SLIDE, sliding_windows, window_averages
from sensorwatch.schemas import RULE_BOUND_COLUMNS

WINDOW = ["window_start", "window_end"]
MEANS = ["t_avg", "h_avg"]
#: Values a building sensor can report, both ends included.
HUMIDITY_RANGE, TEMPERATURE_RANGE = (0, 100), (-40, 85)


def averages_in_time(readings: DataFrame, lateness_seconds: int) -> DataFrame:
    """Each window's means over all its readings, and as ``first_t_avg`` and
    ``first_h_avg`` over those recorded at most ``lateness_seconds`` after its end."""
    in_time = F.col("record_time") <= F.col("window_end") + F.make_dt_interval(secs=F.lit(lateness_seconds))
    timed = sliding_windows(readings.where(F.col("event_time").isNotNull()))
    return timed.groupBy(*WINDOW).agg(
        F.avg("temperature").alias("t_avg"),
        F.avg("humidity").alias("h_avg"),
        F.avg(F.when(in_time, F.col("temperature"))).alias("first_t_avg"),
        F.avg(F.when(in_time, F.col("humidity"))).alias("first_h_avg"),
    )


def plausible_readings(readings: DataFrame) -> DataFrame:
    """Readings without redeliveries, with impossible measures as NULL."""
    measures = {"humidity": HUMIDITY_RANGE, "temperature": TEMPERATURE_RANGE}
    return dedup_readings(readings).withColumns({c: F.when(F.col(c).between(*r), F.col(c)) for c, r in measures.items()})


def averages_raw_and_plausible(readings: DataFrame) -> DataFrame:
    """Each window's means over its plausible readings, and as ``first_t_avg``
    and ``first_h_avg`` over all of them."""
    raw = window_averages(readings).withColumnsRenamed({c: f"first_{c}" for c in MEANS})
    return raw.join(window_averages(plausible_readings(readings)), WINDOW, "full")


def compare_alerts(averages: DataFrame, routed: DataFrame) -> DataFrame:
    """Alerts that either pair of means gives, one row per condition and window.

    ``averages`` has ``t_avg``, ``h_avg``, ``first_t_avg`` and ``first_h_avg``
    per window.  Adds ``in_first`` and ``in_second``: whether the first pair
    and the second one match a rule of the condition.
    """
    conditions = numbered_conditions(routed)
    means = [f"first_{c}" for c in MEANS] + MEANS
    kept = F.struct("window_end", *means).alias("window_means")

    def side(second: bool, prefix: str) -> Column:
        return F.struct(F.lit(second).alias("second"), *[F.col(prefix + c).alias(c) for c in MEANS])

    both = averages.select("window_start", kept, F.explode(F.array(side(False, "first_"), side(True, ""))).alias("side"))
    matched = match_rules(both.select("window_start", "window_means", "side.*"), with_condition(routed, conditions))
    compared = matched.groupBy("condition", "window_start").agg(
        F.bool_or(~F.col("second")).alias("in_first"), F.bool_or("second").alias("in_second"), F.any_value("window_means").alias("w")
    )
    return compared.join(conditions, "condition").select("window_start", *CONDITION, "in_first", "in_second", "w.*")


def late_corrections(readings: DataFrame, routed: DataFrame, lateness_seconds: int = 10) -> DataFrame:
    """What late readings change in the live alerts: ``missed`` alerts, those
    to ``retract`` and those whose means have ``changed``."""
    compared = compare_alerts(averages_in_time(readings, lateness_seconds), routed)
    same = F.col("t_avg").eqNullSafe(F.col("first_t_avg")) & F.col("h_avg").eqNullSafe(F.col("first_h_avg"))
    correction = F.when(~F.col("in_first"), "missed").when(~F.col("in_second"), "retract").when(~same, "changed")
    return compared.withColumn("correction", correction).where("correction IS NOT NULL").select(
        *WINDOW,
        "code",
        "message",
        "topic",
        "correction",
        F.col("first_t_avg").alias("live_t_avg"),
        F.col("first_h_avg").alias("live_h_avg"),
        *MEANS,
    )


def audit(readings: DataFrame, routed: DataFrame) -> DataFrame:
    """Which alerts stand without redelivered and impossible readings:
    ``confirmed`` ones, ``false`` ones, and those such readings had ``hidden``."""
    compared = compare_alerts(averages_raw_and_plausible(readings), routed)
    verdict = F.when(~F.col("in_second"), "false").when(~F.col("in_first"), "hidden").otherwise("confirmed")
    return compared.select(
        *WINDOW,
        "code",
        "message",
        "topic",
        verdict.alias("verdict"),
        F.col("first_t_avg").alias("raw_t_avg"),
        F.col("first_h_avg").alias("raw_h_avg"),
        *MEANS,
    )


def in_force(window_start: Column) -> Column:
    """Whether a rule version applies to a window that begins then; NULL ends are open."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= window_start)
    return begun & (F.col("valid_to").isNull() | (window_start < F.col("valid_to")))


def rule_change_impact(averages: DataFrame, versions: DataFrame, present: DataFrame) -> DataFrame:
    """Windows that each alert condition flagged under the rules of the time
    and would flag under the ``present`` ones.

    Both are routed rules; ``versions`` has ``valid_from`` and ``valid_to``.
    All are matched in one pass over the windows.
    """
    rules = versions.withColumn("now", F.lit(False)).unionByName(present.withColumn("now", F.lit(True)), allowMissingColumns=True)
    conditions = numbered_conditions(rules)
    matched = match_rules(averages, with_condition(rules, conditions)).where(in_force(F.col("window_start")))
    windows = matched.groupBy("condition", "window_start").agg(F.bool_or(~F.col("now")).alias("then"), F.bool_or("now").alias("now"))
    counts = windows.groupBy("condition").agg(
        F.count_if("then").alias("windows_then"),
        F.count_if("now").alias("windows_now"),
        F.count_if(F.col("now") & ~F.col("then")).alias("gained"),
        F.count_if(F.col("then") & ~F.col("now")).alias("lost"),
    )
    return counts.join(conditions, "condition").select(*CONDITION, "windows_then", "windows_now", "gained", "lost")


def decisive_sensors(readings: DataFrame, routed: DataFrame) -> DataFrame:
    """Sensors without whose readings an alert's window would not have matched.

    Sums per sensor and window give the means without a sensor by subtraction.
    They are dealt by window once, where a window's totals are taken as well and
    both pairs of means meet the rules, so that only sensors that matter leave.
    Readings without a sensor id count in every mean and are never named.
    """
    conditions = numbered_conditions(routed)
    numbered = with_condition(routed, conditions)
    sums = {"t_sum": F.sum("temperature"), "t_n": F.count("temperature"), "h_sum": F.sum("humidity"), "h_n": F.count("humidity")}
    # readings between two window starts lie in the same windows
    timed = readings.where(F.col("event_time").isNotNull())
    slots = timed.withColumn("event_time", F.window("event_time", WINDOW_SLIDE)["start"]).groupBy("sensor_id", "event_time").agg(
        F.count(F.lit(1)).alias("readings"), *[F.coalesce(c, F.lit(0)).alias(name) for name, c in sums.items()]
    )
    by_window = sliding_windows(slots).repartition(*WINDOW)
    per_sensor = by_window.groupBy("sensor_id", *WINDOW).agg(*[F.sum(c).alias(c) for c in ["readings", *sums]])

    totals = {f"all_{name}": F.sum(name).over(Window.partitionBy(*WINDOW)) for name in sums}
    averages = {f"{m}_avg": F.try_divide(f"all_{m}_sum", f"all_{m}_n") for m in "th"}
    without = {f"{m}_avg_without": F.try_divide(F.col(f"all_{m}_sum") - F.col(f"{m}_sum"), F.col(f"all_{m}_n") - F.col(f"{m}_n")) for m in "th"}
    named = per_sensor.withColumns(totals).where("sensor_id IS NOT NULL").withColumns(averages | without)
    named = named.select(*WINDOW, "sensor_id", "readings", *MEANS, *without)
    means_without = [F.col(c) for c in without]
    missed = match_rules(named, numbered).where(~rule_matches(*means_without)).select("condition", *named.columns).distinct()

    # another rule of the same condition may still match
    bounds = F.struct(*RULE_BOUND_COLUMNS, "uses_humidity", "uses_temperature")
    ranges = numbered.groupBy("condition").agg(F.collect_set(bounds).alias("ranges"))
    still = F.exists("ranges", lambda rule: rule_matches(*means_without, rule.getField))
    decisive = missed.join(ranges, "condition").where(~still).join(conditions, "condition")
    return decisive.select(*WINDOW, "code", "message", "topic", "sensor_id", "readings", *MEANS, *without)
