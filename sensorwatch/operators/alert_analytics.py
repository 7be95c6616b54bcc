"""Analytics over alerts: daily counts, episodes, emit lag, rule hit rates and
captured alerts that disagree with the rule routing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.functions.time import seconds_between, utc_date
from sensorwatch.operators.matching import CONDITION, broadcast_if_small, match_conditions, match_rules
from sensorwatch.session import checkpoint_root

WINDOW_SLIDE_SECONDS = 30
WINDOW_SIZE_SECONDS = 60


def daily_counts(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct windows per topic, code and UTC day."""
    return alerts.groupBy("topic", "code", utc_date(F.col("window_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("window_start").alias("windows")
    )


def subtotals(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct windows at every level of topic, code and UTC day.

    ``by_topic``, ``by_code`` and ``by_day`` say what a row's level groups by;
    the columns it does not group by are NULL.  Alerts are first counted per
    window, so that the eight levels are made from far fewer rows.
    """
    levels = ["topic", "code", "day"]
    per_window = alerts.groupBy("topic", "code", "window_start").agg(F.count(F.lit(1)).alias("n"))
    cube = per_window.withColumn("day", utc_date(F.col("window_start"))).cube(*levels).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in levels], F.sum("n").alias("alerts"), F.count_distinct("window_start").alias("windows")
    )
    return cube.select(*[f"by_{c}" for c in levels], *levels, "alerts", "windows")


def episodes(
    alerts: DataFrame,
    slide_seconds: int = WINDOW_SLIDE_SECONDS,
    size_seconds: int = WINDOW_SIZE_SECONDS,
    keys: tuple[str, ...] = ("topic", "code", "message"),
) -> DataFrame:
    """Runs of windows ``slide_seconds`` apart per ``keys`` (an alert
    condition, optionally with a sensor).

    Repeated windows share a rank and do no harm.  Starts exactly one slide apart
    share ``start / slide - rank``, which names the episode.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("window_start")
    step = F.unix_seconds(F.col("window_start")) / F.lit(slide_seconds)
    tagged = alerts.select(*keys, "window_start").withColumn("_episode", step - F.dense_rank().over(w))
    grouped = tagged.groupBy(*keys, "_episode").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_start").alias("_last"),
    )
    return grouped.select(*keys, *_episode(slide_seconds, size_seconds))


def _episode(slide_seconds: int = WINDOW_SLIDE_SECONDS, size_seconds: int = WINDOW_SIZE_SECONDS) -> list[Column]:
    """Start, end and length of the episode from window ``episode_start`` to window ``_last``."""
    between = F.unix_seconds(F.col("_last")) - F.unix_seconds(F.col("episode_start"))
    windows = (between / F.lit(slide_seconds) + 1).cast("long").alias("windows")
    end = F.timestamp_seconds(F.unix_seconds(F.col("_last")) + size_seconds)
    return [F.col("episode_start"), end.alias("episode_end"), windows]


def numbered_conditions(routed: DataFrame) -> DataFrame:
    """Distinct alert conditions (topic, code, message) of the routed rules,
    each with a number ``condition``.

    Every task numbers its own conditions; the result is checkpointed, so the
    numbers stay the same wherever it is used.
    """
    checkpoint_root(routed.sparkSession)
    conditions = routed.select(*CONDITION).distinct()
    return conditions.withColumn("condition", F.monotonically_increasing_id()).checkpoint()


def with_condition(routed: DataFrame, conditions: DataFrame) -> DataFrame:
    """Routed rules with their condition number; NULL codes and messages match."""
    numbers = conditions.select(*[F.col(c).alias(f"_n_{c}") for c in CONDITION], "condition")
    same = [F.col(c).eqNullSafe(F.col(f"_n_{c}")) for c in CONDITION]
    joined = routed.join(numbers, same, "inner")
    return joined.drop(*[f"_n_{c}" for c in CONDITION])


def condition_episodes(
    matched: DataFrame, conditions: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Episodes of matches that carry a condition number, per ``by`` columns;
    the condition's topic, code and message are joined back at the end so
    the long texts never travel through the shuffles."""
    runs = episodes(matched, keys=(*by, "condition"))
    named = runs.join(broadcast_if_small(conditions), "condition", "inner")
    return named.select(*by, *CONDITION, "episode_start", "episode_end", "windows")


def sensor_episodes(averages: DataFrame, routed: DataFrame) -> DataFrame:
    """Episodes per sensor and alert condition, from each sensor's window means.

    Consecutive windows of a sensor that all have the same means, as those
    around a lone reading do, match a condition all or not at all: the run of
    windows is the episode.  Only alerts of other windows are sorted to find
    which follow each other.  The windows are checkpointed, so the readings
    behind them are read once.
    """
    checkpoint_root(averages.sparkSession)
    of_sensor = Window.partitionBy("sensor_id").orderBy("window_start")
    step = F.unix_seconds(F.col("window_start")) / F.lit(WINDOW_SLIDE_SECONDS)
    run, means = Window.partitionBy("sensor_id", "_run"), F.struct("t_avg", "h_avg")
    runs = averages.withColumn("_run", step - F.row_number().over(of_sensor)).select(
        "sensor_id", "window_start", "t_avg", "h_avg",
        F.min("window_start").over(run).alias("episode_start"),
        F.max("window_start").over(run).alias("_last"),
        (F.min(means).over(run) == F.max(means).over(run)).alias("_steady"),
    )
    runs = runs.where("NOT _steady OR window_start = episode_start").checkpoint()

    steady = match_conditions(runs.where("_steady"), routed).select("sensor_id", *CONDITION, *_episode())
    conditions = numbered_conditions(routed)
    matched = match_rules(runs.where("NOT _steady"), with_condition(routed, conditions))
    return steady.union(condition_episodes(matched, conditions, ("sensor_id",)))


def emit_lag(decoded: DataFrame) -> DataFrame:
    """Seconds from window end to emission, per alert topic and code."""
    timed = decoded.where(F.col("window_end").isNotNull() & F.col("emitted_at").isNotNull())
    lag = seconds_between(F.col("emitted_at"), F.col("window_end"))
    return timed.withColumn("lag", lag).groupBy("topic", "code").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("mean_lag"),
    )


def rule_hit_rates(averages: DataFrame, routed: DataFrame) -> DataFrame:
    """For each (code, message, topic) of the routed active rules: distinct
    windows matching at least one of its rule rows, and their share of all
    windows.  Conditions without a match report 0.  The window means are
    checkpointed first, so the readings behind them are read once, and
    matches are counted by condition number, not by rule text."""
    checkpoint_root(averages.sparkSession)
    averages = averages.checkpoint(eager=True)
    conditions = numbered_conditions(routed)
    matched = match_rules(averages, with_condition(routed, conditions))
    hits = matched.select("condition", "window_start").distinct().groupBy("condition").agg(
        F.count(F.lit(1)).alias("matched")
    )
    total = averages.select(F.count(F.lit(1))).scalar()
    joined = conditions.join(hits, "condition", "left").select(
        *CONDITION, F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched")
    )
    return joined.select("code", "message", "topic", "matched", F.try_divide(F.col("matched"), F.lit(total)).alias("share"))


def topic_mismatches(decoded: DataFrame, routed: DataFrame) -> DataFrame:
    """Captured alerts whose (code, message, topic) matches no active rule row.

    ``reason`` is ``unknown_rule`` when no active rule has that code and
    message, else ``wrong_topic``.
    """
    alerts = decoded.where(F.col("code").isNotNull())
    rules = routed.select(
        F.col("code").alias("r_code"), F.col("message").alias("r_message"), F.col("topic").alias("r_topic")
    ).distinct()
    same_rule = (F.col("code") == F.col("r_code")) & F.col("message").eqNullSafe(F.col("r_message"))
    routed_right = alerts.join(rules, same_rule & (F.col("topic") == F.col("r_topic")), "left_anti")
    known = rules.select("r_code", "r_message").distinct()
    labelled = routed_right.join(known, same_rule, "left").select(
        "topic",
        "partition",
        "offset",
        "code",
        "message",
        F.when(F.col("r_code").isNull(), F.lit("unknown_rule")).otherwise(F.lit("wrong_topic")).alias("reason"),
    )
    return labelled
