"""Typing and interpretation of threshold rules.

A rule constrains mean humidity, mean temperature or both, each by an
inclusive range.  ``-999`` or a blank cell leaves that side of the range open;
a measure is constrained if either of its bounds is set.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.schemas import (
    HUMIDITY_TOPIC,
    RULE_BOUND_COLUMNS,
    RULE_INT_COLUMNS,
    TEMPERATURE_TOPIC,
    UNSET,
    topic_name,
)

# An optional minus sign and ASCII digits, nothing else (no white space).
INTEGER_TEXT = r"\A-?[0-9]+\z"


def is_integer_text(cell: Column) -> Column:
    """True if the text is an integer within 32-bit range."""
    return cell.rlike(INTEGER_TEXT) & cell.try_cast("int").isNotNull()


def strict_int(cell: Column) -> Column:
    """Text cell to INT, or NULL unless it is a 32-bit integer as plain digits."""
    return F.when(cell.rlike(INTEGER_TEXT), cell.try_cast("int"))


def type_rules(cells: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rules typed from their text cells; a cell that is not an integer is NULL.
    Columns in ``keep`` come first, unchanged."""
    return cells.select(
        *keep,
        *[strict_int(F.col(c).cast("string")).alias(c) for c in RULE_INT_COLUMNS],
        F.col("message").cast("string").alias("message"),
    )


def fill_bounds(rules: DataFrame) -> DataFrame:
    """A NULL bound becomes the unset sentinel -999; other columns unchanged."""
    return rules.select(
        *[
            F.coalesce(F.col(c), F.lit(UNSET)).alias(c) if c in RULE_BOUND_COLUMNS else F.col(c)
            for c in rules.columns
        ]
    )


def _bound(name: str) -> Column:
    return F.nullif(F.col(name), F.lit(UNSET))


def active_rules(rules: DataFrame) -> DataFrame:
    """Rules that constrain at least one measure, with unset bounds as NULL.

    Adds ``uses_humidity`` and ``uses_temperature``.  A min above its max is
    kept; it simply never matches.
    """
    opened = rules.select(*[_bound(c).alias(c) if c in RULE_BOUND_COLUMNS else F.col(c) for c in rules.columns])
    flagged = opened.withColumns(
        {
            "uses_humidity": F.col("humidity_min").isNotNull() | F.col("humidity_max").isNotNull(),
            "uses_temperature": F.col("temperature_min").isNotNull()
            | F.col("temperature_max").isNotNull(),
        }
    )
    return flagged.where(F.col("uses_humidity") | F.col("uses_temperature"))


def alert_topic(uses_temperature: Column, prefix: str | None) -> Column:
    """Temperature topic for rules on temperature (alone or with humidity),
    humidity topic otherwise."""
    return F.when(uses_temperature, F.lit(topic_name(prefix, TEMPERATURE_TOPIC))).otherwise(
        F.lit(topic_name(prefix, HUMIDITY_TOPIC))
    )


def route_rules(active: DataFrame, prefix: str | None) -> DataFrame:
    """Active rules with the topic their alerts go to."""
    return active.withColumn("topic", alert_topic(F.col("uses_temperature"), prefix))


def in_range(value: Column, lo: Column, hi: Column) -> Column:
    """``lo <= value <= hi`` where a NULL bound is open; a NULL value fails."""
    return value.isNotNull() & (lo.isNull() | (value >= lo)) & (hi.isNull() | (value <= hi))


def rule_matches(t_avg: Column, h_avg: Column, cell: Callable[[str], Column] = F.col) -> Column:
    """Whether a window's means match an active rule; ``cell`` gives the rule's
    columns by name."""
    humidity_ok = ~cell("uses_humidity") | in_range(h_avg, cell("humidity_min"), cell("humidity_max"))
    temperature_ok = ~cell("uses_temperature") | in_range(t_avg, cell("temperature_min"), cell("temperature_max"))
    return humidity_ok & temperature_ok
