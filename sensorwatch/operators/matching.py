"""Matching window means against threshold rules.

Every window is tested against every active rule and yields one row per
match, with no priority or deduplication.  The rule table is small and does
not grow with the readings, so it is broadcast once and the match is a
broadcast nested-loop join over the windows, which never shuffles the
windows.  Its size is checked first: beyond ``broadcast_limit`` bytes the
match becomes an equi-join on blocks of one measure's mean (a dyadic tiling
of each rule's range) followed by the exact test, so no side is broadcast
unchecked and no cross join is planned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions.rules import in_range, rule_matches
from sensorwatch.schemas import RULE_BOUND_COLUMNS

# Largest table that is broadcast, in bytes.
BROADCAST_LIMIT = 10 << 20


def table_bytes(rows: DataFrame) -> int:
    """About how many bytes the rows take in memory: 8 per column and list item, and all texts."""
    size = F.lit(8 * len(rows.columns))
    for name, kind in rows.dtypes:
        if kind == "string":
            size = size + F.coalesce(F.octet_length(name), F.lit(0))
        elif kind.startswith("array"):
            size = size + F.coalesce(8 * F.array_size(name), F.lit(0))
    return rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]


def broadcast_if_small(rows: DataFrame, broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``rows``, marked for broadcast if they take at most ``broadcast_limit`` bytes."""
    return F.broadcast(rows) if table_bytes(rows) <= broadcast_limit else rows


def range_filter(windows: DataFrame, column: str, lo: float | None, hi: float | None) -> DataFrame:
    """Windows whose mean ``column`` lies in ``[lo, hi]``; NULL means drop out."""
    return windows.where(in_range(F.col(column), F.lit(lo), F.lit(hi)))


def humidity_range_filter(windows: DataFrame, lo: float = 60, hi: float = 100) -> DataFrame:
    """Windows whose mean humidity lies in ``[lo, hi]``."""
    return range_filter(windows, "h_avg", lo, hi)


def temperature_range_filter(windows: DataFrame, lo: float = 30, hi: float = 300) -> DataFrame:
    """Windows whose mean temperature lies in ``[lo, hi]``."""
    return range_filter(windows, "t_avg", lo, hi)


def combined_range_filter(
    windows: DataFrame,
    humidity: tuple[float | None, float | None] = (55, 100),
    temperature: tuple[float | None, float | None] = (28, 300),
) -> DataFrame:
    """Windows where both means lie in their ranges, tested after aggregation."""
    return range_filter(range_filter(windows, "h_avg", *humidity), "t_avg", *temperature)


def match_rules(
    windows: DataFrame,
    rules: DataFrame,
    broadcast_limit: int = BROADCAST_LIMIT,
    rule_bytes: int | None = None,
) -> DataFrame:
    """One row per (window, active rule row) match.

    ``windows`` has ``t_avg`` and ``h_avg``; ``rules`` is the output of
    ``active_rules`` (any extra rule columns, such as ``topic``, are carried).
    ``rule_bytes``, their size, may be passed when the caller already knows it.
    """
    if rule_bytes is None:
        rule_bytes = table_bytes(rules)
    cond = rule_matches(F.col("t_avg"), F.col("h_avg"))
    if rule_bytes <= broadcast_limit:
        return windows.join(F.broadcast(rules), cond, "inner")
    return _banded_match(windows, rules)


def with_matches(
    windows: DataFrame,
    rules: DataFrame,
    broadcast_limit: int = BROADCAST_LIMIT,
    rule_bytes: int | None = None,
) -> DataFrame:
    """Every window once, with the ``rule`` numbers of all rules it matches in
    the list ``rules`` (NULL if there are none).

    Rules have whole numbers as bounds, so all means between the same two whole
    numbers match the same rules.  Each such pair of means is matched once for
    all its windows.
    """
    means = ["t_avg", "h_avg"]
    step = {m: (F.floor(m) + F.ceil(m)) / 2 for m in means}
    steps = windows.select(*[step[m].alias(m) for m in means]).distinct()
    found = match_rules(steps, rules, broadcast_limit, rule_bytes).groupBy(*means).agg(F.collect_list("rule").alias("rules"))
    found = broadcast_if_small(found.toDF("_t", "_h", "rules"), broadcast_limit)
    same = step["t_avg"].eqNullSafe(F.col("_t")) & step["h_avg"].eqNullSafe(F.col("_h"))
    return windows.join(found, same, "left").drop("_t", "_h")


#: What makes two alerts of a window the same; NULLs are equal.
CONDITION = ["topic", "code", "message"]


def alert_conditions(routed: DataFrame) -> DataFrame:
    """One row per alert condition (topic, code, message) of the routed rules.

    ``rules`` lists the bounds of its different rule rows.  The other columns
    are as in a rule and enclose them all: a window that matches one of the
    rules matches those too.
    """
    uses, bounds = ["uses_humidity", "uses_temperature"], RULE_BOUND_COLUMNS
    enclosing = [F.min(c).alias(c) for c in uses]
    for c in bounds:
        widest = F.min(c) if c.endswith("_min") else F.max(c)
        enclosing.append(F.when(F.count(c) == F.count(F.lit(1)), widest).alias(c))
    return routed.groupBy(*CONDITION).agg(*enclosing, F.collect_set(F.struct(*uses, *bounds)).alias("rules"))


def match_conditions(
    windows: DataFrame,
    routed: DataFrame,
    broadcast_limit: int = BROADCAST_LIMIT,
    rule_bytes: int | None = None,
) -> DataFrame:
    """One row per window and alert condition of which at least one rule matches.

    Each condition is tested once as a whole, so that no matches have to be
    compared with each other to find repeated ones.
    """
    if rule_bytes is None:
        rule_bytes = table_bytes(routed)
    matched = match_rules(windows, alert_conditions(routed), broadcast_limit, rule_bytes)
    by_a_rule = F.exists("rules", lambda rule: rule_matches(F.col("t_avg"), F.col("h_avg"), rule.getField))
    # tested behind a one-row generator, as the list would slow down the join of all pairs
    tested = matched.select("*", F.explode(F.array((F.size("rules") == 1) | by_a_rule)).alias("_matches"))
    return tested.where("_matches").select(*windows.columns, *CONDITION)


# Bands of the dyadic decomposition of the 32-bit integer range: a mean
# ``v`` with ``floor(v)`` in block ``b`` of level ``k`` has
# ``floor(floor(v) / 2**k) == b``.
LEVELS = 33
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _value_blocks(measure: str):
    """Every (level, block) holding ``floor(measure)``: one per level."""
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("_level")
    return level, F.floor(F.floor(F.col(measure)) / F.pow(F.lit(2.0), F.col("_level"))).cast("long")


def _range_blocks(lo_col: str, hi_col: str):
    """The at most two blocks per level that tile ``[floor(lo), hi]`` exactly.

    At level ``k`` the blocks inside the range are ``[a, b]``; those whose
    parent block is also inside belong to a higher level.  What is left is at
    most the first and the last block, and every integer of the range lies in
    exactly one chosen block.
    """
    lo = F.coalesce(F.col(lo_col), F.lit(INT_MIN)).cast("double")
    hi = F.coalesce(F.col(hi_col), F.lit(INT_MAX)).cast("double")
    size = F.pow(F.lit(2.0), F.col("_level"))
    a = F.ceil(lo / size)
    b = F.floor((hi + 1) / size) - 1
    pa = F.ceil(lo / (size * 2))
    pb = F.floor((hi + 1) / (size * 2)) - 1
    no_parent = pa > pb
    left = F.when((a <= b) & (no_parent | (a < pa * 2)), a)
    right = F.when((b >= a) & (b != a) & (no_parent | (b > pb * 2 + 1)), b)
    return F.filter(F.array(left.cast("long"), right.cast("long")), lambda x: x.isNotNull())


def _banded_side(windows: DataFrame, rules: DataFrame, measure: str, lo_col: str, hi_col: str):
    """Equi-join of windows and rules on blocks of one measure's mean,
    followed by the exact rule test."""
    level, block = _value_blocks(measure)
    keyed_windows = (
        windows.where(F.col(measure).isNotNull())
        .select("*", level)
        .withColumn("_block", block)
    )
    keyed_rules = (
        rules.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("_level"))
        .withColumn("_blocks", _range_blocks(lo_col, hi_col))
        .select("*", F.explode("_blocks").alias("_block"))
        .drop("_blocks")
    )
    joined = keyed_windows.join(keyed_rules, ["_level", "_block"], "inner").drop("_level", "_block")
    return joined.where(rule_matches(F.col("t_avg"), F.col("h_avg")))


def _banded_match(windows: DataFrame, rules: DataFrame) -> DataFrame:
    by_temperature = _banded_side(
        windows, rules.where("uses_temperature"), "t_avg", "temperature_min", "temperature_max"
    )
    by_humidity = _banded_side(
        windows, rules.where("NOT uses_temperature"), "h_avg", "humidity_min", "humidity_max"
    )
    return by_temperature.unionByName(by_humidity)
