"""The banded rule match (used beyond the broadcast limit) against the
broadcast match, on random windows and rules with open and inverted ranges."""

import random

from sensorwatch.functions.rules import active_rules
from sensorwatch.operators.matching import CONDITION, match_conditions, match_rules, table_bytes
from sensorwatch.pipeline import routed_rules
from sensorwatch.sources.rules import load_rules
from tests.records import RULE_CELLS


def _bound(rng):
    return rng.choice(["-999", "", str(rng.randint(-60, 120)), str(rng.randint(-2**31, 2**31 - 1))])


def test_banded_match_equals_broadcast(spark):
    rng = random.Random(7)
    rules = [
        (str(i), _bound(rng), _bound(rng), _bound(rng), _bound(rng), str(i), f"rule {i}")
        for i in range(300)
    ]
    rules.append(rules[0])
    means = [rng.choice([None, rng.uniform(-50, 130), float(rng.randint(-50, 130))]) for _ in range(400)]
    windows = spark.createDataFrame(
        [(i, means[i], means[-i - 1]) for i in range(400)], "w int, t_avg double, h_avg double"
    )
    active = active_rules(load_rules(spark.createDataFrame(rules, RULE_CELLS)))
    broadcast = match_rules(windows, active).select("w", "id")
    banded = match_rules(windows, active, broadcast_limit=0).select("w", "id")
    a = sorted(tuple(r) for r in broadcast.collect())
    b = sorted(tuple(r) for r in banded.collect())
    assert len(a) > 1000
    assert a == b


def test_conditions_match_once(spark):
    rng = random.Random(11)
    rules = [
        (str(i), _bound(rng), _bound(rng), _bound(rng), _bound(rng), str(i % 40), rng.choice(["warm", None])) for i in range(300)
    ]
    rules += rules[:50]
    windows = spark.createDataFrame(
        [(i, rng.choice([None, rng.uniform(-50, 130)]), float(rng.randint(-50, 130))) for i in range(200)], "w int, t_avg double, h_avg double"
    )
    routed = routed_rules(load_rules(spark.createDataFrame(rules, RULE_CELLS)))
    wanted = match_rules(windows, routed).select("w", *CONDITION).distinct()
    assert wanted.count() > 1000
    for limit in (10 << 20, 0):
        found = match_conditions(windows, routed, limit).select("w", *CONDITION)
        assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))


def test_long_texts_count_towards_the_broadcast_limit(spark):
    rows = spark.createDataFrame([(1, "é" * 500), (2, None)], "id int, message string")
    assert table_bytes(rows) == 2 * 16 + 1000
    assert table_bytes(rows.where("false")) == 0
