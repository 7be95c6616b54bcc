"""Loading the threshold rules.

Rules come either from the rule CSV file (header, quoted text, the declared
rule schema) or from a table of its cells as text.  Both are typed the same
way: a cell is an integer only if it is an optional minus sign and digits
within 32-bit range, otherwise NULL, and the row is kept.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorwatch.functions.rules import fill_bounds, type_rules
from sensorwatch.schemas import RULE_TEXT_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
}


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rule file typed by the declared schema; bad cells read as NULL.

    Cells are read as text first and typed strictly, so ``' 31 '``, ``4.5``
    or ``2147483648`` become NULL instead of being trimmed, truncated or
    wrapped.  No -999 fill happens here.
    """
    cells = spark.read.schema(RULE_TEXT_SCHEMA).options(**CSV_OPTIONS).csv(path)
    return type_rules(cells)


def load_rules(cells: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rules from their text cells, blank bounds filled with -999;
    columns in ``keep`` come first, unchanged."""
    return fill_bounds(type_rules(cells, keep))
