"""Typed access to JSON values parsed as VARIANT.

A payload is parsed once with ``from_json`` into VARIANT fields; these helpers
then keep a field only if its JSON type is the one the schema intends.  This
keeps the distinction between ``3`` and ``"3"`` that a typed parse would blur.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_KINDS = ["FLOAT", "DOUBLE"]


def json_kind(value: Column) -> Column:
    """JSON type name of a VARIANT value (``STRING``, ``BIGINT``, ``VOID`` ...)."""
    return F.schema_of_variant(value)


def _is_number(kind: Column) -> Column:
    return kind.isin(_INTEGER_KINDS + _FLOAT_KINDS) | kind.startswith("DECIMAL")


def json_int(value: Column) -> Column:
    """A JSON integer within 32-bit range as INT, else NULL."""
    kind = json_kind(value)
    return F.when(kind.isin(_INTEGER_KINDS), F.try_variant_get(value, "$", "int"))


def json_double(value: Column) -> Column:
    """A JSON number (NaN included) as DOUBLE, else NULL."""
    return F.when(_is_number(json_kind(value)), value.cast("double"))


def json_text(value: Column) -> Column:
    """A JSON string's text unchanged, else NULL."""
    return F.when(json_kind(value) == "STRING", value.cast("string"))


def json_text_or_number(value: Column, text: Column, field: str) -> Column:
    """A JSON string's text, or a number's text as written; other JSON types give NULL.

    ``value`` is the ``field`` of the JSON object in ``text``.  Integers are
    written in one way only; other numbers are read off the text, where a
    nested object may have a field of the same name but another value.
    """
    kind = json_kind(value)
    found = F.regexp_extract_all(text, F.lit(rf'(?<!\\)"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(found, lambda number: number.try_cast("double") == value.cast("double"))
    written = F.coalesce(F.get(same, F.lit(0)), F.lit(""))
    plain = (kind == "STRING") | kind.isin(_INTEGER_KINDS)
    number = F.when(written != "", written).otherwise(value.cast("string"))
    return F.when(plain, value.cast("string")).when(_is_number(kind), number)


#: Options under which only standard JSON strings count.
STRICT_JSON = {"allowSingleQuotes": "false"}


def whole_json(text: Column) -> Column:
    """``text`` if it is one JSON value and nothing else, else NULL.

    Spark's JSON functions stop after the first value.  An object whose only
    closing brace ends the text cannot have anything behind it; any other
    text must still be one value when it is put into an array.
    """
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<variant>", STRICT_JSON)
    return F.when(text.rlike(r"^[^}]*\}\s*$") | (F.size(in_array) == 2), text)


def json_present(value: Column) -> Column:
    """True if the field exists and is not JSON ``null``."""
    return value.isNotNull() & (json_kind(value) != "VOID")


def parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """``df`` with ``parsed`` (e.g. a ``from_json``) computed once as column ``name``.

    The parse sits in a one-row generator, which filters cannot be pushed
    below; a filter on a parsed field therefore reads the parsed column
    instead of parsing the text a second time.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))
