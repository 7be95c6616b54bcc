"""Text forms of numbers for human-readable alert lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_text(x: Column) -> Column:
    """Shortest round-trip text of a double, always with a decimal point or an
    exponent, as a Python program prints a float: ``40.0``, ``2147483648.0``,
    ``0.0001``, ``1e-05``, ``1e+16``, ``nan``, ``inf``.

    Spark writes doubles as Java does (``2.147483648E9``); the Java digits are
    kept and only the layout is changed, so no precision is lost.
    """
    s = x.cast("string")
    sign = F.regexp_extract(s, r"^(-?)", 1)
    lead = F.regexp_extract(s, r"^-?([0-9])\.", 1)
    frac = F.regexp_replace(F.regexp_extract(s, r"\.([0-9]+)E", 1), "0+$", "")
    digits = F.concat(lead, frac)
    n = F.length(digits)
    e = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    positive = F.when(
        n <= e + 1, F.concat(digits, F.repeat(F.lit("0"), e + 1 - n), F.lit(".0"))
    ).otherwise(F.concat(F.substr(digits, F.lit(1), e + 1), F.lit("."), F.substr(digits, e + 2)))
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    exponent = F.concat(
        lead,
        F.when(F.length(frac) > 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.lit("e"),
        F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(e).cast("string"), 2, "0"),
    )
    scientific = F.concat(
        sign,
        F.when((e >= 0) & (e < 16), positive)
        .when((e < 0) & (e >= -4), negative)
        .otherwise(exponent),
    )
    plain = F.regexp_replace(s, r"(\.[0-9]*?[0-9])0+$", "$1")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(s.contains("E"), scientific)
        .otherwise(plain)
    )


def null_text(value: Column) -> Column:
    """The value as text, or ``null`` when it is NULL."""
    return F.coalesce(value.cast("string"), F.lit("null"))
