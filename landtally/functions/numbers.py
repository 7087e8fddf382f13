"""Column expressions for years and measures. None raise on invalid input, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    btrim,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
)

from landtally.functions.labels import ASCII_SPACE

# Spark's casts also accept forms such as "2010d" and "0x1p3", so validate strings before casting.
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_YEAR_PATTERN = rf"\A{_DECIMAL_PATTERN}\z"
_VALUE_PATTERN = rf"\A(?:{_DECIMAL_PATTERN}|Inf|-Inf|NaN)\z"
_LENIENT_VALUE_PATTERN = rf"\A(?:{_DECIMAL_PATTERN}|(?i:[+-]?inf(?:inity)?|nan))\z"

_COMMON_YEARS = [str(year) for year in range(2000, 2101, 5)]


def to_year(text: Column, padding: str = ASCII_SPACE) -> Column:
    """Parse a decimal string as an int, truncating toward zero; null if invalid or out of range.

    Common years use a set lookup as a fast path that skips the trim and regex match.
    """
    trimmed = btrim(text, lit(padding))
    return when(text.isin(_COMMON_YEARS), text.cast("int")).when(
        trimmed.rlike(_YEAR_PATTERN), trimmed.try_cast("double").try_cast("int")
    )


def to_value(text: Column, any_spelling: bool = False) -> Column:
    """Parse a decimal string, ``Inf``, ``-Inf`` or ``NaN`` as a double; null if invalid.

    ``any_spelling`` also accepts variants from other tools, such as ``inf``, ``nan`` and
    ``Infinity``.
    """
    trimmed = btrim(text, lit(ASCII_SPACE))
    pattern = _LENIENT_VALUE_PATTERN if any_spelling else _VALUE_PATTERN
    return when(trimmed.rlike(pattern), text.try_cast("double"))


def rescale(value: Column, divisor: Column | float) -> Column:
    """Return ``value / divisor``, or null if the divisor is zero."""
    return try_divide(value, lit(divisor))


def is_finite(column: str = "value") -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    value = col(column)
    return value.isNotNull() & (F.abs(value) < float("inf"))


def finite_or_null(column: str = "value") -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(column), col(column))


def strict_sum(column: str = "value") -> Column:
    """Sum a group's values, returning null instead of a partial total if any value is null."""
    return when(count(column) == count("*"), F.sum(column))


def steady_mean(column: Column | str = "value") -> Column:
    """Average a group's values, avoiding floating-point error when they are all identical."""
    return when(F.min(column) == F.max(column), F.min(column)).otherwise(avg(column))


def magnitude(column: str = "value") -> Column:
    """Sum a group's absolute finite values as a report checksum, returning 0 if there are none."""
    return coalesce(F.sum(F.abs(finite_or_null(column))), lit(0.0))
