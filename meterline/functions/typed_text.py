"""Parse and format typed values in their canonical CSV representation.

Spark's casts are lenient: they trim whitespace and accept ``1e3`` as a decimal and ``2023`` as a
timestamp. Text must therefore match a type-specific pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    get,
    instr,
    length,
    lit,
    overlay,
    printf,
    repeat,
    replace,
    rpad,
    rtrim,
    sequence,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

_INTEGER = r"-?[0-9]++"
_DECIMAL = rf"{_INTEGER}(?:\.[0-9]++)?"
_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
_PATTERNS_BY_TYPE = {
    LongType: _INTEGER,
    IntegerType: _INTEGER,
    DecimalType: _DECIMAL,
    DoubleType: f"{_DECIMAL}|NaN",
    TimestampNTZType: _TIME,
}
_MAX_DOUBLE_DIGITS = 17


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as the given type, returning null if it is empty, malformed or out of range.

    Decimals are rounded to their scale (ties away from zero) before the overflow check.
    """
    if isinstance(data_type, StringType):
        return when(text != "", text)
    value = when(
        text.rlike(rf"\A(?:{_PATTERNS_BY_TYPE[type(data_type)]})\z"),
        text.try_cast(data_type),
    )
    if isinstance(data_type, DoubleType):
        return when(F.abs(value) != float("inf"), value)
    return value


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value as text: timestamps with microseconds, numbers without an exponent."""
    if isinstance(data_type, DoubleType):
        return _shortest_plain_decimal(value)
    text = value.cast("string")
    if isinstance(data_type, TimestampNTZType):
        dot_position = instr(text, ".")
        with_zero_fraction = concat(text, lit(".000000"))
        return when(dot_position == 0, with_zero_fraction).otherwise(
            rpad(text, dot_position + 6, "0")
        )
    return text


def _shortest_plain_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal that round-trips: ``0.3``, ``12``, ``0.00001``.

    The JVM's default formatting works for typical values. For others it uses scientific notation
    and may emit an extra digit, so each precision is tried to find the shortest.
    """
    text = number.cast("string")
    use_default_format = ~text.contains("E") & (length(text) < _MAX_DOUBLE_DIGITS)
    candidates = transform(
        sequence(lit(0), lit(_MAX_DOUBLE_DIGITS - 1)),
        lambda precision: printf(format_string("%%.%de", precision), F.abs(number)),
    )
    lossless = F.filter(
        candidates, lambda candidate: candidate.try_cast("double") == F.abs(number)
    )
    magnitude = get(transform(F.slice(lossless, 1, 1), _expand_scientific_notation), 0)
    return (
        when(number == 0, "0")
        .when(use_default_format, rtrim(rtrim(text, lit("0")), lit(".")))
        .otherwise(concat(when(number < 0, "-").otherwise(""), magnitude))
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert to plain notation, e.g. ``1.25e+03`` to ``1250`` and ``1.25e-03`` to ``0.00125``."""
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    integer_length = substring_index(scientific, "e", -1).try_cast("int") + 1
    return (
        when(
            integer_length <= 0,
            concat(lit("0."), repeat(lit("0"), -integer_length), digits),
        )
        .when(integer_length >= length(digits), rpad(digits, integer_length, "0"))
        .otherwise(overlay(digits, lit("."), integer_length + 1, lit(0)))
    )
