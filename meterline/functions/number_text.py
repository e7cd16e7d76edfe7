"""Validate and parse the numeric strings accepted as amounts.

Ignoring surrounding Unicode whitespace, a numeric string is an optional sign followed by ``inf``,
``infinity`` or ``nan`` (case-insensitive), or by a decimal with an optional exponent. Digits may be
from any script and separated by single underscores. This matches Python's ``float``. Spark's cast
differs in both directions: it accepts ``1d`` and ``0x1p3`` but rejects ``1_000`` and ``-nan``.
"""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, translate, when

_SPACE = r"\p{IsWhite_Space}"
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
_NUMBER = rf"(?i)\A{_SPACE}*+[+-]?(?:{_DECIMAL}|inf|infinity|nan){_SPACE}*+\z"
# Fast path: almost all amounts match this pattern and need no normalization.
_PLAIN_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


@cache
def _digit_translation_table() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(128, sys.maxunicode + 1))))
    return digits, "".join(str(int(digit)) for digit in digits)


def _normalize_digits(text: Column) -> Column:
    return translate(text, *_digit_translation_table())


def is_number(text: Column) -> Column:
    """Return whether the text is a valid numeric string (false for null)."""
    return text.isNotNull() & (
        text.rlike(_PLAIN_NUMBER) | _normalize_digits(text).rlike(_NUMBER)
    )


def to_number(text: Column) -> Column:
    """Parse a numeric string to the nearest double, or return null if it is invalid."""
    normalized = regexp_replace(
        _normalize_digits(text), rf"{_SPACE}|_|[+-](?=[nN])", ""
    )
    return (
        when(text.rlike(_PLAIN_NUMBER), text)
        .when(is_number(text), normalized)
        .try_cast("double")
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def shape(text: Column) -> Column:
    """Replace each run of ASCII digits with ``9`` and each run of ASCII letters with ``a``."""
    return regexp_replace(regexp_replace(text, "[A-Za-z]+", "a"), "[0-9]+", "9")
