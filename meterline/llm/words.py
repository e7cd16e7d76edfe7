"""Column expressions for word tokenization. Null text produces no words."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    transform,
    translate,
    when,
)

# Anything between ASCII whitespace, including punctuation. In Java this is equivalent to
# [^\x20\x09-\x0D]+, but several times faster.
NON_WHITESPACE_PATTERN = r"\S+"
# Bare words consist of digits, ASCII letters and non-ASCII characters. Separators are enumerated
# because Java then uses a lookup table, which is several times faster than testing each range.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
BARE_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def extract_words(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Tokenize text into an array of words matching ``pattern``."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def count_matches(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Return the number of ``pattern`` matches (words by default) as a bigint."""
    return size(extract_words(text, pattern)).cast("long")


def word_window(words: Column, start: Column, width: int) -> list[Column]:
    """Return ``width`` words from the zero-based index ``start``, with nulls past the end.

    Inside a lambda this is much cheaper than ``slice``, which would copy the whole array.
    """
    return [get(words, start + offset if offset else start) for offset in range(width)]


def build_shingles(words: Column, width: int) -> Column:
    """Build space-joined shingles of ``width`` consecutive words.

    An array shorter than ``width`` produces a single shingle; an empty array produces none.
    """
    num_shingles = least(size(words), greatest(size(words) - width + 1, lit(1)))
    return transform(
        F.slice(words, 1, num_shingles),
        lambda _, i: concat_ws(" ", *word_window(words, i, width)),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]
