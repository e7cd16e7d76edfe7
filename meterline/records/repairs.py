"""Suggest repairs for amounts that were rejected only because of a sender's currency formatting.

Suggestions are never loaded automatically: they need approval from a person or a sender-specific
rule. Ambiguous values, such as ``1,000``, get no suggestion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    translate,
    trim,
    when,
)

from meterline.operators.shaping import with_columns_once
from meterline.records.validation import INVALID_AMOUNT, REJECT_REASON_COL, RECORD_RULES

_CURRENCY = r"(?:\p{Sc}|[A-Z]{3})"
_CURRENCY_AFFIX = rf"\A{_CURRENCY} ?| ?{_CURRENCY}\z"
_NEGATIVE = "\\A(?:\\((.+)\\)|[-\N{MINUS SIGN}](.+)|(.+)-)\\z"
_LEADING_GROUP = "[1-9][0-9]{0,2}"
# Maps each unambiguous unsigned number pattern to its thousands separator.
_NUMBER_FORMATS = {
    r"[0-9]+(\.[0-9]+)?": "",
    r"[0-9]+,[0-9]{1,2}": "",
    rf"{_LEADING_GROUP}((,[0-9]{{3}})++\.[0-9]+|(,[0-9]{{3}}){{2,}}+)": ",",
    rf"{_LEADING_GROUP}((\.[0-9]{{3}})++,[0-9]+|(\.[0-9]{{3}}){{2,}}+)": ".",
    rf"{_LEADING_GROUP}( [0-9]{{3}})++([.,][0-9]+)?": " ",
}


def suggest_amount_repairs(records: DataFrame) -> DataFrame:
    """Return the records rejected for an invalid amount that can be parsed unambiguously.

    Adds ``currency`` (a leading or trailing symbol or three-letter code, if any) and
    ``suggested_amount``. Parentheses, a trailing minus and the Unicode minus sign mean negative.
    """
    amount_text = trim("amount")
    rejected_df = RECORD_RULES.judged(records).filter(
        col(REJECT_REASON_COL) == INVALID_AMOUNT
    )
    amount_parts = {
        "currencies": regexp_extract_all(amount_text, lit(_CURRENCY_AFFIX), 0),
        "signed": regexp_replace(amount_text, _CURRENCY_AFFIX, ""),
    }
    sign = when(col("signed").rlike(_NEGATIVE), -1).otherwise(1)
    magnitude = _parse_unsigned_amount(regexp_replace("signed", _NEGATIVE, "$1$2$3"))
    return (
        with_columns_once(rejected_df, amount_parts)
        .filter(size("currencies") <= 1)
        .select(
            *records.columns,
            trim(get("currencies", 0)).alias("currency"),
            (sign * magnitude).alias("suggested_amount"),
        )
        .filter(col("suggested_amount").isNotNull())
    )


def _parse_unsigned_amount(text: Column) -> Column:
    candidates = [
        when(text.rlike(rf"\A(?:{pattern})\z"), replace(text, lit(separator)))
        for pattern, separator in _NUMBER_FORMATS.items()
    ]
    return translate(coalesce(*candidates), ",", ".").try_cast("double")
