"""The values of many columns as rows of one table, so that one scan can profile them all."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, isnull, lit, nanvl, stack
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

COLUMN_NAME_COL = "column_name"
_SLOT_TYPES = {
    "whole": "long",
    "number": "double",
    "time": "timestamp_ntz",
    "text": "string",
}
SLOTS = list(_SLOT_TYPES)
# Decimals of up to this many digits keep their order and their distinctness as doubles.
_EXACT_DOUBLE_DIGITS = 15


def slot_for_type(data_type: DataType) -> str:
    """The slot that holds values of a type without loss: whole, number, time or text."""
    if (
        isinstance(data_type, DecimalType)
        and data_type.precision > _EXACT_DOUBLE_DIGITS
    ):
        raise TypeError(f"cannot profile {data_type.simpleString()} exactly")
    kinds = (IntegralType, FractionalType, TimestampNTZType, StringType)
    for kind, slot in zip(kinds, _SLOT_TYPES, strict=True):
        if isinstance(data_type, kind):
            return slot
    raise TypeError(f"cannot profile a column of type {data_type.simpleString()}")


def stack_columns(
    rows: DataFrame, columns: Sequence[str], **extras: Callable[[str], Column]
) -> DataFrame:
    """One row per row and column: ``column_name``, and the value in its slot, the others null.

    Sorting or grouping by all ``SLOTS`` is the same as doing so by the value. Each extra is a
    further column, given as a function of the column's name.
    """
    nulls = {slot: lit(None).cast(kind) for slot, kind in _SLOT_TYPES.items()}
    parts = []
    for name in columns:
        slot = slot_for_type(rows.schema[name].dataType)
        slots = {**nulls, slot: col(name).cast(_SLOT_TYPES[slot])}
        parts += [
            lit(name),
            *slots.values(),
            *(extra(name) for extra in extras.values()),
        ]
    return rows.select(
        stack(lit(len(columns)), *parts).alias(COLUMN_NAME_COL, *SLOTS, *extras)
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The stacked values, null included, with their ``count``.

    Counting starts on the map side, so a value that fills a third of a column is one row per task.
    """
    return stack_columns(rows, columns).groupBy(COLUMN_NAME_COL, *SLOTS).count()


def has_value() -> Column:
    """Whether a stacked row holds a value, which may be NaN."""
    return ~(isnull("whole") & isnull("number") & isnull("time") & isnull("text"))


def is_orderable() -> Column:
    """Whether a stacked row holds a value that is not NaN."""
    return has_value() & ~isnan("number")


def as_number() -> Column:
    """A stacked row's value as the nearest double, or null if it is no number or is NaN."""
    return coalesce(col("whole").cast("double"), nanvl("number", lit(None)))
