"""Validation rules that split records into valid and rejected sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from meterline.functions.number_text import is_number, to_number

REJECT_REASON_COL = "reject_reason"
MISSING_NAME = "missing_name"
INVALID_AMOUNT = "invalid_amount"


@dataclass(frozen=True)
class ValidationRules:
    """Rules for string columns that must be non-empty or must parse as numbers.

    Values are not trimmed, so a single space is non-empty. There is no range check: zero,
    negatives, NaN and infinities all pass. Rules are evaluated in order, ``required`` first.
    """

    required: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()

    def _passes(self) -> dict[str, Column]:
        return {
            **{f"missing_{name}": is_non_empty(col(name)) for name in self.required},
            **{f"invalid_{name}": is_number(col(name)) for name in self.numeric},
        }

    def first_failure(self) -> Column:
        """Return the first failure, ``missing_<column>`` or ``invalid_<column>``; null if valid."""
        failures = [
            when(~is_valid, reason) for reason, is_valid in self._passes().items()
        ]
        return coalesce(*failures, lit(None).cast("string"))

    def with_numbers(self, records: DataFrame) -> DataFrame:
        """Parse the numeric columns as doubles."""
        return records.withColumns(
            {name: to_number(col(name)) for name in self.numeric}
        )

    def clean(self, records: DataFrame) -> DataFrame:
        """Return the valid records, including duplicates, with only the numeric columns parsed."""
        for is_valid in self._passes().values():
            records = records.filter(is_valid)
        return self.with_numbers(records)

    def judged(self, records: DataFrame) -> DataFrame:
        """Add a ``reject_reason`` column with the first rule each record fails, if any."""
        return records.withColumn(REJECT_REASON_COL, self.first_failure())

    def rejected(self, records: DataFrame) -> DataFrame:
        """Return the records that ``clean`` drops, with their raw values and reject reason."""
        return self.judged(records).filter(col(REJECT_REASON_COL).isNotNull())

    def counts(
        self, records: DataFrame, group_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Return ``total``, ``kept`` and a count per reject reason, by group or overall."""
        reason = col(REJECT_REASON_COL)
        return (
            self.judged(records)
            .groupBy(*group_by)
            .agg(
                count("*").alias("total"),
                count_if(reason.isNull()).alias("kept"),
                *[count_if(reason == name).alias(name) for name in self._passes()],
            )
        )


RECORD_RULES = ValidationRules(required=("name",), numeric=("amount",))


def is_non_empty(text: Column) -> Column:
    """Return whether the string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def write_rejects(rejected: DataFrame, path: str) -> None:
    """Write a new reject table, partitioned by reason so that each can be read separately."""
    rejected.write.partitionBy(REJECT_REASON_COL).parquet(path)
