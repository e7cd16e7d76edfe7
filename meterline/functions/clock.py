"""Wall-clock arithmetic on timestamps without a time zone (``timestamp_ntz``).

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of that time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, trunc


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain date is treated as midnight."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        raise ValueError(f"trip times carry no time zone, but {value} does")
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_day(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's calendar month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` as exact decimal seconds."""
    return (end - start).cast("decimal(20,6)")


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` as fractional minutes."""
    return seconds_between(start, end).cast("double") / 60


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval, ``[start, end)``."""

    start: date
    end: date

    @classmethod
    def of(cls, period: int | TimeRange) -> TimeRange:
        """Convert a calendar year to a range, or return an existing range unchanged.

        Range predicates can be pushed down to the scan for data skipping, whereas
        ``year(column) = 2023`` cannot.
        """
        if isinstance(period, TimeRange):
            return period
        return cls(datetime(period, 1, 1), datetime(period + 1, 1, 1))

    def days(self) -> tuple[date, date]:
        """Return the first and last calendar dates that overlap the range."""
        start, end = (
            datetime.fromisoformat(bound.isoformat())
            for bound in (self.start, self.end)
        )
        return start.date(), (end - timedelta(microseconds=1)).date()

    def contains(self, timestamp: Column) -> Column:
        """Return whether a timestamp is in the range, or null if the timestamp is null."""
        return (timestamp >= timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.end)
        )
