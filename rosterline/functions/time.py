"""Arithmetic on ``timestamp_ntz`` columns that gives the same result in every session time zone.

``timestampdiff``, ``date_trunc`` and ``unix_micros`` convert through the session time zone, so they are
affected by daylight saving gaps. Timestamp subtraction and casts to date avoid that conversion.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Sentinel values that source systems use for unknown dates.
PLACEHOLDER_TIMES = (datetime(1970, 1, 1), datetime(2099, 12, 31))


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def in_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return value.replace(tzinfo=None) - (value.utcoffset() or timedelta())


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return F.lit(in_utc(value).isoformat()).cast("timestamp_ntz")


def null_if_placeholder(timestamp: Column | str) -> Column:
    """Replace placeholder timestamps with null."""
    return F.when(
        ~as_column(timestamp).isin(*map(moment, PLACEHOLDER_TIMES)),
        as_column(timestamp),
    )


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, rounding toward negative infinity."""
    micros = F.call_function(
        "div", as_column(end) - as_column(start), F.lit(MICROSECOND)
    )
    unit_micros = unit // MICROSECOND
    if unit_micros == 1:
        return micros
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(unit_micros)), F.lit(unit_micros)
    )


def since_epoch(timestamp: Column | str, unit: timedelta) -> Column:
    return elapsed(moment(datetime(1970, 1, 1)), timestamp, unit)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def start_of_day(day: Column | str) -> Column:
    return as_column(day).cast("timestamp_ntz")


def end_of_day(day: Column | str) -> Column:
    """Return 23:59:59 on the given day, the cutoff for daily and monthly reports."""
    return start_of_day(day) + F.lit(DAY - SECOND)


def first_reporting_day(timestamp: Column | str) -> Column:
    """Return the first day whose reporting cutoff is at or after ``timestamp``."""
    return (as_column(timestamp) + F.lit(SECOND - MICROSECOND)).cast("date")


@dataclass(frozen=True)
class Months:
    """A reporting range of whole months, indexed from 0. The day of month in each bound is ignored."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError(
                f"the range of months ends ({self.last}) before it starts ({self.first})"
            )

    @property
    def count(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def number(self, timestamp: Column | str) -> Column:
        """Return the month index of ``timestamp``: negative before the range, ``count`` or more after it."""
        day = as_column(timestamp).cast("date")
        return (F.year(day) - self.first.year) * 12 + F.month(day) - self.first.month

    def first_closing(self, timestamp: Column | str) -> Column:
        """Return the index of the first month in the range whose cutoff is at or after ``timestamp``.

        Return ``count`` if there is no such month or the timestamp is null.
        """
        month_index = F.least(
            self.number(first_reporting_day(timestamp)), F.lit(self.count)
        )
        return F.greatest(month_index, F.lit(0))

    def first_day(self, month_index: Column | str) -> Column:
        return F.add_months(F.lit(self.first.replace(day=1)), as_column(month_index))

    def last_day(self, month_index: Column | str) -> Column:
        return F.last_day(self.first_day(month_index))
