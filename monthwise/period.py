"""The reporting month and the date ranges that metrics derive from it."""

from __future__ import annotations

import calendar
import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_KEY_PATTERN = re.compile(r"([0-9]{4})-([0-9]{2})")

# Number of months in a trend, including the reporting month.
TREND_MONTHS = 6


@dataclass(frozen=True)
class DateRange:
    """A range of calendar days from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"date range ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def covering(cls, periods: Collection[Period]) -> DateRange:
        """Return the range from the start of the earliest month to the end of the latest."""
        return cls(min(periods).start, max(periods).end)

    @classmethod
    def covering_all(cls, ranges: Collection[DateRange]) -> DateRange:
        """Return the smallest range that contains all the given ranges."""
        return cls(min(r.start for r in ranges), max(r.end for r in ranges))

    def contains(self, column: str) -> Column:
        """Return a predicate for whether a date or timestamp column is within the range.

        The column is compared without a cast, so the predicate is pushed down to the scan.
        """
        return (F.col(column) >= self.start) & (
            F.col(column) < self.end + timedelta(days=1)
        )

    @property
    def months(self) -> list[Period]:
        """The months that overlap the range."""
        return Period.of(self.start).through(Period.of(self.end))

    def widened(self, before: int = 0, after: int = 0) -> DateRange:
        """Return the range extended by the given number of days at each end."""
        return DateRange(
            self.start - timedelta(days=before), self.end + timedelta(days=after)
        )


def in_date_range(column: str, date_range: DateRange | None) -> Column:
    """Return a predicate for the column being in the range, or non-null if no range is given."""
    return (
        F.col(column).isNotNull() if date_range is None else date_range.contains(column)
    )


def in_any_date_range(column: str, ranges: Collection[DateRange]) -> Column:
    """Return a predicate for the column being in any of the ranges. Supports predicate pushdown."""
    return reduce(
        or_, [date_range.contains(column) for date_range in ranges], F.lit(False)
    )


@dataclass(frozen=True, order=True)
class Period:
    """One calendar month."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be between 1 and 12, not {self.month}")
        if not 1 <= self.year <= 9999:
            raise ValueError(f"year must be between 1 and 9999, not {self.year}")

    @classmethod
    def parse(cls, key: str) -> Period:
        """Parse a month in ``YYYY-MM`` format."""
        match = MONTH_KEY_PATTERN.fullmatch(key)
        if not match:
            raise ValueError(f"a month is written as YYYY-MM, not {key!r}")
        return cls(int(match[1]), int(match[2]))

    @classmethod
    def of(cls, day: date) -> Period:
        """Return the month that contains ``day``."""
        return cls(day.year, day.month)

    @property
    def key(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def start(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def end(self) -> date:
        return date(
            self.year, self.month, calendar.monthrange(self.year, self.month)[1]
        )

    @property
    def days(self) -> DateRange:
        return DateRange(self.start, self.end)

    @property
    def previous(self) -> Period:
        return self.shifted(-1)

    def shifted(self, months: int) -> Period:
        """Return the period ``months`` months later, or earlier if negative."""
        year, month = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Period(year, month + 1)

    def through(self, last: Period) -> list[Period]:
        """Return every month from this one to ``last``, inclusive."""
        if last < self:
            raise ValueError(
                f"the last month {last.key} lies before the first, {self.key}"
            )
        month_diff = (last.year - self.year) * 12 + last.month - self.month
        return [self.shifted(offset) for offset in range(month_diff + 1)]

    def whole_months(self, months: int) -> DateRange:
        """Return the range covering this month and the previous ``months - 1`` months in full."""
        return DateRange(self.shifted(1 - months).start, self.end)

    def trailing_months(self, months: int) -> DateRange:
        """Return the range that ends on this month's last day and starts ``months - 1`` months earlier.

        Only the final days of the earliest month are therefore included.
        """
        earliest_end = self.shifted(1 - months).end
        return DateRange(
            earliest_end.replace(day=min(earliest_end.day, self.end.day)), self.end
        )

    def parameters(self) -> dict[str, str | date]:
        """Return the named parameters available to analysts' SQL queries."""
        return {
            "year": f"{self.year:04d}",
            "month": f"{self.month:02d}",
            "start_date": self.start,
            "end_date": self.end,
            "prev_start_date": self.previous.start,
            "prev_end_date": self.previous.end,
        }
