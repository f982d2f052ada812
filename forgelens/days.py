"""Date utilities for job parameters. All dates are in UTC."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column


def parse_day(text: str) -> date:
    """Parse a YYYYMMDD string, raising ValueError if it is not a valid date."""
    if re.fullmatch(r"[0-9]{8}", text):
        try:
            return date.fromisoformat(text)
        except ValueError:
            pass
    raise ValueError(f"{text!r} is not a real date written as YYYYMMDD")


def utc_now() -> datetime:
    """Return the current UTC timestamp."""
    return datetime.now(UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time.min, UTC)


def expand_dates(days: Iterable[date], before: int = 0, after: int = 0) -> list[date]:
    """Return `days` plus the given number of days before and after each, sorted and distinct."""
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-before, after + 1)
    }
    # Skip out-of-range dates, which a sentinel such as 9999-12-31 can produce.
    return [
        date.fromordinal(n) for n in sorted(ordinals) if 1 <= n <= date.max.toordinal()
    ]


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of dates from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the start {self.first} lies after the end {self.last}")

    @classmethod
    def ending(cls, last: date, num_days: int) -> DayRange:
        """Return the range of `num_days` days ending on `last`."""
        return cls(last - timedelta(num_days - 1), last)

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        )

    def split(self, max_days: int) -> list[DayRange]:
        """Split the range into consecutive ranges of at most `max_days` days."""
        starts = list(self)[::max_days]
        return [
            DayRange(day, min(day + timedelta(max_days - 1), self.last))
            for day in starts
        ]

    def holds_instant(self, timestamp: Column) -> Column:
        """Check whether `timestamp` is in the range, in a form that allows predicate pushdown."""
        return (timestamp >= start_of_day(self.first)) & (
            timestamp < start_of_day(self.last + timedelta(1))
        )
