"""Reporting periods and time predicates.

A period is an inclusive pair of calendar days.  Filters are written as
half-open timestamp bounds ``[start 00:00, end + 1 day 00:00)`` so that the
predicate is a plain comparison on the raw column and reaches the Parquet
scan as a pushed filter (wrapping the column in ``to_date`` would not).
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_years(day: date, years: int) -> date:
    """Move a date by whole years; 29 February becomes 28 February."""
    year = day.year + years
    last = calendar.monthrange(year, day.month)[1]
    return date(year, day.month, min(day.day, last))


def shift_months(day: date, months: int) -> date:
    """Move a date by whole months, clamping to the last day of the month."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return date(year, month, min(day.day, last))


def month_start(day: date) -> date:
    return date(day.year, day.month, 1)


def week_start(day: date) -> date:
    """Monday of the week holding ``day``."""
    return day - timedelta(days=day.weekday())


def _as_date(value: str | date) -> date:
    return value if isinstance(value, date) else date.fromisoformat(value)


@dataclass(frozen=True)
class Period:
    """Inclusive range of calendar days."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"period ends before it starts: {self.start} .. {self.end}")

    @classmethod
    def of(cls, start: str | date, end: str | date) -> "Period":
        return cls(_as_date(start), _as_date(end))

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        return cls(date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1]))

    @property
    def lo(self) -> datetime:
        """First instant of the period."""
        return datetime.combine(self.start, datetime.min.time())

    @property
    def hi(self) -> datetime:
        """First instant after the period."""
        return datetime.combine(self.end + timedelta(days=1), datetime.min.time())

    def previous_year(self) -> "Period":
        return Period(shift_years(self.start, -1), shift_years(self.end, -1))

    def days(self) -> list[date]:
        n = (self.end - self.start).days + 1
        return [self.start + timedelta(days=i) for i in range(n)]

    def widen(self, before: timedelta = timedelta(0), after: timedelta = timedelta(0)) -> tuple[datetime, datetime]:
        """Half-open instant bounds of the period grown on either side."""
        return self.lo - before, self.hi + after


def ts_lit(value: datetime | date | str) -> Column:
    """A zone-less timestamp literal (folded to a constant by the optimizer)."""
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: date | str) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def between_instants(col: str | Column, lo: datetime, hi: datetime) -> Column:
    """``lo <= col < hi``; NULL fails."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(lo)) & (c < ts_lit(hi))


def in_period(col: str | Column, period: Period) -> Column:
    """The calendar day of ``col`` lies in ``period`` (inclusive days)."""
    return between_instants(col, period.lo, period.hi)


def live(col: str = "deleted_at") -> Column:
    """A row is live while its soft-delete timestamp is NULL."""
    return F.col(col).isNull()


# The report period used when a caller gives none: January 2026.
DEFAULT_PERIOD = Period(date(2026, 1, 1), date(2026, 1, 31))
# The snapshot date of reports that read "today": 2026-03-09.
DEFAULT_AS_OF = date(2026, 3, 9)
