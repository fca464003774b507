"""Date arithmetic that is independent of the session time zone."""

import calendar
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


class Period(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def of_years(cls, first_year: int, last_year: int | None = None) -> "Period":
        return cls(date(first_year, 1, 1), date(last_year or first_year, 12, 31))

    @classmethod
    def of_month(cls, year: int, month: int) -> "Period":
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def ending(cls, end_date: date, days: int) -> "Period":
        return cls(end_date - timedelta(days=days - 1), end_date)

    @classmethod
    def following(cls, day: date, days: int) -> "Period":
        return cls(day + timedelta(days=1), day + timedelta(days=days))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def dates(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.days)]

    def holds(self, column: str = "sale_date") -> Column:
        """Check whether a date column falls within the period."""
        return F.col(column).between(self.first, self.last)

    def day_number(self, column: str = "sale_date") -> Column:
        """Return the 1-based day index of a date column within the period."""
        return F.datediff(column, F.lit(self.first)) + 1


def month_ends(year: int) -> list[date]:
    return [Period.of_month(year, month).last for month in range(1, 13)]


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def days_inclusive(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days from `start_date` to `end_date`, inclusive."""
    return F.datediff(end_date, start_date).cast("long") + 1


def wall_clock_seconds(column: str) -> Column:
    """Convert a timestamp without a time zone to whole wall-clock seconds since 1970-01-01."""
    epoch_days = F.unix_date(F.col(column).cast("date")).cast("long")
    return (
        epoch_days * SECONDS_PER_DAY
        + F.hour(column) * 3600
        + F.minute(column) * 60
        + F.second(column)
    )
