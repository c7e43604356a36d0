"""Calendar configuration."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from daymark.functions.dates import timestamp_ntz_literal, date_literal, as_date
from daymark.functions.holidays import BUILT_IN_HOLIDAYS, HolidayRule

# Maximum number of days to search for the previous or next business day.
MAX_NEIGHBOR_SEARCH_DAYS = 366


@dataclass(frozen=True)
class CalendarSpec:
    """An inclusive date range with its holiday rules and as-of time.

    ``as_of`` determines the current-day and current-year flags; ``None`` reads the local time once per call.
    ``parity`` switches the calendar's columns to the legacy behaviour of :mod:`daymark.functions.parity`.
    Business-day arithmetic and the reports always use the corrected calendar.
    """

    start: dt.date = dt.date(2000, 1, 1)
    end: dt.date = dt.date(2100, 12, 31)
    holidays: tuple[HolidayRule, ...] = BUILT_IN_HOLIDAYS
    as_of: dt.datetime | None = None
    parity: bool = False

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The calendar ends ({self.end}) before it starts ({self.start})"
            )

    @property
    def day_count(self) -> int:
        """The number of days in the range."""
        return (self.end - self.start).days + 1

    def bounds(self) -> tuple[Column, Column]:
        """Return the start and end dates as literal columns."""
        return date_literal(self.start), date_literal(self.end)

    def covers(self, day: Column) -> Column:
        """Return whether a date is within the range, or null for a null date."""
        return day.between(*self.bounds())

    def date_within(self, column: str | Column) -> Column:
        """Convert a date or timestamp column to a date, returning null if it is out of range."""
        day = as_date(column)
        return when(self.covers(day), day)

    def clock(self) -> Column:
        """Return the as-of time as a literal, so it is consistent across tasks and actions."""
        return timestamp_ntz_literal(self.as_of or dt.datetime.now())


STANDARD_SPEC = CalendarSpec()
