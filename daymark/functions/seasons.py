"""The holiday season, which runs from November's fourth Thursday through the next January 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit, make_date, when

from daymark.functions.dates import THURSDAY, first_day_of_year, weekday_on_or_after

SEASON_NAME = "Holiday Season"
MAX_SEASON_DAYS = 41


def season_year(day: Column) -> Column:
    """Return the start year of the season containing the date, or of the next season if there is none."""
    return F.year(date_sub(day, 1))


def season_start(year: Column) -> Column:
    """Return the season's start date: Thanksgiving of the given year."""
    return weekday_on_or_after(make_date(year, lit(11), lit(22)), THURSDAY)


def season_end(year: Column) -> Column:
    """Return the season's end date: January 1 of the following year."""
    return first_day_of_year(year + 1)


def in_season(day: Column) -> Column:
    """Return whether the date falls in a holiday season."""
    return day >= season_start(season_year(day))


def season_columns(day: Column) -> dict[str, Column]:
    """Return the holiday season flag and name. The name is null outside the season."""
    is_holiday_season = in_season(day)
    return {
        "is_holiday_season": is_holiday_season,
        "holiday_season_name": when(is_holiday_season, SEASON_NAME),
    }
