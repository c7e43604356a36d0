"""Schema of the calendar table: its 59 columns and their constraints."""

from typing import NamedTuple

from daymark.functions.holidays import MAX_NAME_LENGTH


class CalendarColumn(NamedTuple):
    """A column definition: name, Spark type, not-null constraint and maximum string length."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


KEY_COLUMN = "date_key"

# Listed in table column order.
CALENDAR_COLUMNS = (
    CalendarColumn("date_key", "int", required=True),
    CalendarColumn("calendar_date", "date", required=True),
    CalendarColumn("is_current_date", "boolean"),
    CalendarColumn("date_ts", "timestamp_ntz", required=True),
    CalendarColumn("date_number", "int"),
    CalendarColumn("calendar_year", "int", required=True),
    CalendarColumn("year_label", "string", max_length=7),
    CalendarColumn("is_current_year", "boolean"),
    CalendarColumn("calendar_quarter", "tinyint", required=True),
    CalendarColumn("calendar_month", "tinyint", required=True),
    CalendarColumn("calendar_week", "tinyint", required=True),
    CalendarColumn("day_of_month", "tinyint", required=True),
    CalendarColumn("day_ordinal", "string", required=True, max_length=4),
    CalendarColumn("day_of_week", "tinyint", required=True),
    CalendarColumn("day_name", "string", required=True, max_length=9),
    CalendarColumn("day_abbr", "string", required=True, max_length=3),
    CalendarColumn("day_of_quarter", "tinyint", required=True),
    CalendarColumn("day_of_year", "int", required=True),
    CalendarColumn("weekday_in_month", "tinyint", required=True),
    CalendarColumn("weekday_in_quarter", "tinyint", required=True),
    CalendarColumn("weekday_in_year", "tinyint", required=True),
    CalendarColumn("week_of_month", "tinyint", required=True),
    CalendarColumn("week_of_quarter", "tinyint", required=True),
    CalendarColumn("week_of_year", "tinyint", required=True),
    CalendarColumn("week_start", "date", required=True),
    CalendarColumn("week_end", "date", required=True),
    CalendarColumn("month_name", "string", required=True, max_length=9),
    CalendarColumn("month_abbr", "string", required=True, max_length=3),
    CalendarColumn("days_in_month", "tinyint", required=True),
    CalendarColumn("month_start", "date", required=True),
    CalendarColumn("month_end", "date", required=True),
    CalendarColumn("month_year_label", "string", required=True, max_length=8),
    CalendarColumn("quarter_label", "string", required=True, max_length=2),
    CalendarColumn("year_quarter_label", "string", required=True, max_length=8),
    CalendarColumn("quarter_start", "date", required=True),
    CalendarColumn("quarter_end", "date", required=True),
    CalendarColumn("is_leap_year", "boolean", required=True),
    CalendarColumn("year_start", "date", required=True),
    CalendarColumn("year_end", "date", required=True),
    CalendarColumn("is_weekday", "boolean"),
    CalendarColumn("is_business_day", "boolean"),
    CalendarColumn("previous_business_day", "date"),
    CalendarColumn("next_business_day", "date"),
    CalendarColumn("is_holiday", "boolean"),
    CalendarColumn("is_org_holiday", "boolean"),
    CalendarColumn("holiday_name", "string", max_length=MAX_NAME_LENGTH),
    CalendarColumn("is_holiday_season", "boolean"),
    CalendarColumn("holiday_season_name", "string", max_length=MAX_NAME_LENGTH),
    CalendarColumn("fiscal_year_label", "string", required=True, max_length=7),
    CalendarColumn("fiscal_quarter", "tinyint"),
    CalendarColumn("fiscal_month", "tinyint"),
    CalendarColumn("fiscal_month_year_label", "string", max_length=8),
    CalendarColumn("fiscal_month_start", "date"),
    CalendarColumn("fiscal_month_end", "date"),
    CalendarColumn("fiscal_quarter_start", "date"),
    CalendarColumn("fiscal_quarter_end", "date"),
    CalendarColumn("fiscal_year_start", "date"),
    CalendarColumn("fiscal_year_end", "date"),
    CalendarColumn("loaded_at", "timestamp_ntz"),
)

COLUMN_NAMES = tuple(column.name for column in CALENDAR_COLUMNS)
