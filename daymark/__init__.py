"""Calendar dimensions, holidays and business days for Spark tables and streams of any size."""

from daymark.functions.holidays import BUILT_IN_HOLIDAYS, HolidayRule
from daymark.jobs.calendar_store import CalendarStore
from daymark.jobs.dimension import write_calendar
from daymark.jobs.history import CalendarHistory
from daymark.jobs.repairs import EnrichedPostings
from daymark.operators.attributes import (
    with_boundaries_crossed,
    with_business_flags,
    with_current_flags,
    with_date_keys,
    with_date_labels,
    with_date_parts,
    with_fiscal_periods,
    with_holiday_season,
    with_holidays,
    with_period_bounds,
    with_period_lengths,
    with_week_numbers,
    with_weekday_occurrence,
)
from daymark.operators.business_days import (
    shift_business_days,
    with_business_neighbors,
    with_days_between,
)
from daymark.operators.dimension import build_calendar, enrich
from daymark.operators.seasons import holiday_seasons
from daymark.operators.spine import date_spine, fill_date_gaps
from daymark.operators.units import build_unit_calendars
from daymark.sources.store import StoredTable
from daymark.spec import CalendarSpec

__all__ = [
    "BUILT_IN_HOLIDAYS",
    "CalendarHistory",
    "CalendarSpec",
    "CalendarStore",
    "EnrichedPostings",
    "HolidayRule",
    "StoredTable",
    "build_calendar",
    "build_unit_calendars",
    "date_spine",
    "enrich",
    "fill_date_gaps",
    "holiday_seasons",
    "shift_business_days",
    "with_boundaries_crossed",
    "with_business_flags",
    "with_business_neighbors",
    "with_current_flags",
    "with_date_keys",
    "with_date_labels",
    "with_date_parts",
    "with_days_between",
    "with_fiscal_periods",
    "with_holiday_season",
    "with_holidays",
    "with_period_bounds",
    "with_period_lengths",
    "with_week_numbers",
    "with_weekday_occurrence",
    "write_calendar",
]
