"""DuckDB reference SQL for the queries in :mod:`daymark.plans.attributes`."""

from daymark.plans.shared_sql import (
    STANDARD_CALENDAR,
    build_calendar_ctes,
    build_legacy_ctes,
)

_AS_OF = "TIMESTAMP '2025-09-15 12:00:00'"
_POSTED_YEARS = build_calendar_ctes("SELECT DISTINCT year(posted_at) FROM postings")
_TICKET_YEARS = build_calendar_ctes(
    """SELECT unnest(generate_series(year(min(moment)), year(max(moment))))
    FROM (SELECT unnest([opened_at, closed_at]) AS moment FROM tickets)"""
)


def _build_posting_query(ctes: str, source: str, columns: str) -> str:
    return f"WITH {ctes} SELECT posting_id, {columns} FROM postings LEFT JOIN {source} ON posted_at::DATE = d"


def _build_unbounded_query(columns: str) -> str:
    return _build_posting_query(_POSTED_YEARS, "days", columns)


def _build_standard_query(columns: str) -> str:
    return _build_posting_query(STANDARD_CALENDAR, "calendar", columns)


def _build_legacy_unbounded_query(columns: str) -> str:
    legacy_ctes = build_legacy_ctes(f"SELECT 1, min(d), max(d), {_AS_OF} FROM days")
    return _build_posting_query(f"{_POSTED_YEARS}, {legacy_ctes}", "legacy", columns)


def build_legacy_standard_query(columns: str) -> str:
    """Build a query joining each posting to the parity-mode columns of the calendar from 2000 to 2100."""
    legacy_ctes = build_legacy_ctes(f"SELECT 1, min(d), max(d), {_AS_OF} FROM calendar")
    return _build_posting_query(
        f"{STANDARD_CALENDAR}, {legacy_ctes}", "legacy", columns
    )


_COMMON_LABEL_COLUMNS = "year_label, day_ordinal, day_name, day_abbr, month_name, month_abbr, month_year_label, quarter_label"

DATE_KEYS = _build_unbounded_query("date_key, calendar_date, date_ts, date_number")
DATE_PARTS = _build_unbounded_query(
    "calendar_year, calendar_quarter, calendar_month, day_of_month, day_of_week, day_of_quarter, day_of_year"
)
DATE_LABELS = _build_unbounded_query(f"{_COMMON_LABEL_COLUMNS}, year_quarter_label")
WEEK_NUMBERS = _build_unbounded_query(
    "calendar_week, week_of_month, week_of_quarter, week_of_year"
)
WEEKDAY_OCCURRENCE = _build_unbounded_query(
    "weekday_in_month, weekday_in_quarter, weekday_in_year"
)
PERIOD_BOUNDS = _build_unbounded_query(
    "week_start, week_end, month_start, month_end, quarter_start, quarter_end, year_start, year_end"
)
PERIOD_LENGTHS = _build_unbounded_query("days_in_month, is_leap_year")
FISCAL_PERIODS = _build_unbounded_query(
    """fiscal_year_label, fiscal_quarter, fiscal_month, fiscal_month_year_label, fiscal_month_start,
    fiscal_month_end, fiscal_quarter_start, fiscal_quarter_end, fiscal_year_start, fiscal_year_end"""
)
CURRENT_FLAGS = _build_unbounded_query(
    f"""d = {_AS_OF}::DATE AS is_current_date, y = year({_AS_OF}) AS is_current_year,
    if(d IS NULL, NULL, {_AS_OF}) AS loaded_at"""
)
HOLIDAYS = _build_unbounded_query("is_holiday, is_org_holiday, holiday_name")
BUSINESS_FLAGS = _build_unbounded_query("is_weekday, is_business_day")
BUSINESS_NEIGHBORS = _build_standard_query("previous_business_day, next_business_day")
HOLIDAY_SEASON = _build_standard_query("is_holiday_season, holiday_season_name")

DATE_LABELS_PARITY = _build_unbounded_query(
    f"{_COMMON_LABEL_COLUMNS}, if(d IS NULL, NULL, '2025 Q3') AS year_quarter_label"
)
CURRENT_FLAGS_PARITY = _build_legacy_unbounded_query(
    "is_current_date, is_current_year, loaded_at"
)
HOLIDAYS_PARITY = _build_legacy_unbounded_query(
    "is_holiday, is_org_holiday, holiday_name"
)
BUSINESS_FLAGS_PARITY = _build_legacy_unbounded_query("is_weekday, is_business_day")
BUSINESS_NEIGHBORS_PARITY = build_legacy_standard_query(
    "previous_business_day, next_business_day"
)
HOLIDAY_SEASON_PARITY = build_legacy_standard_query(
    "is_holiday_season, holiday_season_name"
)

BUSINESS_DAY_SHIFT = f"""
WITH {STANDARD_CALENDAR},
first_steps AS (
    SELECT posting_id, settle_days, d, if(settle_days > 0, next_business_day, previous_business_day) AS first_step
    FROM postings LEFT JOIN calendar ON posted_at::DATE = d
)
SELECT posting_id, settle_days, if(settle_days = 0, f.d, target.d) AS shifted_date
FROM first_steps AS f
LEFT JOIN days AS step ON step.d = first_step
LEFT JOIN (FROM days WHERE is_business_day) AS target ON target.ordinal = step.ordinal + settle_days - sign(settle_days)
"""

BUSINESS_DAYS_BETWEEN = f"""
WITH {STANDARD_CALENDAR},
running AS (
    SELECT d, ordinal,
        count(*) FILTER (NOT is_weekday) OVER (ORDER BY d) AS weekends,
        count(closing_holiday) OVER (ORDER BY d) AS closures
    FROM calendar
)
SELECT ticket_id,
    (b.ordinal - a.ordinal)::INT AS business_days,
    (b.weekends - a.weekends)::INT AS weekend_days,
    (b.closures - a.closures)::INT AS holiday_days
FROM tickets LEFT JOIN running AS a ON a.d = opened_at::DATE LEFT JOIN running AS b ON b.d = closed_at::DATE
"""

PERIOD_BOUNDARIES_CROSSED = f"""
WITH {_TICKET_YEARS},
running AS (
    SELECT d,
        count(*) FILTER (dow = 1) OVER (ORDER BY d) AS weeks,
        count(*) FILTER (d = month_start) OVER (ORDER BY d) AS months,
        count(*) FILTER (d = quarter_start) OVER (ORDER BY d) AS quarters,
        count(*) FILTER (d = year_start) OVER (ORDER BY d) AS years
    FROM days
)
SELECT ticket_id,
    (b.d - a.d)::INT AS days_crossed,
    (b.weeks - a.weeks)::INT AS weeks_crossed,
    (b.months - a.months)::INT AS months_crossed,
    (b.quarters - a.quarters)::INT AS quarters_crossed,
    (b.years - a.years)::INT AS years_crossed
FROM tickets LEFT JOIN running AS a ON a.d = opened_at::DATE LEFT JOIN running AS b ON b.d = closed_at::DATE
"""
