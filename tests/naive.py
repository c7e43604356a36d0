"""Day-by-day reference implementation of the calendar using the standard library, for verifying the Spark expressions."""

import calendar
import datetime as dt
from collections.abc import Sequence
from functools import cache

from daymark import BUILT_IN_HOLIDAYS, CalendarSpec, HolidayRule

ONE_DAY = dt.timedelta(1)


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + ONE_DAY * offset for offset in range((end - start).days + 1)]


def day_of_week(day: dt.date) -> int:
    return int(day.strftime("%w")) + 1


def matches_rule(rule: HolidayRule, day: dt.date, parity: bool = False) -> bool:
    """Return whether `rule` matches `day`, checking each nominal holiday date that could be observed on that day."""
    nominal_dates = [day]
    if rule.kind == "observed":
        observed_on_friday = [day + ONE_DAY] if parity else [day, day + ONE_DAY]
        nominal_dates = {
            0: [day, day - ONE_DAY],
            4: observed_on_friday,
            5: [],
            6: [],
        }.get(day.weekday(), [day])

    def matches(date: dt.date) -> bool:
        if (
            date.month != rule.month
            or date.year < (rule.first_year or 0)
            or date.year % (rule.year_step or 1)
        ):
            return False
        if rule.kind == "last_weekday":
            return (
                day_of_week(date) == rule.day_of_week
                and (date + 7 * ONE_DAY).month != date.month
            )
        if rule.kind == "weekday_in_range":
            return (
                day_of_week(date) == rule.day_of_week
                and rule.day_from <= date.day <= rule.day_to
            )
        return date.day == rule.day_from

    return any(map(matches, nominal_dates))


@cache
def is_business_day(
    day: dt.date, rules: Sequence[HolidayRule] = BUILT_IN_HOLIDAYS
) -> bool:
    return day.weekday() < 5 and not any(
        rule.closes and matches_rule(rule, day) for rule in rules
    )


def shift(
    day: dt.date, business_days: int, rules: Sequence[HolidayRule] = BUILT_IN_HOLIDAYS
) -> dt.date:
    direction = 1 if business_days > 0 else -1
    while business_days:
        day += direction * ONE_DAY
        business_days -= direction * is_business_day(day, rules)
    return day


@cache
def thanksgiving(year: int) -> dt.date:
    return [
        day
        for day in date_range(dt.date(year, 11, 1), dt.date(year, 11, 30))
        if day.weekday() == 3
    ][3]


def season_year(day: dt.date) -> int | None:
    if (day.month, day.day) == (1, 1):
        return day.year - 1
    return day.year if day >= thanksgiving(day.year) else None


def _month_end(year: int, month: int) -> dt.date:
    return dt.date(year, month, calendar.monthrange(year, month)[1])


def build_calendar_row(day: dt.date, spec: CalendarSpec) -> dict:
    """Return the expected values of all 59 calendar columns for `day`."""
    quarter = (day.month + 2) // 3
    period_bounds = {
        "month": (day.replace(day=1), _month_end(day.year, day.month)),
        "quarter": (
            dt.date(day.year, quarter * 3 - 2, 1),
            _month_end(day.year, quarter * 3),
        ),
        "year": (dt.date(day.year, 1, 1), dt.date(day.year, 12, 31)),
    }
    week_of_year = (
        int(day.strftime("%U")) - int(period_bounds["year"][0].strftime("%U")) + 1
    )
    suffix = (
        "th"
        if 11 <= day.day <= 13
        else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
    )
    matched_rules = [
        rule for rule in spec.holidays if matches_rule(rule, day, spec.parity)
    ]
    row = {
        "date_key": (day - dt.date(1899, 12, 30)).days,
        "calendar_date": day,
        "date_ts": dt.datetime.combine(day, dt.time()),
        "date_number": int(f"{day:%Y%m%d}"),
        "is_current_date": day == spec.as_of.date(),
        "is_current_year": day.year == spec.as_of.year,
        "loaded_at": spec.as_of,
        "calendar_year": day.year,
        **dict.fromkeys(("calendar_quarter", "fiscal_quarter"), quarter),
        **dict.fromkeys(("calendar_month", "fiscal_month"), day.month),
        **dict.fromkeys(("calendar_week", "week_of_year"), week_of_year),
        **dict.fromkeys(
            ("month_year_label", "fiscal_month_year_label"), f"{day:%b-%Y}"
        ),
        "week_of_month": int(day.strftime("%U"))
        - int(period_bounds["month"][0].strftime("%U"))
        + 1,
        "week_of_quarter": (day - period_bounds["quarter"][0]).days // 7 + 1,
        "week_start": day - ONE_DAY * (day_of_week(day) - 1),
        "week_end": day + ONE_DAY * (7 - day_of_week(day)),
        "day_of_week": day_of_week(day),
        "day_ordinal": f"{day.day}{suffix}",
        "day_name": f"{day:%A}",
        "day_abbr": f"{day:%a}",
        "month_name": f"{day:%B}",
        "month_abbr": f"{day:%b}",
        "quarter_label": f"Q{quarter}",
        "year_quarter_label": f"{day.year} Q{quarter}",
        "year_label": f"CY {day.year}",
        "fiscal_year_label": f"FY {day.year}",
        "days_in_month": period_bounds["month"][1].day,
        "is_leap_year": calendar.isleap(day.year),
        "is_weekday": day.weekday() < 5,
        "is_business_day": day.weekday() < 5
        and not any(rule.closes for rule in matched_rules),
        "previous_business_day": shift(day, -1, spec.holidays),
        "next_business_day": shift(day, 1, spec.holidays),
        "is_holiday": bool(matched_rules),
        "is_org_holiday": any(rule.is_org for rule in matched_rules),
        "holiday_name": matched_rules[-1].name if matched_rules else None,
        "is_holiday_season": season_year(day) is not None,
        "holiday_season_name": "Holiday Season" if season_year(day) else None,
    }
    for grain, (start, end) in period_bounds.items():
        row[f"day_of_{grain}"] = (day - start).days + 1
        row[f"weekday_in_{grain}"] = len(range(0, (day - start).days + 1, 7))
        row[f"{grain}_start"] = row[f"fiscal_{grain}_start"] = start
        row[f"{grain}_end"] = row[f"fiscal_{grain}_end"] = end
    return _with_legacy_quirks(row, day, spec) if spec.parity else row


def _with_legacy_quirks(row: dict, day: dt.date, spec: CalendarSpec) -> dict:
    month_dates = date_range(
        max(row["month_start"], spec.start), min(row["month_end"], spec.end)
    )
    weekdays = (
        [date for date in month_dates if date.weekday() < 5]
        if row["is_weekday"]
        else []
    )
    row["previous_business_day"] = max(
        (date for date in weekdays if date < day), default=None
    )
    row["next_business_day"] = min(
        (date for date in weekdays if date > day), default=None
    )
    row["year_quarter_label"] = f"{spec.as_of.year} Q{(spec.as_of.month + 2) // 3}"
    row["is_holiday_season"] = (
        season_year(day) and dt.date(season_year(day), 1, 1) >= spec.start
    )
    row["holiday_season_name"] = None
    for flag in (
        "is_current_date",
        "is_current_year",
        "is_holiday",
        "is_org_holiday",
        "is_holiday_season",
    ):
        row[flag] = row[flag] or None
    return row
