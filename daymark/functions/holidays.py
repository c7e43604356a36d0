"""Holiday rules as predicates on a date column.

Whether a rule matches a date depends almost entirely on the month, day and weekday. These are encoded as one
integer signature, so evaluating any list of rules takes only a few set lookups per row. For rule tables,
see :mod:`daymark.operators.rules`, which generates each rule's dates instead.
"""

import calendar
import datetime as dt
import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    dayofmonth,
    dayofweek,
    expr,
    get,
    lit,
    try_element_at,
    when,
)

from daymark.functions.dates import (
    FRIDAY,
    MONDAY,
    SATURDAY,
    SUNDAY,
    THURSDAY,
    TUESDAY,
    in_leap_year,
    is_weekday,
)

FIXED = "fixed"
OBSERVED = "observed"
WEEKDAY_IN_RANGE = "weekday_in_range"
LAST_WEEKDAY = "last_weekday"
RULE_KINDS = (FIXED, OBSERVED, WEEKDAY_IN_RANGE, LAST_WEEKDAY)
WEEKDAY_KINDS = (WEEKDAY_IN_RANGE, LAST_WEEKDAY)

MAX_NAME_LENGTH = 50
# Offset in days from a weekend holiday to its observed date.
OBSERVED_MOVES = {SATURDAY: -1, SUNDAY: 1}

# Each year, a rule is limited to one month and one day of the week.
MOST_DATES_PER_YEAR = 5
_FEWEST_WEEKDAYS_PER_YEAR = 260
# Covers every starting day of the week, for both leap and non-leap years.
_YEARS_OF_EVERY_SHAPE = range(2001, 2029)


@dataclass(frozen=True)
class HolidayRule:
    """A recurring holiday within ``month``.

    ``fixed`` matches ``day_from``. ``observed`` does too, but shifts a Saturday to the preceding Friday and a
    Sunday to the following Monday. ``weekday_in_range`` matches each ``day_of_week`` (Sunday is 1) from
    ``day_from`` to ``day_to``, and ``last_weekday`` matches its last occurrence in the month. The year, before
    any shift, must be at least ``first_year`` and divisible by ``year_step``. ``closes`` makes the holiday a
    non-business day; ``is_org`` marks the organisation's own holidays.
    """

    name: str
    kind: str
    month: int
    day_from: int | None = None
    day_to: int | None = None
    day_of_week: int | None = None
    first_year: int | None = None
    year_step: int | None = None
    closes: bool = False
    is_org: bool = False

    def __post_init__(self) -> None:
        checks = {
            "kind": self.kind in RULE_KINDS,
            "name": len(self.name) <= MAX_NAME_LENGTH,
            "month": self.month in range(1, 13),
            "day_from": self.kind == LAST_WEEKDAY or self.day_from in range(1, 32),
            "day_to": self.kind != WEEKDAY_IN_RANGE
            or self.day_to in range(self.day_from or 1, 32),
            "day_of_week": self.kind not in WEEKDAY_KINDS
            or self.day_of_week in range(1, 8),
            "year_step": self.year_step is None or self.year_step >= 1,
        }
        if invalid_fields := [field for field, passed in checks.items() if not passed]:
            raise ValueError(
                f"Holiday rule {self.name!r} has an invalid {', '.join(invalid_fields)}"
            )


# Built-in United States holidays, in evaluation order.
BUILT_IN_HOLIDAYS = (
    HolidayRule("New Year's Day", OBSERVED, 1, 1, closes=True, is_org=True),
    HolidayRule(
        "Martin Luther King, Jr. Day",
        WEEKDAY_IN_RANGE,
        1,
        15,
        21,
        MONDAY,
        first_year=1983,
        closes=True,
    ),
    HolidayRule("President's Day", WEEKDAY_IN_RANGE, 2, 15, 21, MONDAY, closes=True),
    HolidayRule("Valentine's Day", FIXED, 2, 14),
    HolidayRule("Saint Patrick's Day", FIXED, 3, 17),
    HolidayRule("Mother's Day", WEEKDAY_IN_RANGE, 5, 8, 14, SUNDAY),
    HolidayRule(
        "Memorial Day", LAST_WEEKDAY, 5, day_of_week=MONDAY, closes=True, is_org=True
    ),
    HolidayRule("Independence Day (USA)", OBSERVED, 7, 4, closes=True, is_org=True),
    HolidayRule(
        "Labor Day", WEEKDAY_IN_RANGE, 9, 1, 7, MONDAY, closes=True, is_org=True
    ),
    HolidayRule("Columbus Day", WEEKDAY_IN_RANGE, 10, 8, 14, MONDAY, closes=True),
    HolidayRule("Halloween", FIXED, 10, 31),
    HolidayRule("Veteran's Day", OBSERVED, 11, 11, closes=True),
    HolidayRule(
        "Thanksgiving", WEEKDAY_IN_RANGE, 11, 22, 28, THURSDAY, closes=True, is_org=True
    ),
    HolidayRule("Election Day (USA)", WEEKDAY_IN_RANGE, 11, 2, 8, TUESDAY, year_step=2),
    HolidayRule("Christmas", OBSERVED, 12, 25, closes=True, is_org=True),
)


def min_business_days_per_year(rules: Sequence[HolidayRule] = BUILT_IN_HOLIDAYS) -> int:
    """Return a conservative lower bound (at least 1) on business days per year, for sizing a calendar's range."""
    return max(
        _FEWEST_WEEKDAYS_PER_YEAR
        - MOST_DATES_PER_YEAR * sum(rule.closes for rule in rules),
        1,
    )


class _ApplicableYears(NamedTuple):
    """The years in which a signature is a holiday. ``lag`` is the rule's year minus the observed date's year."""

    first: int | None
    step: int | None
    lag: int
    leap: bool | None

    def include(self, day: Column) -> Column:
        condition = lit(True)
        if self.first is not None:
            condition &= F.year(day) >= self.first - self.lag
        if self.step is not None:
            condition &= (F.year(day) + self.lag) % self.step == 0
        if self.leap is not None:
            condition &= in_leap_year(day) == self.leap
        return condition


def _encode_signature[Number: (int, Column)](
    month: Number, day: Number, weekday: Number
) -> Number:
    """Encode month, day and weekday as one integer, e.g. 12256 for Friday, December 25."""
    return month * 1000 + day * 10 + weekday


def _weekday(day: dt.date) -> int:
    return day.isoweekday() % 7 + 1


def get_rule_dates(
    year: int, rule: HolidayRule, keep_fridays: bool = True
) -> list[dt.date]:
    """Return a rule's dates for a year in which it applies. An observed date may fall in an adjacent year."""
    month_dates = [
        dt.date(year, rule.month, day + 1)
        for day in range(calendar.monthrange(year, rule.month)[1])
    ]
    if rule.kind in WEEKDAY_KINDS:
        candidates = (
            month_dates[-7:]
            if rule.kind == LAST_WEEKDAY
            else month_dates[rule.day_from - 1 : rule.day_to]
        )
        return [day for day in candidates if _weekday(day) == rule.day_of_week]
    actual_dates = month_dates[rule.day_from - 1 : rule.day_from]
    if rule.kind == FIXED:
        return actual_dates
    eligible_dates = [
        day for day in actual_dates if keep_fridays or _weekday(day) != FRIDAY
    ]
    return [
        day + dt.timedelta(OBSERVED_MOVES.get(_weekday(day), 0))
        for day in eligible_dates
    ]


def _build_rule_index(
    rules: Iterable[HolidayRule], keep_fridays: bool
) -> dict[_ApplicableYears, dict[int, int]]:
    """Map each holiday signature to the position of its last matching rule, grouped by applicable years."""
    rule_index = defaultdict(dict)
    for position, rule in enumerate(rules):
        leap_flags_by_key = defaultdict(set)
        for year in _YEARS_OF_EVERY_SHAPE:
            for day in get_rule_dates(year, rule, keep_fridays):
                lag = year - day.year if rule.first_year or rule.year_step else 0
                leap_flags_by_key[
                    _encode_signature(day.month, day.day, _weekday(day)), lag
                ].add(calendar.isleap(day.year))
        for (signature, lag), leap_flags in leap_flags_by_key.items():
            years = _ApplicableYears(
                rule.first_year,
                rule.year_step,
                lag,
                leap_flags.pop() if len(leap_flags) == 1 else None,
            )
            rule_index[years][signature] = position
    return rule_index


def _date_signature(day: Column) -> Column:
    return _encode_signature(F.month(day), dayofmonth(day), dayofweek(day))


def matches_any_rule(
    day: Column, rules: Iterable[HolidayRule], keep_fridays: bool = True
) -> Column:
    """Return whether any rule matches the date.

    If ``keep_fridays`` is false, observed holidays whose actual date is a Friday are skipped, as in parity mode.
    """
    signature = _date_signature(day)
    conditions = [
        signature.isin(*lookup) & years.include(day)
        for years, lookup in _build_rule_index(rules, keep_fridays).items()
    ]
    return (
        reduce(operator.or_, conditions) if conditions else when(day.isNotNull(), False)
    )


def _last_matching_rule_name(
    day: Column, rules: Sequence[HolidayRule], keep_fridays: bool
) -> Column:
    signature = _date_signature(day)
    matches = [lit(-1)]
    for years, lookup in _build_rule_index(rules, keep_fridays).items():
        position_map = expr(
            f"map({', '.join(f'{key}, {position}' for key, position in lookup.items())})"
        )
        matches.append(
            when(years.include(day), try_element_at(position_map, signature))
        )
    return get(
        lit([rule.name for rule in rules]).cast("array<string>"),
        array_max(array(*matches)),
    )


def holiday_columns(
    day: Column,
    rules: Sequence[HolidayRule] = BUILT_IN_HOLIDAYS,
    keep_fridays: bool = True,
) -> dict[str, Column]:
    """Return the holiday flags and name. Any match sets a flag; the last matching rule determines the name."""
    is_holiday = matches_any_rule(day, rules, keep_fridays)
    return {
        "is_holiday": is_holiday,
        "is_org_holiday": matches_any_rule(
            day, [rule for rule in rules if rule.is_org], keep_fridays
        ),
        "holiday_name": when(
            is_holiday, _last_matching_rule_name(day, rules, keep_fridays)
        ),
    }


def is_business_day(
    day: Column,
    rules: Sequence[HolidayRule] = BUILT_IN_HOLIDAYS,
    keep_fridays: bool = True,
) -> Column:
    """Return whether the date is a weekday (Monday to Friday) that matches no closure rule."""
    return is_weekday(day) & ~matches_any_rule(
        day, [rule for rule in rules if rule.closes], keep_fridays
    )
