"""Business-day ordinals for unbounded date ranges.

Weekdays and leap years repeat every 400 years, as do holidays before the earliest and after the latest
``first_year`` of any rule. Dates are shifted by whole cycles into a precomputed range whose years follow a few
dozen business-day patterns. Small literal lookup arrays are therefore enough, with no join or dependence on the data.
"""

import calendar
import datetime as dt
import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofyear,
    greatest,
    least,
    lit,
    split,
    unix_date,
    when,
)

from daymark.functions.dates import floor_div, first_day_of_year
from daymark.functions.holidays import BUILT_IN_HOLIDAYS, HolidayRule, get_rule_dates

_GREGORIAN_YEARS, _GREGORIAN_DAYS = 400, 146_097
_YEAR_SLOTS = 366


def _int_array_literal(values: Iterable[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")


def _rule_applies(rule: HolidayRule, year: int) -> bool:
    return (rule.first_year is None or year >= rule.first_year) and year % (
        rule.year_step or 1
    ) == 0


def _business_day_flags(
    year: int, active_rules: Iterable[tuple[HolidayRule, int]]
) -> list[bool]:
    """Return a business-day flag for each day of the year, given rules paired with a year offset (-1, 0 or 1)."""
    closure_dates = {
        day for rule, lag in active_rules for day in get_rule_dates(year + lag, rule)
    }
    days = (dt.date(year, 1, 1) + dt.timedelta(offset) for offset in range(_YEAR_SLOTS))
    return [
        day.year == year and day.weekday() < 5 and day not in closure_dates
        for day in days
    ]


class BusinessOrdinals:
    """Consecutive business-day ordinals across Spark's entire supported date range."""

    def __init__(self, rules: Sequence[HolidayRule] = BUILT_IN_HOLIDAYS) -> None:
        closure_rules = [rule for rule in rules if rule.closes]
        first_years = [
            rule.first_year for rule in closure_rules if rule.first_year is not None
        ] or [2000]
        self._cycle_years = math.lcm(
            _GREGORIAN_YEARS, *(rule.year_step or 1 for rule in closure_rules)
        )
        self._cycle_days = self._cycle_years // _GREGORIAN_YEARS * _GREGORIAN_DAYS
        self._years = range(
            min(first_years) - 1 - self._cycle_years,
            max(first_years) + 1 + self._cycle_years,
        )
        pattern_ids = {}
        self._shapes = []
        self._shape_of_year = []
        for year in self._years:
            equivalent_year = 2000 + year % _GREGORIAN_YEARS
            active_rules = tuple(
                (rule, lag)
                for rule in closure_rules
                for lag in (-1, 0, 1)
                if _rule_applies(rule, year + lag)
            )
            pattern_key = (
                calendar.weekday(equivalent_year, 1, 1),
                calendar.isleap(equivalent_year),
                active_rules,
            )
            if pattern_ids.setdefault(pattern_key, len(pattern_ids)) == len(
                self._shapes
            ):
                self._shapes.append(_business_day_flags(equivalent_year, active_rules))
            self._shape_of_year.append(pattern_ids[pattern_key])
        self._before = list(
            accumulate(
                (sum(self._shapes[pattern_id]) for pattern_id in self._shape_of_year),
                initial=0,
            )
        )
        self._per_early_cycle = self._before[self._cycle_years]
        self._per_late_cycle = self._before[-1] - self._before[-1 - self._cycle_years]

    def _cycles(
        self, offset: Column, span: int, early_length: int, late_length: int
    ) -> Column:
        """Return how many cycles ``offset`` lies before (negative) or after the range ``[0, span)``."""
        return least(floor_div(offset, early_length), lit(0)) + greatest(
            floor_div(offset - span, late_length) + 1, lit(0)
        )

    def _business_days_in(self, cycles: Column) -> Column:
        return cycles.cast("bigint") * when(
            cycles < 0, self._per_early_cycle
        ).otherwise(self._per_late_cycle)

    def on_or_after(self, day: Column) -> Column:
        """Return the ordinal of the first business day on or after the date."""
        year_offset = F.year(day) - self._years.start
        cycles = self._cycles(
            year_offset, len(self._years), self._cycle_years, self._cycle_years
        )
        year_index = year_offset - cycles * self._cycle_years
        prefix_sums = _int_array_literal(
            count
            for pattern in self._shapes
            for count in accumulate(pattern[:-1], initial=0)
        )
        ordinal_in_year = prefix_sums[
            _int_array_literal(self._shape_of_year)[year_index] * _YEAR_SLOTS
            + dayofyear(day)
            - 1
        ]
        return (
            self._business_days_in(cycles)
            + _int_array_literal(self._before)[year_index]
            + ordinal_in_year
        )

    def with_date(self, df: DataFrame, ordinal: Column, output_col: str) -> DataFrame:
        """Add the date for a business-day ordinal. It is null only beyond Spark's maximum date, in the year 5,881,580."""
        year_starts = _int_array_literal(self._before)
        remainder = col("_rest")
        year_index = col("_year")
        # No year is shorter than a bucket, so an ordinal's bucket starts in either the target year or the previous one.
        bucket_size = min(map(sum, self._shapes))
        if not bucket_size:
            raise ValueError("Business days cannot be dated if some year has none")
        year_by_bucket = _int_array_literal(
            bisect_right(self._before, start) - 1
            for start in range(0, self._before[-1], bucket_size)
        )
        offsets_by_pattern = (
            sorted(range(_YEAR_SLOTS), key=pattern.__getitem__, reverse=True)
            for pattern in self._shapes
        )
        day_offsets = _int_array_literal(
            offset for offsets in offsets_by_pattern for offset in offsets
        )
        day_offset = day_offsets[
            _int_array_literal(self._shape_of_year)[year_index] * _YEAR_SLOTS
            + remainder
            - year_starts[year_index]
        ]
        unix_day = (
            unix_date(first_day_of_year(year_index + self._years.start))
            + day_offset
            + col("_cycles") * self._cycle_days
        )
        cycles = self._cycles(
            ordinal, self._before[-1], self._per_early_cycle, self._per_late_cycle
        )
        return (
            df.withColumn("_cycles", cycles.cast("bigint"))
            .withColumn(
                "_rest", (ordinal - self._business_days_in(col("_cycles"))).cast("int")
            )
            .withColumn("_year", year_by_bucket[floor_div(remainder, bucket_size)])
            .withColumn(
                "_year",
                year_index + (remainder >= year_starts[year_index + 1]).cast("int"),
            )
            .withColumn(output_col, date_from_unix_date(unix_day.try_cast("int")))
            .drop("_cycles", "_rest", "_year")
        )
