"""Validate and expand holiday rules stored as table rows.

Each rule directly generates its few dates per year, so the cost is O(rules * years). Rules are never
evaluated against every date, and a calendar's rules are never collected in one place.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    dayofmonth,
    dayofweek,
    explode,
    expr,
    from_json,
    inline,
    last_day,
    least,
    length,
    lit,
    make_date,
    pmod,
    sequence,
    struct,
    when,
)

from daymark.functions.holidays import (
    LAST_WEEKDAY,
    MAX_NAME_LENGTH,
    OBSERVED,
    OBSERVED_MOVES,
    RULE_KINDS,
    WEEKDAY_IN_RANGE,
    WEEKDAY_KINDS,
    HolidayRule,
)

VALID_STATUS = "ok"

_RULE_FIELDS = """
    precedence struct<is_own boolean, rule_order int, rule_id bigint>, holiday_name string, rule_kind string,
    rule_month int, day_from int, day_to int, day_of_week int, first_year int, year_step int,
    closes boolean, is_org boolean"""


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def audit_rules(rules: DataFrame) -> DataFrame:
    """Add ``status``: ``ok`` or the first validation error. Fields that the rule's kind does not use are ignored."""
    kind = col("rule_kind")
    day_from = col("day_from")
    status = (
        when(_is_false_or_null(kind.isin(*RULE_KINDS)), "bad_kind")
        .when(_is_false_or_null(length("holiday_name") <= MAX_NAME_LENGTH), "bad_name")
        .when(_is_false_or_null(col("rule_month").between(1, 12)), "bad_month")
        .when(
            (kind != LAST_WEEKDAY) & _is_false_or_null(day_from.between(1, 31)),
            "bad_day",
        )
        .when(
            (kind == WEEKDAY_IN_RANGE)
            & _is_false_or_null(col("day_to").between(day_from, 31)),
            "bad_day",
        )
        .when(
            kind.isin(*WEEKDAY_KINDS)
            & _is_false_or_null(col("day_of_week").between(1, 7)),
            "bad_weekday",
        )
        .when(col("year_step") < 1, "bad_step")
        .otherwise(VALID_STATUS)
    )
    return rules.withColumn("status", status)


def refused_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that fail validation, with the reason in ``status``."""
    return audit_rules(rules).filter(col("status") != VALID_STATUS)


def get_valid_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that pass validation. Rules with a higher ``precedence`` are applied later."""
    precedence = struct(lit(True).alias("is_own"), "rule_order", "rule_id")
    flags = {name: coalesce(name, lit(False)) for name in ("closes", "is_org")}
    valid_rules = audit_rules(rules).filter(col("status") == VALID_STATUS)
    return valid_rules.withColumns({"precedence": precedence, **flags}).drop(
        "status", "rule_order", "rule_id"
    )


def with_shared_rules(df: DataFrame, shared_rules: Sequence[HolidayRule]) -> DataFrame:
    """Explode each row into one row per shared rule, in :func:`get_valid_rules` format but with lower precedence."""
    rows = [
        {
            **vars(rule),
            "precedence": {"is_own": False, "rule_order": position},
            "holiday_name": rule.name,
            "rule_kind": rule.kind,
            "rule_month": rule.month,
        }
        for position, rule in enumerate(shared_rules)
    ]
    return df.select(
        "*", inline(from_json(lit(json.dumps(rows)), f"array<struct<{_RULE_FIELDS}>>"))
    )


def _day_of_month_bounds(month_start: Column) -> dict[str, Column]:
    """Return ``_from`` and ``_to``, between which a rule matches every seventh day, before any observed-day shift."""
    kind = col("rule_kind")
    month_length = dayofmonth(last_day(month_start))
    earliest = when(kind == LAST_WEEKDAY, month_length - 6).otherwise(col("day_from"))
    latest = when(kind == WEEKDAY_IN_RANGE, col("day_to")).when(
        kind != LAST_WEEKDAY, col("day_from")
    )
    weekday_offset = pmod(
        col("day_of_week") - dayofweek(date_add(month_start, earliest - 1)), 7
    )
    return {
        "_from": earliest
        + when(kind.isin(*WEEKDAY_KINDS), weekday_offset).otherwise(0),
        "_to": least(latest, month_length),
    }


def expand_rule_dates(rules: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each valid rule into one row per matching ``calendar_date`` from ``start`` to ``end``."""
    year, month_start, day_from, day_to = map(
        col, ("_year", "_month_start", "_from", "_to")
    )
    # An observed holiday can shift into the range from the day before or after it.
    years = sequence(F.year(date_sub(start, 1)), F.year(date_add(end, 1)))
    is_active_year = (year >= coalesce("first_year", year)) & (
        year % coalesce("year_step", lit(1)) == 0
    )
    weekday = when(
        col("rule_kind") == OBSERVED, dayofweek(date_add(month_start, day_from - 1))
    )
    observed_shift = coalesce(
        *(
            when(weekday == weekend_day, days)
            for weekend_day, days in OBSERVED_MOVES.items()
        ),
        lit(0),
    )
    bounds = (
        date_add(month_start, day + observed_shift - 1) for day in (day_from, day_to)
    )
    matching_dates = when(
        is_active_year & (day_from <= day_to),
        sequence(*bounds, expr("INTERVAL 7 DAYS")),
    )
    return (
        rules.withColumn("_year", explode(years))
        .withColumn("_month_start", make_date(year, "rule_month", lit(1)))
        .withColumns(_day_of_month_bounds(month_start))
        .select(*rules.columns, explode(matching_dates).alias("calendar_date"))
        .filter(col("calendar_date").between(start, end))
    )
