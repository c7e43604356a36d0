"""Tests that holiday rules behave the same as date predicates and as table rows."""

import datetime as dt
from dataclasses import replace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, posexplode

from daymark import CalendarSpec, HolidayRule, build_calendar, date_spine
from daymark.functions.holidays import RULE_KINDS, matches_any_rule
from daymark.operators.rules import expand_rule_dates, with_shared_rules
from daymark.plans import calendars
from tests import naive
from tests.awkward import write_table
from tests.comparison import collect_sorted_rows

# The range includes 2100, a century year that is not a leap year.
SPEC = CalendarSpec(dt.date(2085, 1, 1), dt.date(2115, 12, 31))


@st.composite
def rules(draw):
    day_from = draw(st.integers(1, 31))
    return HolidayRule(
        "any",
        draw(st.sampled_from(RULE_KINDS)),
        draw(st.integers(1, 12)),
        day_from,
        draw(st.integers(day_from, 31)),
        draw(st.integers(1, 7)),
        draw(st.none() | st.integers(2080, 2120)),
        draw(st.none() | st.integers(1, 5)),
    )


EDGE_CASE_RULES = [
    HolidayRule(
        "moves into the year before", "observed", 1, 1, first_year=2089, year_step=3
    ),
    HolidayRule("moves into the year after", "observed", 12, 31, year_step=2),
    HolidayRule("leap day", "observed", 2, 29),
    HolidayRule("before a leap day", "observed", 2, 28),
    HolidayRule("after a leap day", "observed", 3, 1),
    HolidayRule("depends on February's length", "last_weekday", 2, day_of_week=4),
    HolidayRule("never", "fixed", 2, 30),
    HolidayRule("every week", "weekday_in_range", 2, 1, 31, 7),
]


@given(st.lists(rules(), min_size=8, max_size=12))
@example(EDGE_CASE_RULES)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
def test_rule_predicates_and_expansion_match_naive_implementation(spark, holiday_rules):
    dates = naive.date_range(SPEC.start, SPEC.end)
    expected = [
        (position, day)
        for position, rule in enumerate(holiday_rules)
        for day in dates
        if naive.matches_rule(rule, day)
    ]

    match_flags = posexplode(
        array(
            *(matches_any_rule(col("calendar_date"), [rule]) for rule in holiday_rules)
        )
    )
    matched_df = (
        date_spine(spark, SPEC.start, SPEC.end)
        .select("calendar_date", match_flags)
        .filter("col")
    )
    assert collect_sorted_rows(matched_df, "pos", "calendar_date") == expected

    numbered_spec = replace(
        SPEC,
        holidays=tuple(
            replace(rule, name=str(position))
            for position, rule in enumerate(holiday_rules)
        ),
    )
    holidays_df = build_calendar(
        spark, numbered_spec, ["calendar_date", "holiday_name"]
    ).dropna()
    assert dict(collect_sorted_rows(holidays_df)) == {
        day: str(position) for position, day in expected
    }

    expanded_df = expand_rule_dates(
        with_shared_rules(spark.range(1), holiday_rules), *SPEC.bounds()
    )
    assert (
        collect_sorted_rows(expanded_df, "precedence.rule_order", "calendar_date")
        == expected
    )


@pytest.mark.parametrize(
    ("holidays", "expected"),
    [
        ((), (False, False, None, True)),
        (
            (
                HolidayRule("First", "fixed", 6, 19, closes=True, is_org=True),
                HolidayRule("Second", "fixed", 6, 19),
            ),
            (True, True, "Second", False),
        ),
    ],
    ids=["no rules", "two rules on one day"],
)
def test_last_matching_rule_sets_name_without_resetting_flags(
    spark, holidays, expected
):
    calendar_df = build_calendar(
        spark, CalendarSpec(dt.date(2024, 6, 19), dt.date(2024, 6, 19), holidays)
    )
    assert collect_sorted_rows(
        calendar_df, "is_holiday", "is_org_holiday", "holiday_name", "is_business_day"
    ) == [expected]


INVALID_FIELD_VALUES = dict(
    kind="Fixed",
    name="x" * 51,
    month=0,
    day_from=None,
    day_to=7,
    day_of_week=8,
    year_step=0,
)


@pytest.mark.parametrize(("field", "value"), INVALID_FIELD_VALUES.items())
def test_rejects_invalid_rule(field, value):
    valid_fields = {
        "name": "Fair",
        "kind": "weekday_in_range",
        "month": 6,
        "day_from": 8,
        "day_to": 14,
        "day_of_week": 2,
    }
    with pytest.raises(ValueError, match=f"invalid {field}"):
        HolidayRule(**{**valid_fields, field: value})


def test_duplicate_of_built_in_holiday_is_redundant_unless_renamed(spark, tmp_path):
    write_table(
        tmp_path,
        "calendars",
        [(n, None, None, dt.date(2024, 1, 1), dt.date(2025, 12, 31)) for n in (1, 2)],
    )
    christmas_fields = ("observed", 12, 25, None, None, None, None, True, True)
    write_table(
        tmp_path,
        "holiday_rules",
        [
            (1, 1, 1, "Christmas", *christmas_fields),
            (2, 2, 1, "Yule", *christmas_fields),
        ],
    )
    effects_df = calendars.holiday_rule_effects(spark, str(tmp_path))
    assert collect_sorted_rows(effects_df, "days_named", "days_renamed", "verdict") == [
        (2, 0, "redundant"),
        (2, 2, "effective"),
    ]


def test_legacy_range_ending_in_may_puts_memorial_day_on_last_monday_in_range(
    spark, tmp_path
):
    may_spec = CalendarSpec(dt.date(2024, 5, 1), dt.date(2024, 5, 15), parity=True)
    write_table(tmp_path, "calendars", [(1, None, None, may_spec.start, may_spec.end)])
    for calendar_df in (
        calendars.calendar_batch_build_parity(spark, str(tmp_path)),
        build_calendar(spark, may_spec),
    ):
        holidays_df = calendar_df.filter(
            "holiday_name = 'Memorial Day' OR is_weekday AND NOT is_business_day"
        )
        flag_columns = ("is_holiday", "is_org_holiday", "is_business_day")
        assert collect_sorted_rows(holidays_df, "calendar_date", *flag_columns) == [
            (dt.date(2024, 5, 13), True, True, False)
        ]
    # The parity diff uses the last Monday of the full month for both modes.
    diff_df = calendars.calendar_parity_diff(spark, str(tmp_path))
    assert diff_df.filter(
        "column_name IN ('holiday_name', 'is_business_day')"
    ).isEmpty()
