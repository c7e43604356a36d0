"""Tests for business-day arithmetic, date spines and gap filling."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daymark import (
    BUILT_IN_HOLIDAYS,
    CalendarSpec,
    HolidayRule,
    date_spine,
    fill_date_gaps,
    shift_business_days,
    with_business_neighbors,
    with_days_between,
)
from daymark.operators import joins
from daymark.operators.settlement import with_joint_settlement
from daymark.sources.tables import SCHEMAS, read_table
from tests import naive
from tests.comparison import collect_sorted_rows

day = dt.date.fromisoformat
few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)
dates = st.dates(day("2000-01-01"), day("2100-12-31"))

WINTER_BREAK_RULES = (
    *BUILT_IN_HOLIDAYS,
    *(HolidayRule("Break", "fixed", 12, n, closes=True) for n in range(20, 32)),
)


@given(st.lists(st.tuples(dates, st.integers(-200, 200)), min_size=40))
@few_examples
def test_shift_business_days_matches_naive_implementation(spark, shifts):
    facts_df = spark.createDataFrame(shifts, "day date, steps int")
    shifted_df = shift_business_days(
        facts_df, "day", "steps", CalendarSpec(holidays=WINTER_BREAK_RULES)
    )
    assert collect_sorted_rows(shifted_df) == sorted(
        (start, offset, naive.shift(start, offset, WINTER_BREAK_RULES))
        for start, offset in shifts
    )


@given(st.lists(st.tuples(dates, st.integers(-200, 200)), min_size=40))
@few_examples
def test_days_between_matches_naive_count(spark, spans):
    date_pairs = [(start, start + dt.timedelta(length)) for start, length in spans]
    for start, end, *counts in collect_sorted_rows(
        with_days_between(spark.createDataFrame(date_pairs, "a date, b date"), "a", "b")
    ):
        dates_between = naive.date_range(min(start, end), max(start, end))[1:]
        business_days, weekend_days = sum(
            map(naive.is_business_day, dates_between)
        ), sum(date.weekday() > 4 for date in dates_between)
        sign = 1 if start <= end else -1
        expected = [
            sign * count
            for count in (
                business_days,
                weekend_days,
                len(dates_between) - business_days - weekend_days,
            )
        ]
        assert counts == (expected if 2000 <= end.year <= 2100 else [None] * 3)


def test_shift_by_one_matches_next_and_previous_business_day(spark):
    days_df = with_business_neighbors(
        date_spine(spark, day("2000-01-01"), day("2100-12-31")), "calendar_date"
    )
    for offset, neighbor_column in (
        (1, "next_business_day"),
        (-1, "previous_business_day"),
    ):
        assert (
            shift_business_days(days_df, "calendar_date", offset)
            .filter(f"shifted_date = {neighbor_column}")
            .count()
            == 36890
        )


def test_shift_is_limited_to_one_year_past_calendar_range(spark):
    shifts = [
        (day("2100-12-31"), 200),
        (day("2100-12-31"), 300),
        (day("2101-01-03"), 0),
        (day("2024-01-02"), None),
    ]
    shifted_df = shift_business_days(
        spark.createDataFrame(shifts, "day date, steps int"), "day", "steps"
    )
    assert collect_sorted_rows(shifted_df, "shifted_date") == [
        (naive.shift(day("2100-12-31"), 200),),
        (None,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("business_days", [1, 5])
def test_joint_settlement_skips_both_parties_closures(spark, business_days):
    winter_break = [
        (n, 1, 1, "Break", "fixed", 12, n, None, None, None, None, True, None)
        for n in range(20, 32)
    ]
    january_mondays = (
        99,
        2,
        1,
        "Mondays",
        "weekday_in_range",
        1,
        1,
        31,
        2,
        None,
        None,
        True,
        None,
    )
    rules_df = spark.createDataFrame(
        [*winter_break, january_mondays], SCHEMAS["holiday_rules"]
    )
    combined_rules = (
        *WINTER_BREAK_RULES,
        HolidayRule("Mondays", "weekday_in_range", 1, 1, 31, 2, closes=True),
    )
    start, end = day("2023-06-01"), day("2025-06-01")
    facts_df = date_spine(spark, start, end).selectExpr(
        "*", "1L AS calendar_id", "2L AS counter_calendar_id"
    )
    settled_df = with_joint_settlement(
        facts_df, "calendar_date", rules_df, business_days
    )
    expected = [
        (date, naive.shift(date, business_days, combined_rules))
        for date in naive.date_range(start, end)
    ]
    assert (
        collect_sorted_rows(settled_df, "calendar_date", "settlement_date") == expected
    )


def test_joint_settlement_finds_hot_keys_before_any_shuffle_join(
    spark, awkward_dir, set_option, monkeypatch
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []
    original_estimator = joins._pieces_of_hot_keys

    def estimator_spy(keys, rows_per_piece):
        plans.append(keys._jdf.queryExecution().executedPlan().toString())
        return original_estimator(keys, rows_per_piece)

    monkeypatch.setattr(joins, "_pieces_of_hot_keys", estimator_spy)
    postings_df, rules_df = (
        read_table(spark, str(awkward_dir), name)
        for name in ("postings", "holiday_rules")
    )
    with_joint_settlement(postings_df, "posted_at", rules_df)
    assert len(plans) >= 2 and not [plan for plan in plans if "SortMergeJoin" in plan]


@given(st.dates(day("1600-01-01"), day("9000-01-01")), st.integers(0, 800))
@few_examples
def test_date_spine_has_no_gaps_or_duplicates(spark, start, length):
    end = start + dt.timedelta(length)
    assert [
        date for (date,) in collect_sorted_rows(date_spine(spark, start, end))
    ] == naive.date_range(start, end)


def test_date_spine_rejects_reversed_range(spark):
    with pytest.raises(ValueError, match="before it starts"):
        date_spine(spark, day("2024-01-02"), day("2024-01-01"))


def test_fills_date_gaps_per_key(spark):
    readings = [
        ("a", day("2024-02-28"), 1),
        ("a", day("2024-03-01"), None),
        ("b", day("2020-01-01"), 3),
        ("b", None, 4),
        (None, day("2023-12-31"), 5),
        (None, day("2024-01-02"), 6),
    ]
    series_df = spark.createDataFrame(readings, "key string, day date, value int")
    assert collect_sorted_rows(fill_date_gaps(series_df, ["key"], "day")) == [
        ("a", day("2024-02-28"), 1, False),
        ("a", day("2024-02-29"), None, True),
        ("a", day("2024-03-01"), None, False),
        ("b", day("2020-01-01"), 3, False),
        (None, day("2023-12-31"), 5, False),
        (None, day("2024-01-01"), None, True),
        (None, day("2024-01-02"), 6, False),
    ]
