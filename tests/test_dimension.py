"""Tests for the single-calendar dimension: column values, rules and publishing."""

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from daymark import (
    CalendarSpec,
    build_calendar,
    build_unit_calendars,
    holiday_seasons,
    write_calendar,
)
from daymark.schema import CALENDAR_COLUMNS
from tests import naive
from tests.comparison import assert_same_rows, collect_sorted_rows

day = dt.date.fromisoformat

CORRECTED_SPEC = CalendarSpec(as_of=dt.datetime(2000, 6, 15, 12))
LEGACY_SPEC = replace(CORRECTED_SPEC, parity=True)
ONE_MONTH_SPEC = replace(CORRECTED_SPEC, start=day("2024-02-01"), end=day("2024-02-29"))
parametrize_modes = pytest.mark.parametrize(
    "spec", [CORRECTED_SPEC, LEGACY_SPEC], ids=["corrected", "parity"]
)


@pytest.fixture(scope="module")
def built(spark):
    """Return the full calendar for both modes, keyed by spec and then by date."""
    rows_by_spec = {
        spec: build_calendar(spark, spec).toArrow().to_pylist()
        for spec in (CORRECTED_SPEC, LEGACY_SPEC)
    }
    assert [len(rows) for rows in rows_by_spec.values()] == [36890, 36890]
    return {
        spec: {row["calendar_date"]: row for row in rows}
        for spec, rows in rows_by_spec.items()
    }


@parametrize_modes
def test_column_order_and_types_match_schema(spark, spec):
    assert len(CALENDAR_COLUMNS) == 59
    assert build_calendar(spark, spec).dtypes == [
        (column.name, column.type) for column in CALENDAR_COLUMNS
    ]


@parametrize_modes
def test_every_row_matches_naive_implementation(built, spec):
    for date in naive.date_range(spec.start, spec.end):
        assert built[spec][date] == naive.build_calendar_row(date, spec)


@pytest.mark.parametrize(
    ("column", "legacy", "corrected"),
    [
        ("is_weekday", 26350, 26350),
        ("is_business_day", 25397, 25340),
        ("is_holiday", 1408, 1465),
        ("is_org_holiday", 563, 606),
        ("is_holiday_season", 3838, 3839),
        ("previous_business_day", 36890 - 11752, 36890),
        ("next_business_day", 36890 - 11752, 36890),
    ],
)
def test_truthy_value_counts_per_column(built, column, legacy, corrected):
    counts = [
        sum(bool(row[column]) for row in built[spec].values())
        for spec in (LEGACY_SPEC, CORRECTED_SPEC)
    ]
    assert counts == [legacy, corrected]


@pytest.mark.parametrize(
    ("date", "key", "ordinal", "weeks", "week_start"),
    [
        ("2000-01-01", 36526, "1st", (1, 1, 1), "1999-12-26"),
        ("2000-01-02", 36527, "2nd", (2, 2, 1), "2000-01-02"),
        ("2000-12-31", 36891, "31st", (54, 6, 14), "2000-12-31"),
        ("2024-09-13", 45548, "13th", (37, 2, 11), "2024-09-08"),
        ("2100-12-31", 73415, "31st", (53, 5, 14), "2100-12-26"),
    ],
)
def test_known_keys_and_weeks(built, date, key, ordinal, weeks, week_start):
    row = built[CORRECTED_SPEC][day(date)]
    assert (row["date_key"], row["day_ordinal"], row["week_start"]) == (
        key,
        ordinal,
        day(week_start),
    )
    assert (row["week_of_year"], row["week_of_month"], row["week_of_quarter"]) == weeks


@pytest.mark.parametrize(
    ("date", "name", "is_open", "missed_by_legacy"),
    [
        ("2020-12-25", "Christmas", False, True),
        ("2021-05-31", "Memorial Day", False, False),
        ("2021-12-31", "New Year's Day", False, False),
        ("2022-01-01", None, False, False),
        ("2022-11-01", None, True, False),
        ("2022-11-08", "Election Day (USA)", True, False),
        ("2022-12-26", "Christmas", False, False),
        ("2023-11-07", None, True, False),
        ("2024-02-14", "Valentine's Day", True, False),
        ("2025-07-04", "Independence Day (USA)", False, True),
    ],
)
def test_known_holidays(built, date, name, is_open, missed_by_legacy):
    rows = (built[spec][day(date)] for spec in (CORRECTED_SPEC, LEGACY_SPEC))
    corrected, legacy = ((row["holiday_name"], row["is_business_day"]) for row in rows)
    assert corrected == (name, is_open)
    assert legacy == ((None, True) if missed_by_legacy else corrected)


def test_holiday_counts_in_corrected_and_parity_modes(built):
    corrected_counts, legacy_counts = (
        Counter(row["holiday_name"] for row in built[spec].values())
        for spec in (CORRECTED_SPEC, LEGACY_SPEC)
    )
    del corrected_counts[None], legacy_counts[None]
    assert len(corrected_counts) == 15
    assert {
        name: count for name, count in corrected_counts.items() if count != 101
    } == {"Election Day (USA)": 51}
    missed_by_legacy = {
        "New Year's Day": 14,
        "Independence Day (USA)": 15,
        "Veteran's Day": 14,
        "Christmas": 14,
    }
    assert corrected_counts - legacy_counts == missed_by_legacy


@pytest.mark.parametrize(
    ("date", "legacy", "corrected"),
    [
        ("2024-01-31", ("2024-01-30", None), ("2024-01-30", "2024-02-01")),
        ("2024-07-03", ("2024-07-02", "2024-07-04"), ("2024-07-02", "2024-07-05")),
        ("2024-07-06", (None, None), ("2024-07-05", "2024-07-08")),
        ("2000-01-03", (None, "2000-01-04"), ("1999-12-30", "2000-01-04")),
    ],
)
def test_known_previous_and_next_business_days(built, date, legacy, corrected):
    for spec, expected in ((LEGACY_SPEC, legacy), (CORRECTED_SPEC, corrected)):
        row = built[spec][day(date)]
        assert [row["previous_business_day"], row["next_business_day"]] == [
            iso_date and day(iso_date) for iso_date in expected
        ]


@parametrize_modes
@pytest.mark.parametrize(
    ("start", "end"), [("1982-01-13", "1983-01-20"), ("2024-12-25", "2024-12-25")]
)
def test_short_ranges(spark, spec, start, end):
    spec = replace(spec, start=day(start), end=day(end))
    expected = [
        naive.build_calendar_row(date, spec)
        for date in naive.date_range(spec.start, spec.end)
    ]
    assert (
        build_calendar(spark, spec).orderBy("calendar_date").toArrow().to_pylist()
        == expected
    )


def test_unit_calendar_without_rules_matches_default_calendar(spark):
    schema = "calendar_id bigint, start_date date, end_date date, as_of timestamp_ntz"
    unit_df = spark.createDataFrame(
        [(1, CORRECTED_SPEC.start, CORRECTED_SPEC.end, CORRECTED_SPEC.as_of)], schema
    )
    assert_same_rows(
        build_unit_calendars(unit_df).drop("calendar_id"),
        build_calendar(spark, CORRECTED_SPEC).toArrow(),
    )


def test_holiday_seasons_overlapping_date_range(spark):
    spec = replace(CORRECTED_SPEC, start=day("2024-06-01"), end=day("2025-01-31"))
    assert collect_sorted_rows(holiday_seasons(spark, spec)) == [
        (2024, day("2024-11-28"), day("2025-01-01"))
    ]
    assert holiday_seasons(spark, replace(spec, parity=True)).isEmpty()
    assert (
        holiday_seasons(spark, CORRECTED_SPEC).count(),
        holiday_seasons(spark, LEGACY_SPEC).count(),
    ) == (102, 101)


def test_load_timestamp_is_stable_across_actions(spark):
    loaded_at_df = (
        build_calendar(spark, replace(ONE_MONTH_SPEC, as_of=None))
        .select("loaded_at")
        .distinct()
    )
    ((loaded_at,),) = first_result = collect_sorted_rows(loaded_at_df)
    assert collect_sorted_rows(loaded_at_df) == first_result
    assert abs(dt.datetime.now() - loaded_at) < dt.timedelta(minutes=10)


def build_invalid_calendar(spark):
    def override_on_days(days_of_month, column, value):
        return when(col("day_of_month").isin(days_of_month), value).otherwise(
            col(column)
        )

    overrides = {
        "date_key": override_on_days([1, 2], "date_key", None),
        "calendar_date": override_on_days(3, "calendar_date", None),
        "holiday_name": override_on_days(4, "holiday_name", "x" * 51),
        "holiday_season_name": override_on_days(4, "holiday_season_name", "🗓" * 50),
    }
    calendar_df = build_calendar(spark, ONE_MONTH_SPEC)
    return calendar_df.withColumns(overrides).union(
        calendar_df.filter("day_of_month BETWEEN 4 AND 6")
    )


def test_write_calendar_overwrites_catalog_table(spark):
    write_calendar(
        build_calendar(spark, replace(ONE_MONTH_SPEC, end=ONE_MONTH_SPEC.start)),
        table="published_days",
    )
    calendar_df = build_calendar(spark, ONE_MONTH_SPEC)
    assert collect_sorted_rows(write_calendar(calendar_df, table="published_days")) == [
        ("published_days", 29)
    ]
    assert_same_rows(spark.sql("SELECT * FROM published_days"), calendar_df.toArrow())
