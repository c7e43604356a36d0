"""Contract tests for all operators that append calendar columns to a fact table."""

import datetime as dt
from functools import partial

import pytest
from pyspark.sql.functions import lit

import daymark
from daymark import CalendarSpec
from tests import naive

SPEC = CalendarSpec(
    dt.date(2024, 1, 1), dt.date(2025, 12, 31), as_of=dt.datetime(2024, 12, 25, 8)
)

UNBOUNDED_OPERATORS = [
    daymark.with_date_keys,
    daymark.with_date_parts,
    daymark.with_date_labels,
    daymark.with_week_numbers,
    daymark.with_weekday_occurrence,
    daymark.with_period_bounds,
    daymark.with_period_lengths,
    daymark.with_fiscal_periods,
    partial(daymark.with_current_flags, spec=SPEC),
    daymark.with_holidays,
    daymark.with_business_flags,
]
RANGE_BOUNDED_OPERATORS = [
    partial(daymark.with_business_neighbors, spec=SPEC),
    partial(daymark.with_holiday_season, spec=SPEC),
    partial(
        daymark.enrich,
        calendar=SPEC,
        columns=["holiday_name", "date_key", "next_business_day"],
    ),
]
parametrize_operators = pytest.mark.parametrize(
    "operator",
    UNBOUNDED_OPERATORS + RANGE_BOUNDED_OPERATORS,
    ids=lambda operator: getattr(operator, "func", operator).__name__,
)

TIMESTAMPS = [
    None,
    dt.datetime(1600, 2, 29),
    dt.datetime(2011, 12, 30, 12),
    dt.datetime(2024, 12, 25),
    dt.datetime(2024, 12, 25),
    dt.datetime(2024, 12, 31, 23, 59, 59, 999999),
    dt.datetime(2025, 7, 4, 9),
    dt.datetime(9998, 12, 31),
]


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(
        list(enumerate(TIMESTAMPS)), "id int, at timestamp_ntz"
    ).checkpoint()


@parametrize_operators
def test_preserves_rows_regardless_of_session_time_zone(facts, set_option, operator):
    # This time zone skipped 2011-12-30 entirely.
    set_option("spark.sql.session.timeZone", "Pacific/Apia")
    result_df = operator(facts, "at", prefix="x_")
    assert result_df.columns[:2] == facts.columns
    rows = sorted(result_df.toArrow().to_pylist(), key=lambda row: row["id"])
    assert [row["at"] for row in rows] == TIMESTAMPS
    for row, timestamp in zip(rows, TIMESTAMPS):
        in_range = timestamp and (
            operator in UNBOUNDED_OPERATORS
            or SPEC.start <= timestamp.date() <= SPEC.end
        )
        expected = naive.build_calendar_row(timestamp.date(), SPEC) if in_range else {}
        assert [row[name] for name in result_df.columns[2:]] == [
            expected.get(name[2:]) for name in result_df.columns[2:]
        ]


@parametrize_operators
def test_raises_on_column_name_collision(facts, operator):
    output_column = operator(facts, "at").columns[-1]
    with pytest.raises(ValueError, match=output_column):
        operator(facts.withColumn(output_column.upper(), lit(1)), "at")


@parametrize_operators
def test_plan_has_no_shuffles_or_python_udfs(facts, operator, capsys):
    operator(facts, "at").explain()
    plan = capsys.readouterr().out.replace("BroadcastExchange", "")
    assert not [
        node
        for node in ("Exchange", "Python", "NestedLoop", "Cartesian")
        if node in plan
    ]


@parametrize_operators
def test_supports_streaming_input(spark, operator):
    assert operator(spark.readStream.format("rate").load(), "timestamp").isStreaming


def test_with_date_keys_preserves_input_column(spark):
    keyed_df = daymark.with_date_keys(
        daymark.date_spine(spark, SPEC.start, SPEC.start), "calendar_date"
    )
    assert keyed_df.columns == ["calendar_date", "date_key", "date_ts", "date_number"]


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_enrich_from_table_matches_enrich_from_spec(
    spark, facts, set_option, threshold
):
    set_option("spark.sql.autoBroadcastJoinThreshold", threshold)
    calendars = (SPEC, daymark.build_calendar(spark, SPEC))
    from_spec_df, from_table_df = (
        daymark.enrich(facts, "at", calendar, ["holiday_name"])
        for calendar in calendars
    )
    assert sorted(from_spec_df.collect()) == sorted(from_table_df.collect())
