"""Tests for calendar maintenance jobs: incremental writes, quarantining and idempotency."""

import datetime as dt
import re
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from daymark import CalendarStore, build_unit_calendars
from daymark.jobs.history import CalendarHistory
from daymark.operators import folding, units
from daymark.plans.calendars import calendar_reload
from daymark.sources.tables import SCHEMAS, read_table
from tests.awkward import write_table
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.costs import measured

day = dt.date.fromisoformat
AS_OF = dt.datetime(2024, 12, 24, 6)


def calendar(calendar_id, start, end):
    return calendar_id, None, None, start and day(start), day(end), AS_OF


CALENDAR_WITHOUT_START = calendar(3, None, "2024-01-01")


@pytest.fixture(scope="module")
def definitions(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("definitions")
    calendar_rows = [
        calendar(1, "2024-12-20", "2025-01-03"),
        calendar(2, "1990-01-01", "1990-01-10"),
        CALENDAR_WITHOUT_START,
    ]
    write_table(data_dir, "calendars", calendar_rows)
    boxing_day = (
        1,
        1,
        10,
        "Boxing Day",
        "fixed",
        12,
        26,
        None,
        None,
        None,
        None,
        True,
        True,
    )
    write_table(
        data_dir, "holiday_rules", [boxing_day, (2, 1, 10, "Never", "fixed", 13, 1)]
    )
    return read_table(spark, str(data_dir), "calendars"), read_table(
        spark, str(data_dir), "holiday_rules"
    )


@pytest.fixture(scope="module")
def first_build(spark, definitions, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("first_build")
    assert CalendarStore(spark, str(store_dir)).build(*definitions) == 25
    return store_dir


@pytest.fixture
def path(first_build, tmp_path):
    return str(shutil.copytree(first_build, tmp_path / "store"))


@pytest.fixture
def no_broadcasts(set_option):
    """Disable broadcast joins so jobs take the code path for large lookup tables."""
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="module")
def two_year_build(spark, definitions, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("two_year_build")
    write_table(
        data_dir,
        "calendars",
        [
            calendar(calendar_id, "2023-01-01", "2024-12-31")
            for calendar_id in range(100)
        ],
    )
    CalendarStore(spark, f"{data_dir}/store").build(
        read_table(spark, str(data_dir), "calendars"), definitions[1]
    )
    return data_dir / "store"


@pytest.fixture
def large_store(spark, two_year_build, tmp_path):
    return CalendarStore(
        spark, str(shutil.copytree(two_year_build, tmp_path / "large"))
    )


def get_rewritten_partitions(spark, store, dirs_before):
    rewritten_df = spark.read.parquet(*set(store.days.folders()) - set(dirs_before))
    return collect_sorted_rows(
        rewritten_df.select("calendar_id", "calendar_year").distinct()
    )


def test_build_quarantines_invalid_calendars_and_rules(spark, path):
    store = CalendarStore(spark, path)
    assert collect_sorted_rows(
        store.refused_calendars.read(), "calendar_id", "status"
    ) == [(3, "missing_bound")]
    assert collect_sorted_rows(store.refused_rules.read(), "rule_id", "status") == [
        (2, "bad_month")
    ]


def test_build_sorts_before_adding_derived_columns(spark, definitions, tmp_path):
    store = CalendarStore(spark, str(tmp_path))
    store.days.replace(store._checked_rows(*definitions))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    sort_widths = re.findall(r"\) Sort.*\nInput \[(\d+)]", write_plan)
    assert (
        "WriteFiles" in write_plan and sort_widths and max(map(int, sort_widths)) < 12
    )


def test_reload_replaces_only_valid_calendars_and_recovers_from_interruption(
    spark, path, tmp_path, stop_before_publishing
):
    calendar_rows = [
        calendar(1, "2060-01-01", "2060-01-02"),
        calendar(2, "1991-01-01", "1990-01-01"),
        CALENDAR_WITHOUT_START,
    ]
    write_table(tmp_path, "calendars", calendar_rows)
    write_table(tmp_path, "holiday_rules", [])
    before_df = CalendarStore(spark, path).days.read()

    stop_before_publishing("days", version=2)
    with pytest.raises(InterruptedError):
        calendar_reload(spark, str(tmp_path), path)
    assert_same_rows(CalendarStore(spark, path).days.read(), before_df.toArrow())

    for _ in range(2):
        assert collect_sorted_rows(calendar_reload(spark, str(tmp_path), path)) == [
            (1, "loaded", 2, 2, day("2060-01-01"), day("2060-01-02")),
            (2, "reversed", 0, 10, day("1990-01-01"), day("1990-01-10")),
            (3, "missing_bound", 0, 0, None, None),
        ]
    after_df = CalendarStore(spark, path).days.read()
    assert_same_rows(
        after_df.filter("calendar_id = 2"),
        before_df.filter("calendar_id = 2").toArrow(),
    )


def test_extend_matches_full_build_without_rewriting_partitions(
    spark, definitions, path, stop_before_publishing
):
    calendars_df, rules_df = definitions
    dirs_before = CalendarStore(spark, path).days.folders()
    stop_before_publishing("days", version=2)
    with pytest.raises(InterruptedError):
        CalendarStore(spark, path).extend(calendars_df, rules_df)

    store = CalendarStore(spark, path)
    first_report, second_report = (
        collect_sorted_rows(store.extend(calendars_df, rules_df)) for _ in range(2)
    )
    assert first_report == second_report
    assert [row[:4] for row in first_report] == [
        (1, 742, day("2026-12-31"), 727),
        (2, 730, day("1991-12-31"), 720),
    ]
    assert set(dirs_before) < set(store.days.folders())
    extended_df = calendars_df.withColumn(
        "end_date", F.expr("make_date(year(end_date) + 1, 12, 31)")
    )
    assert_same_rows(
        store.days.read(), build_unit_calendars(extended_df, rules_df).toArrow()
    )


def test_calendar_at_max_date_does_not_block_extending_others(
    spark, definitions, tmp_path
):
    ranges = [
        (1, "9999-12-01", "9999-12-31"),
        (2, "9999-12-01", "9999-12-20"),
        (3, "2024-12-31", "2024-12-31"),
    ]
    write_table(tmp_path, "calendars", [calendar(*bounds) for bounds in ranges])
    calendars_df = read_table(spark, str(tmp_path), "calendars")
    store = CalendarStore(spark, f"{tmp_path}/store")
    store.build(calendars_df, definitions[1])
    assert collect_sorted_rows(
        store.extend(calendars_df, definitions[1]), "calendar_id", "rows_added"
    ) == [(1, 0), (2, 11), (3, 365)]


def test_single_edit_rewrites_only_affected_bucket_and_years(
    spark, definitions, tmp_path
):
    write_table(
        tmp_path,
        "calendars",
        [
            calendar(calendar_id, "2021-01-01", "2026-12-31")
            for calendar_id in range(11, 17)
        ],
    )
    store = CalendarStore(spark, f"{tmp_path}/store", buckets=64)
    store.build(read_table(spark, str(tmp_path), "calendars"), definitions[1])
    # Making January 2 a non-business day also changes next_business_day for the preceding December 31.
    for date, years in {"2024-06-12": [2024], "2025-01-02": [2024, 2025]}.items():
        dirs_before = store.days.folders()
        edit = (1, 11, day(date), "is_business_day", "false", AS_OF, None)
        store.merge_edits(spark.createDataFrame([edit], SCHEMAS["calendar_edits"]))
        assert get_rewritten_partitions(spark, store, dirs_before) == [
            (11, year) for year in years
        ]


def test_history_returns_point_in_time_calendar(spark, definitions, tmp_path):
    def make_edit(edit_id, hour, value):
        return (
            edit_id,
            1,
            day("2024-12-23"),
            "is_business_day",
            value,
            AS_OF.replace(hour=hour),
            None,
        )

    edits = [
        make_edit(1, 1, "true"),
        make_edit(2, 2, "true"),
        make_edit(3, 2, "false"),
        make_edit(4, 3, "false"),
        make_edit(5, 4, "true"),
    ]
    history = CalendarHistory(spark, str(tmp_path))
    history.record(
        build_unit_calendars(*definitions),
        spark.createDataFrame(edits * 2, SCHEMAS["calendar_edits"]),
    )
    for hour, expected in {
        1: (1, True),
        2: (2, False),
        3: (2, False),
        4: (3, True),
    }.items():
        rows_by_date = {
            row.calendar_date: row
            for row in history.as_of(AS_OF.replace(hour=hour)).collect()
        }
        assert len(rows_by_date) == 25
        assert (
            rows_by_date[day("2024-12-23")].version,
            rows_by_date[day("2024-12-23")].is_business_day,
        ) == expected


def test_refresh_updates_only_stale_flags(spark, path):
    store = CalendarStore(spark, path)
    flag_columns = ("is_current_date", "is_current_year")
    before_df = store.days.read()
    dirs_before = store.days.folders()
    assert collect_sorted_rows(store.refresh_flags(AS_OF + dt.timedelta(days=1))) == [
        (1, day("2024-12-24"), True, True, False, True),
        (1, day("2024-12-25"), False, True, True, True),
    ]
    assert_same_rows(
        store.days.read().drop(*flag_columns), before_df.drop(*flag_columns).toArrow()
    )
    assert get_rewritten_partitions(spark, store, dirs_before) == [(1, 2024)]
    assert store.refresh_flags(AS_OF + dt.timedelta(days=1)).isEmpty()


def test_bulk_merge_avoids_shuffling_days_table(spark, large_store, no_broadcasts):
    edits = [
        (
            calendar_id,
            calendar_id,
            day("2024-06-12"),
            "is_business_day",
            "false",
            AS_OF,
            None,
        )
        for calendar_id in range(100)
    ]
    before_df = large_store.days.read()
    with measured(spark) as metrics:
        large_store.merge_edits(spark.createDataFrame(edits, SCHEMAS["calendar_edits"]))
    assert (
        0 < metrics.shuffled_bytes < 40 * before_df.count()
        and metrics.widest("Sort") < 30
    )
    update_exprs = {
        "is_business_day": "is_business_day AND calendar_date <> '2024-06-12'",
        "previous_business_day": "IF(calendar_date = '2024-06-13', DATE '2024-06-11', previous_business_day)",
        "next_business_day": "IF(calendar_date = '2024-06-11', DATE '2024-06-13', next_business_day)",
    }
    expected_df = before_df.withColumns(
        {name: F.expr(expr) for name, expr in update_exprs.items()}
    )
    assert_same_rows(large_store.days.read(), expected_df.toArrow())


def test_collapse_and_expand_years_round_trip_preserves_gaps(spark, large_store):
    days_df = large_store.days.read().filter(
        "hash(calendar_id, date_key) % 5 <> 0 AND calendar_id < 9"
    )
    calendar_specific_df = days_df.select(
        *folding.ROW_KEY, *folding.CALENDAR_SPECIFIC_COLUMNS
    )
    restored_df = folding.expand_years(
        folding.collapse_years(calendar_specific_df)
    ).withColumns(folding.date_columns())
    assert_same_rows(restored_df.select(*days_df.columns), days_df.toArrow())


def test_merge_preserves_customized_date_columns(
    spark, definitions, tmp_path, no_broadcasts
):
    store = CalendarStore(spark, str(tmp_path))
    days_df = build_unit_calendars(*definitions)
    store.days.replace(
        days_df.withColumn(
            "day_name", F.expr("IF(calendar_year = 1990, upper(day_name), day_name)")
        )
    )
    holiday_name_expr = F.expr("IF(day_of_month = 2, 'Stocktaking', holiday_name)")
    expected_df = store.days.read().withColumn("holiday_name", holiday_name_expr)
    edit_dates = {1: day("2025-01-02"), 2: day("1990-01-02")}
    edits = [
        (calendar_id, calendar_id, date, "holiday_name", "Stocktaking", AS_OF, None)
        for calendar_id, date in edit_dates.items()
    ]
    merged_df = store.merge_edits(
        spark.createDataFrame(edits, SCHEMAS["calendar_edits"])
    )
    expected_df = expected_df.withColumn(
        "edits_accepted", F.expr("bigint(day_of_month = 2)")
    )
    assert_same_rows(merged_df.select(*expected_df.columns), expected_df.toArrow())


def test_reload_avoids_sorting_or_shuffling_wide_rows(
    spark, definitions, large_store, no_broadcasts
):
    unchanged_df = large_store.days.read().filter("calendar_id NOT IN (1, 2)")
    with measured(spark) as metrics:
        large_store.reload(*definitions)
    assert 0 < metrics.widest("Exchange") < 30 and metrics.widest("Sort") < 30
    assert_same_rows(
        large_store.days.read(),
        unchanged_df.union(build_unit_calendars(*definitions)).toArrow(),
    )


def test_refresh_avoids_sorting_wide_rows_or_shuffling_unchanged_years(
    spark, large_store, no_broadcasts
):
    before_df = large_store.days.read()
    large_store.days.replace(
        before_df.withColumn(
            "is_current_date", F.expr("is_current_date AND calendar_id > 3")
        )
    )
    with measured(spark) as metrics:
        changed_rows = collect_sorted_rows(large_store.refresh_flags(AS_OF))
    assert changed_rows == [
        (calendar_id, AS_OF.date(), False, True, True, True) for calendar_id in range(4)
    ]
    assert (
        0 < metrics.widest("Sort") < 30
        and metrics.shuffled_bytes < 2 * before_df.count()
    )
    assert_same_rows(large_store.days.read(), before_df.toArrow())


def test_catalog_table_stays_compact_across_versions(spark, large_store, no_broadcasts):
    def get_stored_bytes():
        files_df = spark.read.format("binaryFile").load(
            large_store.days.folders(), recursiveFileLookup=True
        )
        return files_df.agg(F.sum("length")).first()[0]

    large_store.days.expose_as("small_versions")
    initial_bytes = get_stored_bytes()
    edits = [
        (calendar_id, calendar_id, day("2024-06-12"), "is_holiday", "true", AS_OF, None)
        for calendar_id in range(100)
    ]
    large_store.merge_edits(spark.createDataFrame(edits, SCHEMAS["calendar_edits"]))
    large_store.refresh_flags(AS_OF.replace(year=2023))
    assert (
        spark.table("small_versions")
        .filter("is_holiday AND calendar_date = '2024-06-12'")
        .count()
        == 100
    )
    assert get_stored_bytes() < 2 * initial_bytes and all(
        ".zstd." in name for name in large_store.days.read().inputFiles()
    )


def test_build_output_supports_parallel_reads_and_filtering(
    spark, definitions, tmp_path, monkeypatch
):
    monkeypatch.setattr("daymark.jobs.calendar_store.tasks_for", lambda *_: 1)
    write_table(
        tmp_path,
        "calendars",
        [
            calendar(calendar_id, "2023-01-01", "2023-12-31")
            for calendar_id in range(10, 610)
        ],
    )
    store = CalendarStore(spark, f"{tmp_path}/store", buckets=1)
    assert (
        store.build(read_table(spark, str(tmp_path), "calendars"), definitions[1])
        == 219_000
    )
    days_df = store.days.read()
    assert collect_sorted_rows(
        days_df.groupBy("_metadata.file_path").count(), "count"
    ) == [(19_000,), (200_000,)]
    assert days_df.filter("holiday_name = 'Halloween'").count() == 600
    assert (
        days_df.filter("holiday_name IS NULL").count()
        == days_df.agg(count_if(~col("is_holiday"))).first()[0]
        > 0
    )


def test_parity_build_codegen_stays_under_jit_method_size_limit(
    definitions, set_option, capsys
):
    set_option("spark.sql.adaptive.enabled", "false")
    units.build_legacy_calendars(definitions[0]).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
