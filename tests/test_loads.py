"""Tests for batch and streaming loads: side outputs, incremental results, failure recovery and idempotency."""

import datetime as dt
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daymark import StoredTable
from daymark.jobs.loads import DailyTotals
from daymark.plans import calendars, loads
from daymark.sources.tables import read_table, stream_table
from daymark.streaming.overrides import CalendarOverrides
from daymark.streaming.streaks import ActivityStreaks
from daymark.streaming.totals import BusinessDateTotals
from tests.awkward import JSON_INJECTION_LINES, EdgeCaseTables, write_table
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)

_OUTSIDE_CALENDAR = "posted_at IS NULL OR year(posted_at) NOT BETWEEN 2000 AND 2100"


def test_feed_ingest_writes_entries_and_quarantine_idempotently(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        report_df = loads.feed_ingest(spark, str(awkward_dir), str(tmp_path))
    entries_df, quarantine_df = (
        StoredTable(spark, f"{tmp_path}/{name}").read()
        for name in ("entries", "quarantine")
    )
    assert collect_sorted_rows(entries_df) == collect_sorted_rows(
        report_df.filter("status = 'loaded'").drop("status")
    )
    assert collect_sorted_rows(
        entries_df.filter("entry_ref = 'a'"), "calendar_date", "amount"
    ) == [(dt.date(2024, 3, 1), Decimal(2))]
    rejected_df = report_df.filter("status NOT IN ('loaded', 'superseded')").join(
        read_table(spark, str(awkward_dir), "feed_lines"), "line_id"
    )
    assert collect_sorted_rows(quarantine_df) == collect_sorted_rows(
        rejected_df, "line_id", "file_name", "line_format", "raw_line", "status"
    )
    status_by_line = dict(collect_sorted_rows(quarantine_df, "raw_line", "status"))
    assert [status_by_line.get(line) for line in JSON_INJECTION_LINES] == [
        "malformed"
    ] * len(JSON_INJECTION_LINES)


def test_enriched_postings_load_overwrites_table_with_selected_columns(
    spark, awkward_dir, tmp_path
):
    first_df = loads.enriched_postings_load(
        spark, str(awkward_dir), str(tmp_path), columns=["day_name"]
    )
    second_df = loads.enriched_postings_load(
        spark, str(awkward_dir), str(tmp_path), columns=["date_key"]
    )
    assert (first_df.columns[4:], second_df.columns[4:]) == (["day_name"], ["date_key"])
    assert (
        first_df.count()
        == second_df.count()
        == second_df.select("posting_id").distinct().count()
    )


def test_audits_write_quarantine_tables(spark, awkward_dir, tmp_path):
    audit_df = calendars.holiday_rule_audit(spark, str(awkward_dir), str(tmp_path))
    rejected_df = StoredTable(spark, f"{tmp_path}/refused_rules").read()
    assert collect_sorted_rows(rejected_df, *audit_df.columns) == collect_sorted_rows(
        audit_df.filter("status <> 'ok'")
    )
    calendars.date_spine(spark, str(awkward_dir), str(tmp_path))
    rejected_df = StoredTable(spark, f"{tmp_path}/refused_calendars").read()
    assert collect_sorted_rows(rejected_df, "calendar_id", "status") == [
        (12, "reversed"),
        (13, "missing_bound"),
        (14, "missing_bound"),
    ]


def test_daily_totals_applies_each_batch_exactly_once(
    spark, awkward_dir, tmp_path, stop_before_publishing
):
    postings_df = read_table(spark, str(awkward_dir), "postings").filter(
        "year(received_at) BETWEEN 2022 AND 2024"
    )
    postings_df.write.parquet(f"{tmp_path}/postings.parquet")
    stop_before_publishing("totals", version=2)
    with pytest.raises(InterruptedError):
        DailyTotals(spark, str(tmp_path)).apply(postings_df)

    job = DailyTotals(spark, str(tmp_path))
    assert job.applied_batches == [2022]
    assert job.apply(postings_df) == [2023, 2024]
    assert job.apply(postings_df) == []
    assert_same_rows(
        job.totals.read(),
        run_sql(get_reference_sql(loads.daily_totals_upsert), tmp_path),
    )
    expected_df = postings_df.filter(
        f"account_id IS NULL OR {_OUTSIDE_CALENDAR}"
    ).distinct()
    assert collect_sorted_rows(
        job.left_out.read(), "posting_id"
    ) == collect_sorted_rows(expected_df, "posting_id")


def test_daily_totals_reprocesses_batch_with_new_rows_and_rejects_partial_batch(
    spark, awkward_dir, tmp_path
):
    postings_df = read_table(spark, str(awkward_dir), "postings").filter(
        "year(received_at) IN (2023, 2024)"
    )
    postings_df.write.parquet(f"{tmp_path}/postings.parquet")
    job = DailyTotals(spark, str(tmp_path))
    job.apply(postings_df.filter("received_at < '2024-02-01'"))
    with pytest.raises(ValueError, match="2024"):
        job.apply(postings_df.filter("received_at >= '2024-02-01'"))
    assert DailyTotals(spark, str(tmp_path)).apply(postings_df) == [2024]
    totals_df = DailyTotals(spark, str(tmp_path)).totals.read()
    assert_same_rows(
        totals_df, run_sql(get_reference_sql(loads.daily_totals_upsert), tmp_path)
    )


def test_repair_applies_edit_and_reversal_exactly_once(spark, tmp_path):
    monday, tuesday, wednesday = (dt.datetime(2024, 6, day) for day in (10, 11, 12))
    write_table(
        tmp_path,
        "calendars",
        [(1, None, None, dt.date(2024, 6, 1), dt.date(2024, 6, 30))],
    )
    write_table(tmp_path, "holiday_rules", [])
    write_table(
        tmp_path,
        "postings",
        [
            (n, 1, calendar_id, None, None, monday, monday)
            for n, calendar_id in enumerate([1, 9])
        ]
        * 2,
    )

    def add_edit_and_repair(edit_id, value):
        edit = (edit_id, 1, tuesday.date(), "is_business_day", value, monday)
        write_table(tmp_path, "calendar_edits", [edit], part=f"edit{edit_id}")
        report_df = calendars.enriched_postings_repair(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return collect_sorted_rows(
            report_df, "posting_id", "was_next_business_day", "next_business_day"
        )

    assert add_edit_and_repair(1, "false") == [(0, tuesday.date(), wednesday.date())]
    assert add_edit_and_repair(2, "false") == []
    assert add_edit_and_repair(3, "true") == [(0, wednesday.date(), tuesday.date())]
    assert StoredTable(spark, f"{tmp_path}/output/postings").read().count() == 2


@pytest.mark.parametrize(
    "job_type", [BusinessDateTotals, ActivityStreaks, CalendarOverrides]
)
def test_small_batch_on_large_state_has_low_write_amplification(
    spark, tmp_path, job_type
):
    def make_batch(start_id, end_id):
        date_expr = "date_add(DATE '2020-01-01', int(id % 1999))"
        return spark.range(start_id, end_id).selectExpr(
            *(f"xxhash64(id) AS {name}" for name in ("posting_id", "edit_id")),
            *(f"id % 997 AS {name}" for name in ("account_id", "calendar_id")),
            *(
                f"CAST({date_expr} AS timestamp_ntz) AS {name}"
                for name in ("posted_at", "edited_at")
            ),
            *(f"string(id % 13) AS {name}" for name in ("category", "new_value")),
            f"{date_expr} AS calendar_date",
            "'holiday_name' AS column_name",
            "CAST(1 AS decimal(14,2)) AS amount",
        )

    job = job_type(spark, str(tmp_path))
    job.apply(make_batch(0, 20_000), 0)
    files_before = set(tmp_path.rglob("*.parquet"))
    job.apply(make_batch(19_950, 20_050), 1)
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(tmp_path.rglob("*.parquet")) - files_before
    )
    assert 50 <= rows_written <= 100


@pytest.mark.parametrize(
    ("query", "source", "stops_at"),
    [
        (loads.enrich_events_stream, "events", None),
        (loads.business_date_totals_stream, "postings", "totals"),
        (loads.business_date_totals_stream, "postings", "seen"),
        (loads.activity_streaks_stream, "postings", "seen"),
        (loads.calendar_edits_stream, "calendar_edits", "overrides"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_stream_matches_batch_result_with_out_of_order_input_and_restart(
    spark, tmp_path, stop_before_publishing, query, source, stops_at
):
    rows = getattr(EdgeCaseTables(), source)()
    random.Random(1).shuffle(rows)
    output_dir = f"{tmp_path}/output"
    write_table(tmp_path, source, rows[::2], part="first")
    query(spark, str(tmp_path), output_dir)

    write_table(tmp_path, source, rows[1::2], part="second")
    if stops_at:
        stop_before_publishing(stops_at, version=2)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            query(spark, str(tmp_path), output_dir)
    for _ in range(2):
        assert_same_rows(
            query(spark, str(tmp_path), output_dir),
            run_sql(get_reference_sql(query), tmp_path),
        )

    if query is loads.business_date_totals_stream:
        expected_df = (
            read_table(spark, str(tmp_path), source)
            .filter(_OUTSIDE_CALENDAR)
            .distinct()
        )
        assert collect_sorted_rows(
            StoredTable(spark, f"{output_dir}/left_out").read(), "posting_id"
        ) == collect_sorted_rows(expected_df, "posting_id")
    if query is loads.calendar_edits_stream:
        reasons_df = (
            StoredTable(spark, f"{output_dir}/quarantine")
            .read()
            .select("status")
            .distinct()
        )
        assert collect_sorted_rows(reasons_df) == [
            ("bad_flag",),
            ("column_not_editable",),
            ("missing_key",),
            ("text_too_long",),
        ]


def test_stream_processes_backlog_in_multiple_micro_batches(spark, tmp_path):
    rows = EdgeCaseTables().postings()
    for part in range(3):
        write_table(tmp_path, "postings", rows[part::3], part=f"part{part}")
    job = BusinessDateTotals(spark, f"{tmp_path}/output")
    streaming_query = job.start(
        stream_table(spark, str(tmp_path), "postings", max_bytes_per_batch=1),
        every="1 second",
    )
    try:
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert job.totals.table.progress == 2
    assert_same_rows(
        job.totals.read(),
        run_sql(get_reference_sql(loads.business_date_totals_stream), tmp_path),
    )


def test_stream_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="calendar_edits"):
        loads.calendar_edits_stream(spark, str(tmp_path))


def test_late_posting_merges_streaks_across_year_boundary(spark, tmp_path):
    def ingest_and_get_streaks(*days_from_new_year):
        timestamps = {
            offset: dt.datetime(2025, 1, 1) + dt.timedelta(offset)
            for offset in days_from_new_year
        }
        postings = [
            (offset, 1, None, None, None, timestamp, timestamp)
            for offset, timestamp in timestamps.items()
        ]
        write_table(tmp_path, "postings", postings, part=f"from{days_from_new_year[0]}")
        streaks_df = loads.activity_streaks_stream(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return collect_sorted_rows(
            streaks_df.selectExpr(
                "day(streak_start)", "day(streak_end)", "business_days", "posting_count"
            )
        )

    assert ingest_and_get_streaks(-2, 0, 1) == [(2, 2, 1, 1), (30, 30, 1, 1)]
    assert ingest_and_get_streaks(-1, -2) == [(30, 2, 3, 3)]
    assert ingest_and_get_streaks(2) == [(30, 3, 4, 4)]
