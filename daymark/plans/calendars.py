"""Queries that build, validate, maintain and report on unit calendars."""

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from daymark.jobs.calendar_store import CalendarStore
from daymark.jobs.history import CalendarHistory
from daymark.jobs.repairs import EnrichedPostings
from daymark.operators import units
from daymark.operators.business_days import NEIGHBOR_COLUMNS
from daymark.operators.constraints import validate_calendar
from daymark.operators.edits import (
    ROW_KEY,
    build_edited_calendars,
    edit_fault,
    edited_days,
)
from daymark.operators.rules import audit_rules, refused_rules
from daymark.operators.seasons import expand_overlapping_seasons
from daymark.operators.spine import expand_ranges
from daymark.plans.defaults import REPORTING_AS_OF
from daymark.reports.calendars import (
    find_long_closures,
    build_month_profiles,
    compute_rule_effects,
)
from daymark.reports.migration import compute_parity_differences
from daymark.sources.store import StoredTable
from daymark.sources.tables import read_table
from daymark.sources.workspace import checkpoint, new_temp_path


def _read_calendars_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "calendars"), read_table(
        spark, data_dir, "holiday_rules"
    )


def _open_store(
    spark: SparkSession, output_dir: str | None, table: str | None = None
) -> CalendarStore:
    return CalendarStore(spark, output_dir or new_temp_path(spark, "calendars"), table)


def _get_or_build_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CalendarStore:
    """Return the calendar store, building it first if it does not exist."""
    store = _open_store(spark, output_dir)
    if not store.days.exists:
        store.build(*_read_calendars_and_rules(spark, data_dir))
    return store


def calendar_batch_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, validate and write every unit's calendar, and return the stored rows."""
    store = _open_store(spark, output_dir)
    store.build(*_read_calendars_and_rules(spark, data_dir))
    return store.days.read()


def calendar_batch_build_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every unit's 59-column calendar in parity mode, for reports that still require legacy output."""
    return units.build_legacy_calendars(read_table(spark, data_dir, "calendars"))


def calendar_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and overwrite each valid calendar's stored rows, and return a report covering all calendars."""
    return _open_store(spark, output_dir).reload(
        *_read_calendars_and_rules(spark, data_dir)
    )


def calendar_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the stored calendars through the year after their end date, and summarize the added rows."""
    return _get_or_build_store(spark, data_dir, output_dir).extend(
        *_read_calendars_and_rules(spark, data_dir)
    )


def calendar_flag_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.datetime = REPORTING_AS_OF,
) -> DataFrame:
    """Refresh the stored current-date and current-year flags for ``as_of``, and return the changed rows."""
    return _get_or_build_store(spark, data_dir, output_dir).refresh_flags(as_of)


def calendar_edit_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge manual edits into the stored calendars, and return the columns that edits can affect."""
    store = _get_or_build_store(spark, data_dir, output_dir)
    edits = read_table(spark, data_dir, "calendar_edits")
    editable_columns = (
        "is_holiday",
        "is_org_holiday",
        "holiday_name",
        "holiday_season_name",
        "is_business_day",
    )
    return store.merge_edits(edits, (*editable_columns, *NEIGHBOR_COLUMNS))


def _query_table_metrics(spark: SparkSession, table: str, stage: str) -> DataFrame:
    day = col("calendar_date")
    metrics = (
        spark.table(table)
        .groupBy(lit(stage).alias("stage"), "calendar_id")
        .agg(
            count("*").alias("rows_stored"),
            F.max(day).alias("last_date"),
            count_if("is_business_day").alias("business_days"),
            count_if("is_holiday").alias("holiday_days"),
            count_if("is_current_year").alias("current_year_days"),
            F.max(when(col("is_current_date"), day)).alias("flagged_date"),
        )
    )
    return checkpoint(metrics)


def calendar_named_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.datetime = REPORTING_AS_OF,
    table: str | None = None,
) -> DataFrame:
    """Run every calendar store job, and return metrics queried from the named table after each one."""
    table = table or f"calendars_{uuid.uuid4().hex}"
    store = _open_store(spark, output_dir, table)
    definitions = _read_calendars_and_rules(spark, data_dir)
    jobs = {
        "build": lambda: store.build(*definitions),
        "extend": lambda: store.extend(*definitions),
        "edit": lambda: store.merge_edits(
            read_table(spark, data_dir, "calendar_edits")
        ),
        "refresh": lambda: store.refresh_flags(as_of),
        "reload": lambda: store.reload(*definitions),
    }
    stage_metrics = []
    for stage, job in jobs.items():
        job()
        stage_metrics.append(_query_table_metrics(spark, table, stage))
    return reduce(DataFrame.union, stage_metrics)


def calendar_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each calendar day with its validity interval (SCD Type 2)."""
    history = CalendarHistory(
        spark, output_dir or new_temp_path(spark, "calendar-history")
    )
    days = units.build_unit_calendars(*_read_calendars_and_rules(spark, data_dir))
    history.record(days, read_table(spark, data_dir, "calendar_edits"))
    return history.versions.read()


def enriched_postings_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate manual calendar edits to the stored enriched postings, and return the changed postings."""
    target = EnrichedPostings(
        spark, output_dir or new_temp_path(spark, "own-calendar-postings")
    )
    definitions = _read_calendars_and_rules(spark, data_dir)
    if not target.table.exists:
        target.load(read_table(spark, data_dir, "postings"), *definitions)
    edits = read_table(spark, data_dir, "calendar_edits").filter(edit_fault().isNull())
    return target.repair(edited_days(units.build_unit_calendars(*definitions), edits))


def calendar_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uniqueness, not-null and length violations after applying manual edits without validation."""
    edited = build_edited_calendars(
        *_read_calendars_and_rules(spark, data_dir),
        read_table(spark, data_dir, "calendar_edits"),
    )
    return validate_calendar(edited, per=["calendar_id"])


def calendar_parity_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the differences between each unit's parity-mode and corrected calendars."""
    return compute_parity_differences(read_table(spark, data_dir, "calendars"))


def holiday_rule_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each holiday rule's validation status, and write rejected rules to a quarantine table."""
    rules = read_table(spark, data_dir, "holiday_rules")
    StoredTable(
        spark, f"{output_dir or new_temp_path(spark, 'rule-audit')}/refused_rules"
    ).replace(refused_rules(rules))
    return audit_rules(rules).select("rule_id", "calendar_id", "status")


def holiday_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid holiday rule's effect on its calendar, identifying redundant and unused rules."""
    return compute_rule_effects(*_read_calendars_and_rules(spark, data_dir))


def rule_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar's holidays from the built-in rules and its custom rules."""
    holidays = units.resolve_unit_holidays(*_read_calendars_and_rules(spark, data_dir))
    return holidays.select(
        *ROW_KEY, "holiday_name", "closes", "is_org_holiday", "rules_matched"
    )


def date_spine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per calendar and date in its range, and quarantine calendars with invalid bounds."""
    calendars = read_table(spark, data_dir, "calendars")
    quarantine_table = StoredTable(
        spark, f"{output_dir or new_temp_path(spark, 'spine')}/refused_calendars"
    )
    quarantine_table.replace(units.refused_calendars(calendars))
    offset = datediff("calendar_date", "start_date").alias("day_offset")
    return expand_ranges(calendars, "calendar_id").select(*ROW_KEY, offset)


def season_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holiday seasons that overlap each calendar's date range."""
    seasons = expand_overlapping_seasons(read_table(spark, data_dir, "calendars"))
    return seasons.select(
        "calendar_id", "season_year", "season_start", "season_end", "days_in_range"
    )


def business_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business day count and the first and last business days per calendar and month."""
    return build_month_profiles(*_read_calendars_and_rules(spark, data_dir))


def closure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar's long weekends and shutdowns."""
    return find_long_closures(*_read_calendars_and_rules(spark, data_dir))
