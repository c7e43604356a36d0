"""SCD Type 2 history of calendar days, for point-in-time reporting."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from daymark.functions.dates import timestamp_ntz_literal, as_date
from daymark.operators.edits import EDITABLE_FLAGS, ROW_KEY, edit_fault
from daymark.operators.joins import with_join_hint, measure_size_bytes
from daymark.sources.store import StoredTable
from daymark.sources.workspace import checkpoint

STATE_COLUMNS = (
    "is_holiday",
    "is_org_holiday",
    "holiday_name",
    "holiday_season_name",
    "is_business_day",
)

# Partition each calendar day's edits by edit date so that no single window partition has to hold them all.
# One summary row per edit date carries results forward to the next.
_EDIT_KEY = [*ROW_KEY, "edited_on"]


def _applied(get_latest_edit: Callable[[str], Column], base_state: Column) -> Column:
    """Return ``base_state`` with each field replaced by its latest edit, if any."""

    def resolve_field(name: str) -> Column:
        edit = get_latest_edit(name)
        new_value = (
            edit["new_value"] == "true" if name in EDITABLE_FLAGS else edit["new_value"]
        )
        return when(edit.isNull(), base_state[name]).otherwise(new_value).alias(name)

    return struct(*map(resolve_field, STATE_COLUMNS))


def _get_state_changes(days: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the timestamp (``valid_from``) and new ``state`` of each change that valid edits make to a day."""
    edit = struct("edited_at", "edit_id", "new_value")
    valid_edits = edits.filter(edit_fault().isNull()).withColumn(
        "edited_on", as_date("edited_at")
    )
    latest_edit_exprs = (
        F.max(when(col("column_name") == name, edit)).alias(name)
        for name in STATE_COLUMNS
    )
    edits_by_timestamp = checkpoint(
        valid_edits.groupBy(*_EDIT_KEY, col("edited_at").alias("valid_from")).agg(
            *latest_edit_exprs
        )
    )

    edits_by_date = edits_by_timestamp.groupBy(*_EDIT_KEY).agg(
        *(F.max(name).alias(name) for name in STATE_COLUMNS)
    )
    initial_states = days.select(*ROW_KEY, struct(*STATE_COLUMNS).alias("built"))
    prior_dates_window = (
        Window.partitionBy(*ROW_KEY)
        .orderBy("edited_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_state_expr = _applied(
        lambda name: F.max(name).over(prior_dates_window), col("built")
    ).alias("opening")
    opening_states = initial_states.join(
        with_join_hint(edits_by_date, measure_size_bytes(edits_by_timestamp)),
        list(ROW_KEY),
    ).select(*_EDIT_KEY, opening_state_expr)

    intraday_window = Window.partitionBy(*_EDIT_KEY).orderBy("valid_from")
    return (
        edits_by_timestamp.join(opening_states.hint("merge"), _EDIT_KEY)
        .withColumn(
            "state",
            _applied(lambda name: F.max(name).over(intraday_window), col("opening")),
        )
        .withColumn(
            "changes",
            col("state") != coalesce(lag("state").over(intraday_window), "opening"),
        )
        .filter("changes")
        .select(*_EDIT_KEY, "valid_from", "state")
    )


def _changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert state changes to versions with validity intervals, numbered from 2."""
    daily_window = Window.partitionBy(*ROW_KEY).orderBy("edited_on")
    intraday_window = Window.partitionBy(*_EDIT_KEY).orderBy("valid_from")
    daily_summary = changes.groupBy(*_EDIT_KEY).agg(
        count("*").alias("count"), F.min("valid_from").alias("first")
    )
    boundary_columns = {
        "before": F.sum("count").over(daily_window) - col("count"),
        "after": lead("first").over(daily_window),
    }
    version = (
        (col("before") + row_number().over(intraday_window) + 1)
        .cast("int")
        .alias("version")
    )
    valid_to = coalesce(lead("valid_from").over(intraday_window), "after").alias(
        "valid_to"
    )
    changes_with_boundaries = changes.join(
        daily_summary.withColumns(boundary_columns).hint("merge"), _EDIT_KEY
    )
    return changes_with_boundaries.select(
        *ROW_KEY, version, "valid_from", valid_to, "state.*"
    )


class CalendarHistory:
    """The SCD Type 2 table under ``path`` that holds every version of every calendar day.

    Version 1 is the unedited day and has a null ``valid_from``. Each timestamp at which valid edits change the
    day's state opens a new version and closes the previous one (``valid_to`` is exclusive).
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = StoredTable(spark, f"{path}/versions")

    def record(self, unedited_days: DataFrame, edits: DataFrame) -> None:
        """Rebuild the history from the unedited days and the full edit log, which may be unordered or have duplicates."""
        days = unedited_days.select(*ROW_KEY, *STATE_COLUMNS)
        edited_versions = checkpoint(
            _changes_to_versions(checkpoint(_get_state_changes(days, edits)))
        )
        initial_end_times = edited_versions.filter(col("version") == 2).select(
            *ROW_KEY, col("valid_from").alias("valid_to")
        )
        initial_versions = days.join(
            with_join_hint(initial_end_times, measure_size_bytes(initial_end_times)),
            list(ROW_KEY),
            "left",
        ).withColumn("version", lit(1))
        self.versions.replace(
            edited_versions.unionByName(initial_versions, allowMissingColumns=True)
        )

    def as_of(self, timestamp: dt.datetime) -> DataFrame:
        """Return the version of each day that was valid at ``timestamp``."""
        has_started = col("valid_from").isNull() | (
            col("valid_from") <= timestamp_ntz_literal(timestamp)
        )
        not_expired = col("valid_to").isNull() | (
            col("valid_to") > timestamp_ntz_literal(timestamp)
        )
        return self.versions.read().filter(has_started & not_expired)
