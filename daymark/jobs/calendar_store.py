"""Jobs that build and maintain the calendar table for all units."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    least,
    lit,
    struct,
    when,
    year,
)

from daymark.functions import attributes, dates
from daymark.operators import folding, units
from daymark.operators.constraints import require_valid
from daymark.operators.edits import (
    ROW_KEY,
    YEAR_KEY,
    edit_fault,
    patched_values,
    plan_patches,
    years_in_reach,
)
from daymark.operators.joins import (
    with_join_hint,
    with_codegen_barrier,
    join_measured_lookup,
    join_bounded_lookup,
    measure_size_bytes,
    tasks_for,
)
from daymark.operators.rules import refused_rules
from daymark.session import changed_settings
from daymark.sources.store import StoredTable
from daymark.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

# About a million rows per write task.
_CALENDAR_YEARS_PER_TASK = 3_000
# A calendar compresses to a few bytes per day, so a default-sized split would hold tens of millions of rows. The
# default 4 MB file open cost would make all years look the same size. Each task reads at most 64 files.
_SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "2m",
    "spark.sql.files.openCostInBytes": "32k",
}
# One open writer per partition lets a task skip sorting its rows, which take 600 bytes each in memory.
_CONCURRENT_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "65"}
# Every table version is retained on disk, and Zstandard compresses the repetitive years far better than the default.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
# Readers split a table by bytes, so rows per file are capped to keep all cores busy. Column statistics add overhead
# to every value written, so they are enabled only for the keys, the year and the current date and year flags.
_DATA_SKIPPING_COLUMNS = (
    *ROW_KEY,
    "date_key",
    "date_number",
    "calendar_year",
    "is_current_date",
    "is_current_year",
)
_FAST_WRITE_CONF = {
    "spark.sql.files.maxRecordsPerFile": "200000",
    "parquet.size.statistics.enabled": "false",
    **{
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in {*units.UNIT_COLUMNS} - {*_DATA_SKIPPING_COLUMNS}
    },
}
# Comparing all columns in one generated method would make it too large for the JVM to JIT-compile.
_FULL_COMPARE_CONF = {**_SMALL_SPLIT_CONF, "spark.sql.codegen.hugeMethodLimit": "8000"}

_CURRENT_FLAGS = ("is_current_date", "is_current_year")


def _is_stale(flag: str, start_date: dt.date, end_date: dt.date) -> Column:
    """Match rows where a flag that should be true only within the date range is wrong. Supports Parquet pushdown."""
    in_range = col("calendar_date").between(
        dates.date_literal(start_date), dates.date_literal(end_date)
    )
    return col(flag).isNull() | (col(flag) & ~in_range) | (~col(flag) & in_range)


def _with_partition_date(years: DataFrame) -> DataFrame:
    """Add the ``calendar_date`` that the partition expression needs to year-level rows."""
    return years.withColumn(
        "calendar_date", dates.first_day_of_year(col("calendar_year"))
    )


class CalendarStore:
    """The calendar table for all units under ``path``, with quarantine tables for rejected input.

    Every job commits atomically, so an interruption never leaves a partial or duplicated calendar. The table is
    partitioned by year and into ``buckets`` hash buckets of calendars, and a job rewrites only affected partitions.
    The bucket count is fixed by the first build; use about one bucket per 100,000 calendars.
    Once a ``table`` name has been given, every job updates the catalog view of that name.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: str | None = None, buckets: int = 2
    ) -> None:
        partition_expr = f"year(calendar_date) * {buckets} + pmod(hash(bigint(calendar_id)), {buckets})"
        write_conf = _CONCURRENT_WRITE_CONF | _COMPRESSION_CONF | _FAST_WRITE_CONF
        self.days = StoredTable(
            spark,
            f"{path}/days",
            partition_by=partition_expr,
            write_settings=write_conf,
        )
        if table:
            self.days.expose_as(table)
        self.refused_calendars = StoredTable(spark, f"{path}/refused_calendars")
        self.refused_rules = StoredTable(spark, f"{path}/refused_rules")
        self.refused_edits = StoredTable(spark, f"{path}/refused_edits")

    def build(self, calendars: DataFrame, rules: DataFrame) -> int:
        """Rebuild and overwrite the whole table, and return the number of rows written."""
        self._set_aside(calendars, rules)
        self.days.replace(self._checked_rows(calendars, rules))
        rows_loaded = self.days.read().count()
        logger.info("Loaded %d calendar rows into %s", rows_loaded, self.days.path)
        return rows_loaded

    def reload(self, calendars: DataFrame, rules: DataFrame) -> DataFrame:
        """Overwrite the rows of each valid input calendar, leaving all other calendars unchanged.

        Returns each calendar's ``status`` and ``rows_loaded``, with its stored row count and date range.
        """
        self._set_aside(calendars, rules)
        new_rows = self._checked_rows(calendars, rules)
        if self.days.exists:
            partitions, retained_rows = self._without(
                units.get_valid_calendars(calendars).select("calendar_id")
            )
            self._rewrite(partitions, new_rows.unionByName(retained_rows))
        else:
            self.days.replace(new_rows)
        error_reason = units.range_error_reason()
        rows_stored = coalesce("rows_stored", lit(0))
        return calendars.join(self._extents(), "calendar_id", "left").select(
            "calendar_id",
            coalesce(error_reason, lit("loaded")).alias("status"),
            when(error_reason.isNull(), rows_stored).otherwise(0).alias("rows_loaded"),
            rows_stored.alias("rows_stored"),
            "first_date",
            "last_date",
        )

    def extend(
        self, calendars: DataFrame, rules: DataFrame, years: int = 1
    ) -> DataFrame:
        """Append missing days through the end of the ``years``-th year after each stored calendar's ``end_date``.

        Calendars are capped at 9999-12-31, the last date their labels support. Returns each calendar's stored
        row count and last date, with counts of the days after its ``end_date``.
        """
        valid_calendars = units.get_valid_calendars(calendars)
        new_end_date = least(
            dates.year_end(add_months("end_date", 12 * years)),
            dates.date_literal(dt.date.max),
        )
        bounds = {"start_date": date_add("last_date", 1), "end_date": new_end_date}
        missing_ranges = valid_calendars.join(
            self._extents(), "calendar_id"
        ).withColumns(bounds)
        # A day's row does not depend on the date range, so the missing days can be built incrementally.
        self.days.append(self._checked_rows(checkpoint(missing_ranges), rules))
        is_added = col("calendar_date") > col("end_date")
        return (
            self.days.read()
            .join(valid_calendars, "calendar_id")
            .groupBy("calendar_id")
            .agg(
                count("*").alias("rows_stored"),
                F.max("calendar_date").alias("last_date"),
                count_if(is_added).alias("rows_added"),
                count_if(is_added & col("is_holiday")).alias("holidays_added"),
                count_if(is_added & col("is_business_day")).alias(
                    "business_days_added"
                ),
            )
        )

    def refresh_flags(self, as_of: dt.datetime) -> DataFrame:
        """Recompute the current date and year flags for ``as_of``. Returns the changed rows' old and new flags."""
        clock_columns = attributes.clock_columns(
            col("calendar_date"), dates.timestamp_ntz_literal(as_of)
        )
        new_flags = {name: clock_columns[name] for name in _CURRENT_FLAGS}
        today = as_of.date()
        year_bounds = (dt.date(as_of.year, 1, 1), dt.date(as_of.year, 12, 31))
        is_stale = _is_stale("is_current_date", today, today) | _is_stale(
            "is_current_year", *year_bounds
        )
        old_flags = (
            col(name).alias(name.replace("is_", "was_")) for name in _CURRENT_FLAGS
        )
        stale_rows = checkpoint(
            self.days.read()
            .filter(is_stale)
            .select(*ROW_KEY, "calendar_year", *old_flags)
        )
        partitions = self.days.partitions_of(stale_rows)
        self._rewrite(partitions, self.days.read(partitions).withColumns(new_flags))
        years = folding.collapse_years(
            self.days.read(partitions).select(*ROW_KEY, *new_flags)
        )
        stale_years = stale_rows.select(*YEAR_KEY).distinct().hint("merge")
        refreshed_rows = folding.expand_years(
            years.join(stale_years, list(YEAR_KEY), "left_semi")
        )
        return stale_rows.drop("calendar_year").join(
            refreshed_rows.select(*ROW_KEY, *new_flags).hint("merge"), list(ROW_KEY)
        )

    def merge_edits(
        self, edits: DataFrame, columns: Sequence[str] = units.UNIT_COLUMNS
    ) -> DataFrame:
        """Apply each cell's latest valid edit, recompute adjacent business days, and quarantine invalid edits.

        Returns the key and ``columns`` of every stored row, plus ``edits_accepted``, its count of distinct valid
        edits. For very large edit sets, the result is far cheaper to read without the date-derived columns.
        """
        valid_edits = edits.filter(edit_fault().isNull())
        affected_years = _with_partition_date(years_in_reach(valid_edits))
        patches = checkpoint(
            plan_patches(
                self.days.read(self.days.partitions_of(affected_years)), valid_edits
            )
        )
        patch_bytes = measure_size_bytes(patches)
        edit_counts = patches.select(*ROW_KEY, "edits_accepted")
        changes = patches.select(*ROW_KEY, "patch").filter(col("patch").isNotNull())

        error_reason = coalesce(
            edit_fault(), when(col("edits_accepted").isNull(), "no_such_row")
        )
        edits_with_status = join_measured_lookup(
            edits, edit_counts, ROW_KEY, patch_bytes
        ).select(*edits.columns, error_reason.alias("status"))
        self.refused_edits.replace(
            edits_with_status.filter(col("status").isNotNull()).distinct()
        )

        partitions = self.days.partitions_of(changes)
        self._rewrite(partitions, self._patched(partitions, changes, patch_bytes))
        non_key_columns = [name for name in columns if name not in ROW_KEY]
        stored_rows = self.days.read().select(*ROW_KEY, *non_key_columns)
        if set(non_key_columns) <= set(folding.CALENDAR_SPECIFIC_COLUMNS):
            years = folding.with_date_map(
                folding.collapse_years(stored_rows), edit_counts, "edits_accepted"
            )
            merged_rows = folding.explode_years_with_values(years, "edits_accepted")
        else:
            merged_rows = stored_rows.join(
                with_join_hint(edit_counts, patch_bytes), list(ROW_KEY), "left"
            )
        return merged_rows.select(*stored_rows.columns, "edits_accepted").fillna(
            {"edits_accepted": 0}
        )

    def _rewrite(self, partitions: list[int], df: DataFrame) -> None:
        with changed_settings(self.days.spark, _SMALL_SPLIT_CONF):
            self.days.replace_partitions(partitions, df)

    def _patched(
        self, partitions: list[int], changes: DataFrame, patch_bytes: int
    ) -> DataFrame:
        """Return the partitions' rows with ``changes`` applied, joining at year granularity.

        Only partitions with nonstandard date columns, as in parity mode, are joined at day granularity.
        """
        is_standard = folding.has_standard_date_columns().alias("is_standard")
        with changed_settings(self.days.spark, _FULL_COMPARE_CONF):
            stored_rows = self.days.read(partitions).select(
                *ROW_KEY, *folding.CALENDAR_SPECIFIC_COLUMNS, is_standard
            )
            years = checkpoint(
                _with_partition_date(
                    folding.with_date_map(
                        folding.collapse_years(with_codegen_barrier(stored_rows)),
                        changes,
                        "patch",
                    )
                )
            )
        nonstandard_partitions = self.days.partitions_of(
            years.filter(array_contains("patterns.is_standard", False))
        )
        days = folding.explode_years_with_values(
            self._placed(
                years.filter(~self.days.partition.isin(nonstandard_partitions))
            ),
            "patch",
        )
        patched_days = with_codegen_barrier(
            days.withColumns(patched_values()).select(
                *ROW_KEY, *folding.CALENDAR_SPECIFIC_COLUMNS
            )
        )
        standard_rows = patched_days.withColumns(folding.date_columns()).select(
            *units.UNIT_COLUMNS
        )
        nonstandard_rows = self.days.read(nonstandard_partitions).join(
            with_join_hint(changes, patch_bytes), list(ROW_KEY), "left"
        )
        return standard_rows.union(
            nonstandard_rows.withColumns(patched_values()).select(*units.UNIT_COLUMNS)
        )

    def _without(self, calendar_ids: DataFrame) -> tuple[list[int], DataFrame]:
        """Return these calendars' partitions and all other calendars' rows in them, both resolved at year granularity."""
        years = (
            self.days.read()
            .select("calendar_id", year("calendar_date").alias("calendar_year"))
            .distinct()
        )
        years = _with_partition_date(checkpoint(years))
        partitions = self.days.partitions_of(
            years.join(calendar_ids, "calendar_id", "left_semi")
        )
        retained_years = years.filter(self.days.partition.isin(partitions)).join(
            calendar_ids, "calendar_id", "left_anti"
        )
        # Wrap the ID in a struct to make the join null-safe.
        join_key = struct("calendar_id").alias("key")
        retained_keys = checkpoint(retained_years.select(join_key).distinct())
        days = self.days.read(self.days.partitions_of(retained_years)).select(
            "*", join_key
        )
        return partitions, join_bounded_lookup(
            days, retained_keys, ["key"], retained_keys.count(), "left_semi"
        ).drop("key")

    def _placed(self, years: DataFrame) -> DataFrame:
        """Range-partition calendar years into tasks of bounded size that each write to few table partitions."""
        num_tasks = tasks_for(
            years.sparkSession, years.count(), _CALENDAR_YEARS_PER_TASK
        )
        sort_keys = F.hash(self.days.partition), "calendar_id"
        return years.repartitionByRange(num_tasks, *sort_keys).sortWithinPartitions(
            *sort_keys
        )

    def _checked_rows(self, calendars: DataFrame, rules: DataFrame) -> DataFrame:
        """Build and validate the calendar rows, clustering by table partition before expanding years into days."""
        years = _with_partition_date(
            checkpoint(units.build_calendar_years(calendars, rules))
        )
        days = units.with_all_columns(units.expand_unit_days(self._placed(years)))
        require_valid(days, per=["calendar_id"])
        return days

    def _set_aside(self, calendars: DataFrame, rules: DataFrame) -> None:
        self.refused_calendars.replace(units.refused_calendars(calendars))
        self.refused_rules.replace(refused_rules(rules))

    def _extents(self) -> DataFrame:
        """Return the row count and date range of each stored calendar."""
        calendar_date = col("calendar_date")
        agg_exprs = (
            count("*").alias("rows_stored"),
            F.min(calendar_date).alias("first_date"),
            F.max(calendar_date).alias("last_date"),
        )
        return self.days.read().groupBy("calendar_id").agg(*agg_exprs)
