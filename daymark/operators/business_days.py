"""Business-day arithmetic on a single calendar.

Business days are assigned ordinals once. Counting days is then a subtraction and shifting a date an
addition. Both use hash lookups on the fact rows, which are never shuffled or used to infer the calendar.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    last,
    lit,
    sequence,
    try_add,
    unix_date,
    when,
)

from daymark.functions import dates, holidays, parity
from daymark.operators.columns import append_columns, require_columns_absent
from daymark.operators.joins import join_bounded_lookup
from daymark.spec import STANDARD_SPEC, CalendarSpec

NEIGHBOR_COLUMNS = ("previous_business_day", "next_business_day")


def neighbor_columns(
    is_open: Column, partition_by: Sequence[str] = ("calendar_id",)
) -> dict[str, Column]:
    """Return the nearest open ``calendar_date`` strictly before and after each row of a contiguous date series."""
    date_window = Window.partitionBy(*partition_by).orderBy("calendar_date")
    open_day = when(is_open, F.col("calendar_date"))
    prev_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    next_window = prev_window.orderBy(desc("calendar_date"))
    return {
        name: last(open_day, ignorenulls=True).over(w)
        for name, w in zip(NEIGHBOR_COLUMNS, (prev_window, next_window))
    }


class BusinessDays:
    """Business-day ordinal lookup covering a spec's years, padded by one year on each side.

    A day's ``ordinal`` is the number of business days up to and including it, so a non-business day shares the
    ordinal of the previous business day. ``rolled_ordinal`` is the ordinal of the first business day on or after it.
    """

    def __init__(self, spark: SparkSession, spec: CalendarSpec = STANDARD_SPEC) -> None:
        self.spark = spark
        self.spec = spec
        self._most_days = (spec.end.year - spec.start.year + 3) * 366

    @cached_property
    def days(self) -> DataFrame:
        """Lookup table with one row per date: business-day flag, ordinals, and previous and next business days."""
        start, stop = (
            dates.first_day_of_year(lit(year))
            for year in (self.spec.start.year - 1, self.spec.end.year + 2)
        )
        day = F.col("calendar_date")
        is_open = F.col("is_business_day")
        cumulative_window = (
            Window.partitionBy("calendar_id")
            .orderBy(day)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        ordinal = count_if(is_open).over(cumulative_window).cast("int")
        return (
            self.spark.range(1, numPartitions=1)
            .toDF("calendar_id")
            .withColumn("calendar_date", explode(sequence(start, date_sub(stop, 1))))
            .withColumn(
                "is_business_day", holidays.is_business_day(day, self.spec.holidays)
            )
            .withColumns(
                {
                    "ordinal": ordinal,
                    "rolled_ordinal": ordinal + (~is_open).cast("int"),
                    **neighbor_columns(is_open),
                }
            )
            .drop("calendar_id")
        )

    def attach(self, df: DataFrame, day: Column, /, **fields: str) -> DataFrame:
        """Join columns of :attr:`days` by date, specified as ``new_name="field"``. Unmatched dates yield null."""
        return self._join(
            df, unix_date(day), self.days, unix_date("calendar_date"), fields
        )

    def attach_date(self, df: DataFrame, ordinal: Column, name: str) -> DataFrame:
        """Add the business day that has the given ordinal, or null if there is none."""
        return self._join(
            df,
            ordinal,
            self.days.filter("is_business_day"),
            F.col("ordinal"),
            {name: "calendar_date"},
        )

    def count_within(
        self, df: DataFrame, start: Column, end: Column, name: str
    ) -> DataFrame:
        """Add the number of business days from ``start`` to ``end``, inclusive."""
        joined_df = self.attach(
            self.attach(df, date_sub(start, 1), _before="ordinal"),
            end,
            _through="ordinal",
        )
        return append_columns(
            joined_df, {name: F.col("_through") - F.col("_before")}
        ).drop("_before", "_through")

    def _join(
        self,
        df: DataFrame,
        join_key: Column,
        days_df: DataFrame,
        lookup_key: Column,
        fields: dict[str, str],
    ) -> DataFrame:
        require_columns_absent(df, fields)
        lookup = days_df.select(lookup_key, *fields.values()).toDF("_day_key", *fields)
        return join_bounded_lookup(
            df.withColumn("_day_key", join_key), lookup, ["_day_key"], self._most_days
        ).drop("_day_key")


def with_business_neighbors(
    df: DataFrame,
    col: str | Column,
    spec: CalendarSpec = STANDARD_SPEC,
    prefix: str = "",
) -> DataFrame:
    """Add the nearest business days strictly before and after the date; null outside the spec's range."""
    day = spec.date_within(col)
    if spec.parity:
        return append_columns(df, parity.neighbor_columns(day, *spec.bounds()), prefix)
    return BusinessDays(df.sparkSession, spec).attach(
        df, day, **{prefix + name: name for name in NEIGHBOR_COLUMNS}
    )


def shift_business_days(
    df: DataFrame,
    col: str | Column,
    n: int | str | Column,
    spec: CalendarSpec = STANDARD_SPEC,
    name: str = "shifted_date",
) -> DataFrame:
    """Add the ``n``-th business day strictly after the date, or before it if ``n`` is negative.

    ``n`` is an integer or a column; zero keeps the date even if it is not a business day. The result is null if the
    date is outside the spec's range, or if the shifted date falls beyond the calendar years adjacent to that range.
    """
    calendar = BusinessDays(df.sparkSession, spec)
    day = spec.date_within(col)
    offset = (F.col(n) if isinstance(n, str) else lit(n)).cast("bigint")
    joined_df = calendar.attach(df, day, _ordinal="ordinal", _rolled="rolled_ordinal")
    base_ordinal = when(offset < 0, F.col("_rolled")).otherwise(F.col("_ordinal"))
    shifted_df = calendar.attach_date(joined_df, try_add(base_ordinal, offset), name)
    return shifted_df.withColumn(
        name, when(offset == 0, day).otherwise(F.col(name))
    ).drop("_ordinal", "_rolled")


def with_days_between(
    df: DataFrame,
    start: str | Column,
    end: str | Column,
    spec: CalendarSpec = STANDARD_SPEC,
    prefix: str = "",
) -> DataFrame:
    """Add ``business_days``, ``weekend_days`` and ``holiday_days`` counts for the interval ``(start, end]``.

    The counts are negative if ``end`` precedes ``start``, and null if either date is outside the spec's range.
    """
    calendar = BusinessDays(df.sparkSession, spec)
    start_date = spec.date_within(start)
    end_date = spec.date_within(end)
    joined_df = calendar.attach(
        calendar.attach(df, start_date, _first="ordinal"), end_date, _last="ordinal"
    )
    business_days = F.col("_last") - F.col("_first")
    weekdays = dates.weekday_ordinal(end_date) - dates.weekday_ordinal(start_date)
    counts = {
        "business_days": business_days,
        "weekend_days": datediff(end_date, start_date) - weekdays,
        "holiday_days": weekdays - business_days,
    }
    return append_columns(joined_df, counts, prefix).drop("_first", "_last")
