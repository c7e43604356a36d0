"""Reports on sparse daily balance series.

Readings are first deduplicated by account and date, so window partitions hold at most one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    last_day,
    lead,
    least,
    size,
    sort_array,
    struct,
    when,
)

from daymark.functions import dates, money
from daymark.operators.business_days import BusinessDays
from daymark.operators.spine import fill_date_gaps
from daymark.spec import STANDARD_SPEC, CalendarSpec


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently reported reading per account and ``calendar_date``, breaking ties by highest ID."""
    return (
        readings.groupBy("account_id", col("balance_date").alias("calendar_date"))
        .agg(F.max(struct("reported_at", "reading_id", "balance")).alias("latest"))
        .select("account_id", "calendar_date", "latest.reading_id", "latest.balance")
    )


def gap_free_series(readings: DataFrame) -> DataFrame:
    """Return one row per day from each account's first reading to its last.

    Rows added for missing dates have null values and are flagged with ``is_added``.
    """
    return fill_date_gaps(
        get_latest_readings(readings), ["account_id"], "calendar_date"
    )


def _filter_valid_readings(readings: DataFrame, spec: CalendarSpec) -> DataFrame:
    return readings.filter(
        col("account_id").isNotNull() & spec.covers(col("balance_date"))
    )


def compute_monthly_balances(
    readings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Compute the average daily balance and the last business day's balance per account and month.

    Each balance is carried forward until the next reading and weighted by the number of days it applies
    in each month, without exploding the interval into daily rows.
    """
    day = col("calendar_date")
    month_start = col("month_start")
    latest_readings = get_latest_readings(
        _filter_valid_readings(readings, spec).filter(col("balance").isNotNull())
    )
    next_reading_date = lead(day).over(Window.partitionBy("account_id").orderBy(day))
    balance_intervals = (
        latest_readings.withColumn(
            "until", coalesce(date_sub(next_reading_date, 1), last_day(day))
        )
        .withColumn("month", explode(dates.month_index_range(day, col("until"))))
        .withColumn("month_start", dates.month_from_index(col("month")))
    )
    month_end = last_day(month_start)
    balance_intervals = BusinessDays(readings.sparkSession, spec).attach(
        balance_intervals,
        month_end,
        ends_open="is_business_day",
        last_open="previous_business_day",
    )
    last_business_day = when(col("ends_open"), month_end).otherwise(col("last_open"))
    days_covered = datediff(least("until", month_end), greatest(day, month_start)) + 1
    mean_cents = money.divide_cents(
        F.sum(money.to_cents(col("balance")) * days_covered), F.sum(days_covered)
    )
    return balance_intervals.groupBy("account_id", month_start).agg(
        F.sum(days_covered).cast("int").alias("days_counted"),
        money.from_cents(mean_cents).alias("average_balance"),
        F.max(last_business_day).alias("last_business_day"),
        F.max(when(last_business_day.between(day, col("until")), col("balance"))).alias(
            "closing_balance"
        ),
    )


def find_feed_gaps(
    readings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Find ranges of consecutive business days with no reading between each account's first and last reading."""
    business_calendar = BusinessDays(readings.sparkSession, spec)
    readings_with_ordinals = business_calendar.attach(
        _filter_valid_readings(readings, spec),
        col("balance_date"),
        ordinal="ordinal",
        rolled="rolled_ordinal",
    )
    # Gap boundaries are the business days with a reading, so the array is bounded by the calendar length.
    # If a series starts or ends on a non-business day, use the nearest business day outside the series.
    observed_ordinals = collect_set(
        when(col("ordinal") == col("rolled"), col("ordinal"))
    )
    boundaries = sort_array(
        concat(observed_ordinals, array(F.min("ordinal"), F.max("rolled")))
    )
    gaps = (
        readings_with_ordinals.groupBy("account_id")
        .agg(boundaries.alias("before"))
        .withColumn("after", F.slice("before", 2, size("before")))
        .select("account_id", inline(arrays_zip("before", "after")))
        .withColumn("missing_days", col("after") - col("before") - 1)
        .filter(col("missing_days") > 0)
    )
    gaps = business_calendar.attach_date(
        business_calendar.attach_date(gaps, col("before") + 1, "gap_start"),
        col("after") - 1,
        "gap_end",
    )
    return gaps.select("account_id", "gap_start", "gap_end", "missing_days")
