"""Posting aggregations by fiscal period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    greatest,
    lit,
    make_date,
    row_number,
    sequence,
    stack,
    trunc,
    try_divide,
    when,
    year,
)

from daymark.functions import attributes, dates
from daymark.functions.bits import bit
from daymark.functions.holidays import is_business_day
from daymark.functions.money import sum_amounts
from daymark.operators.business_days import BusinessDays
from daymark.operators.joins import join_lookup
from daymark.operators.own_business_days import (
    get_custom_closures,
    get_required_date_ranges,
)
from daymark.reports.postings import (
    filter_to_calendar_range,
    drop_null_accounts,
    deduplicate_postings,
    aggregate_postings_by,
)
from daymark.spec import STANDARD_SPEC, CalendarSpec

# The 17 periods of a year as (grain, first month, bitmask of the period's months).
_PERIOD_MONTH_MASKS = [
    (grain, month_offset + 1, (2**month_count - 1) << month_offset)
    for grain, month_count in dates.MONTHS_PER_GRAIN.items()
    for month_offset in range(0, 12, month_count)
]


def rollup_by_period(
    postings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Roll up each category's posting count, exact distinct accounts and amounts by fiscal month, quarter and year.

    A separate distinct count per grain would shuffle every posting three times. Instead, each account's
    active months in a year are encoded as a 12-bit mask, and accounts are counted per mask.
    """
    day = col("calendar_date")
    enriched_postings = filter_to_calendar_range(postings, spec).withColumns(
        {
            "year": year(day),
            "months": bit(F.month(day) - 1),
            "is_open": is_business_day(day, spec.holidays),
        }
    )
    group_keys = ("category", "year", "months")
    monthly_totals = (
        deduplicate_postings(enriched_postings, *group_keys, "is_open", "amount")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("postings"),
            F.sum("amount").alias("amount"),
            F.sum(when(col("is_open"), col("amount"))).alias("open_amount"),
        )
    )
    account_counts = (
        drop_null_accounts(enriched_postings)
        .groupBy("category", "year", "account_id")
        .agg(bit_or("months").alias("months"))
        .groupBy(*group_keys)
        .agg(count("*").alias("accounts"))
    )
    period_literals = (lit(value) for period in _PERIOD_MONTH_MASKS for value in period)
    periods = stack(lit(len(_PERIOD_MONTH_MASKS)), *period_literals).alias(
        "grain", "first_month", "period_months"
    )
    grain = col("grain")
    period_start = make_date("year", "first_month", lit(1))
    period_label = (
        when(grain == "month", attributes.month_year_label(period_start))
        .when(grain == "quarter", attributes.year_quarter_label(period_start))
        .otherwise(attributes.fiscal_year_label(period_start))
    )
    return (
        monthly_totals.unionByName(account_counts, allowMissingColumns=True)
        .select("*", periods)
        .filter(col("months").bitwiseAND(col("period_months")) != 0)
        .groupBy(
            "category",
            grain,
            period_start.alias("period_start"),
            period_label.alias("period_label"),
        )
        .agg(
            F.sum("postings").alias("posting_count"),
            coalesce(F.sum("accounts"), lit(0)).alias("active_accounts"),
            sum_amounts("amount").alias("amount"),
            sum_amounts("open_amount").alias("business_day_amount"),
        )
    )


def compute_run_rates(
    postings: DataFrame, rules: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Divide each unit's monthly total by that unit's business-day count for the full month."""
    business_calendar = BusinessDays(postings.sparkSession, spec)
    first_day = col("month_start")
    last_day = F.last_day("month_start")
    month_start = trunc("calendar_date", "month")
    postings_with_month = filter_to_calendar_range(postings, spec).withColumn(
        "month_start", month_start
    )
    closure_counts = (
        get_custom_closures(
            rules,
            get_required_date_ranges(postings_with_month, first_day, last_day),
            business_calendar,
        )
        .groupBy("calendar_id", month_start.alias("month_start"))
        .agg(bit_count(bit_or(bit(dayofmonth("calendar_date")))).alias("days_lost"))
    )
    join_keys = ["calendar_id", "month_start"]
    monthly_totals = business_calendar.count_within(
        aggregate_postings_by(postings_with_month, *join_keys).join(
            closure_counts.hint("merge"), join_keys, "left"
        ),
        first_day,
        last_day,
        "shared",
    )
    unit_business_days = col("shared") - coalesce("days_lost", lit(0))
    return monthly_totals.select(
        *join_keys,
        "posting_count",
        "amount",
        unit_business_days.alias("business_days"),
        try_divide(col("amount").cast("double"), unit_business_days).alias(
            "amount_per_business_day"
        ),
    )


def _get_month_close_dates(
    months: DataFrame, business_days: int, spec: CalendarSpec
) -> DataFrame:
    """Return the close dates of each distinct ``month`` and its preceding month."""
    day = col("day")
    candidate_dates = sequence("month", F.last_day(add_months("month", 1)))
    in_same_month = day <= F.last_day("month")
    business_day_number = row_number().over(
        Window.partitionBy("month", in_same_month).orderBy(day)
    )
    return (
        months.withColumn("day", explode(candidate_dates))
        .filter(is_business_day(day, spec.holidays))
        .withColumn("position", business_day_number)
        .filter(col("position") <= business_days)
        .groupBy("month")
        .agg(
            F.max(when(in_same_month, day)).alias("previous_closes"),
            F.max(when(~in_same_month, day)).alias("closes"),
        )
    )


def aggregate_by_booking_month(
    postings: DataFrame, business_days: int = 5, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Aggregate postings by posted month and booking month, the first month still open when the posting arrived.

    A month closes at the end of the following month's ``business_days``-th business day.
    """
    received_date = dates.as_date("received_at")
    month = col("month")
    postings_with_month = (
        filter_to_calendar_range(postings, spec)
        .withColumn("posted_month", trunc("calendar_date", "month"))
        .withColumn("month", greatest("posted_month", trunc(received_date, "month")))
    )
    # Arrival dates can fall outside the calendar range, so derive the months from the postings.
    close_dates = _get_month_close_dates(
        postings_with_month.select("month").distinct(), business_days, spec
    )
    is_booked_in_previous_month = (month > col("posted_month")) & (
        received_date <= col("previous_closes")
    )
    booked_postings = join_lookup(
        postings_with_month, close_dates, ["month"]
    ).withColumns(
        {
            "booked_month": when(
                is_booked_in_previous_month, add_months(month, -1)
            ).otherwise(month),
            "close_date": when(
                is_booked_in_previous_month, col("previous_closes")
            ).otherwise(col("closes")),
        }
    )
    return aggregate_postings_by(
        booked_postings, "category", "posted_month", "booked_month", "close_date"
    )
