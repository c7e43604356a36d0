"""Time-series reports on postings per account.

Postings are pre-aggregated by day or week before any window function runs, so each account's window
partition is bounded by the calendar length regardless of its posting volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    last,
    lit,
    trunc,
    when,
)

from daymark.functions import attributes, dates
from daymark.functions.money import as_total, growth, sum_amounts
from daymark.operators.business_days import BusinessDays
from daymark.reports.postings import (
    filter_to_calendar_range,
    drop_null_accounts,
    deduplicate_postings,
    aggregate_postings_by,
)
from daymark.spec import STANDARD_SPEC, CalendarSpec


def compute_weekly_totals(
    postings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Compute each account's totals and week-over-week change for Sunday-to-Saturday weeks with postings."""
    week_start = col("week_start")
    postings_with_week = filter_to_calendar_range(
        drop_null_accounts(postings), spec
    ).withColumn("week_start", dates.week_start(col("calendar_date")))
    account_window = Window.partitionBy("account_id").orderBy(week_start)
    has_previous_week = lag(week_start).over(account_window) == date_sub(week_start, 7)
    weekly_totals = aggregate_postings_by(
        postings_with_week, "account_id", "week_start"
    ).withColumn(
        "previous_amount",
        as_total(when(has_previous_week, lag("amount").over(account_window))),
    )
    business_calendar = BusinessDays(postings.sparkSession, spec)
    weekly_totals = business_calendar.attach(
        business_calendar.attach(weekly_totals, week_start, by_sunday="ordinal"),
        date_add(week_start, 6),
        by_saturday="ordinal",
    )
    return weekly_totals.select(
        "account_id",
        "week_start",
        (col("by_saturday") - col("by_sunday")).alias("business_days"),
        "posting_count",
        "amount",
        "previous_amount",
        as_total(col("amount") - col("previous_amount")).alias("amount_change"),
    )


def compute_period_to_date_totals(
    postings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Compute each account's week-, month-, quarter- and year-to-date totals for every day with postings.

    Each total is the account's running total minus its value at the start of the period, so all four
    share a single sort.
    """
    day = col("calendar_date")
    running_total = col("running")
    account_window = Window.partitionBy("account_id").orderBy(day)
    cumulative_window = account_window.rowsBetween(Window.unboundedPreceding, 0)
    daily_totals = aggregate_postings_by(
        filter_to_calendar_range(drop_null_accounts(postings), spec),
        "account_id",
        "calendar_date",
    ).withColumns(
        {
            "running": F.sum("amount").over(cumulative_window),
            "last_active": lag(day).over(account_window),
        }
    )

    def period_to_date_total(grain: str) -> Column:
        is_first_in_period = col("last_active") < dates.period_start(day, grain)
        opening_total = last(
            when(is_first_in_period, running_total - col("amount")), ignorenulls=True
        ).over(cumulative_window)
        return as_total(running_total - coalesce(opening_total, lit(0))).alias(
            f"{grain}_to_date"
        )

    return daily_totals.select(
        "account_id",
        day,
        col("amount").alias("day_amount"),
        *map(period_to_date_total, ("week", "month", "quarter", "year")),
    )


def build_scorecard(
    postings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Compute each account's totals for the as-of date, previous business day, YTD and prior YTD."""
    day = col("calendar_date")
    today = dates.as_date(spec.clock())
    prior_year_date = add_months(today, -12)
    enriched_postings = BusinessDays(postings.sparkSession, spec).attach(
        filter_to_calendar_range(drop_null_accounts(postings), spec),
        day,
        is_open="is_business_day",
        next_open="next_business_day",
    )
    period_flags = {
        "today_amount": day == today,
        "previous_business_day_amount": col("is_open")
        & (day < today)
        & (col("next_open") >= today),
        "year_to_date": day.between(trunc(today, "year"), today),
        "prior_year_to_date": day.between(
            trunc(prior_year_date, "year"), prior_year_date
        ),
    }
    # Postings outside every period are only needed to keep their account in the output. Null out their
    # IDs and amounts so they are deduplicated before the shuffle.
    in_any_period = greatest(*period_flags)
    flagged_postings = enriched_postings.withColumns(period_flags).withColumns(
        {name: when(in_any_period, col(name)) for name in ("posting_id", "amount")}
    )
    return (
        deduplicate_postings(flagged_postings, "account_id", "amount", *period_flags)
        .groupBy("account_id")
        .agg(
            *(
                sum_amounts(when(col(name), col("amount"))).alias(name)
                for name in period_flags
            )
        )
        .withColumn("growth", growth(col("year_to_date"), col("prior_year_to_date")))
    )


def compute_rolling_totals(
    postings: DataFrame, business_days: int = 20, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Compute each account's rolling count and total over the trailing ``business_days`` business days.

    Postings on non-business days roll forward to the next business day.
    """
    business_calendar = BusinessDays(postings.sparkSession, spec)
    postings_with_ordinal = business_calendar.attach(
        filter_to_calendar_range(drop_null_accounts(postings), spec),
        col("calendar_date"),
        ordinal="rolled_ordinal",
    )
    rolling_window = (
        Window.partitionBy("account_id")
        .orderBy("ordinal")
        .rangeBetween(1 - business_days, 0)
    )
    return business_calendar.attach_date(
        aggregate_postings_by(postings_with_ordinal, "account_id", "ordinal"),
        col("ordinal"),
        "business_date",
    ).select(
        "account_id",
        "business_date",
        col("amount").alias("day_amount"),
        F.sum("posting_count").over(rolling_window).alias("rolling_count"),
        as_total(F.sum("amount").over(rolling_window)).alias("rolling_amount"),
    )


def compute_cohort_retention(
    postings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Compute quarterly retention, grouping accounts into cohorts by the quarter of their first posting."""
    # Each account's collected set is bounded by the number of quarters in the calendar.
    account_quarters = (
        filter_to_calendar_range(drop_null_accounts(postings), spec)
        .groupBy("account_id")
        .agg(collect_set(dates.quarter_index(col("calendar_date"))).alias("quarters"))
    )
    cohort_activity = account_quarters.select(
        array_min("quarters").alias("cohort"), "quarters"
    )
    active_counts = (
        cohort_activity.withColumn("quarter", explode("quarters"))
        .groupBy("cohort", "quarter")
        .count()
    )
    cohort_start = dates.month_from_index(col("cohort") * 3)
    cohort_size = F.max("count").over(Window.partitionBy("cohort"))
    return active_counts.select(
        cohort_start.alias("cohort_start"),
        (col("quarter") - col("cohort")).alias("quarters_since"),
        attributes.year_quarter_label(cohort_start).alias("cohort_label"),
        cohort_size.alias("cohort_size"),
        col("count").alias("active_accounts"),
    ).withColumn("retention", col("active_accounts") / col("cohort_size"))
