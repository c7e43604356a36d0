"""Service agreement reports: monthly revenue recognition, billing dates and continuous coverage."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    last_day,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from daymark.functions import attributes, dates, money
from daymark.operators.business_days import BusinessDays
from daymark.operators.intervals import with_interval_group_id
from daymark.operators.joins import spread
from daymark.spec import STANDARD_SPEC, CalendarSpec


def prorate_by_month(
    agreements: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Prorate each agreement's amount across months by the number of days covered.

    Only cumulative amounts are rounded. Monthly amounts are the differences between them, so they sum
    exactly to the agreement's amount. Agreements with a null amount or without a valid date range inside
    the calendar are dropped.
    """
    start = col("start_date")
    end = col("end_date")
    month_start = col("month_start")
    valid_agreements = agreements.filter(
        col("amount").isNotNull()
        & spec.covers(start)
        & spec.covers(end)
        & (start <= end)
    )
    days_before = datediff(greatest(month_start, start), start)
    days_to_date = datediff(least(last_day(month_start), end), start) + 1

    def prorate_cents(elapsed_days: Column) -> Column:
        return money.divide_cents(col("cents") * elapsed_days, datediff(end, start) + 1)

    return (
        spread(
            valid_agreements.select(
                "agreement_id", start, end, money.to_cents(col("amount")).alias("cents")
            ),
            "agreement_id",
        )
        .withColumn("month", explode(dates.month_index_range(start, end)))
        .withColumn("month_start", dates.month_from_index(col("month")))
        .select(
            "agreement_id",
            month_start,
            attributes.fiscal_year_label(month_start).alias("fiscal_year_label"),
            (days_to_date - days_before).alias("days_covered"),
            money.from_cents(
                prorate_cents(days_to_date) - prorate_cents(days_before)
            ).alias("month_amount"),
            money.from_cents(prorate_cents(days_to_date)).alias("recognised_to_date"),
        )
    )


def generate_billing_dates(
    agreements: DataFrame, horizon: dt.date, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Generate billing dates at ``every_months`` intervals until the agreement ends or ``horizon`` is reached.

    Nominal dates are offsets from the start date, so short months and date rolling never shift later bills.
    Non-business days are adjusted by ``roll_rule``: ``following``, ``preceding`` or ``modified_following``,
    which rolls backward if rolling forward would cross month end. Any other rule leaves the date unadjusted.
    """
    if horizon > spec.end:
        raise ValueError(
            f"The horizon {horizon} lies beyond the calendar's end, {spec.end}"
        )
    start = col("start_date")
    interval_months = col("every_months")
    nominal_date = col("nominal_date")
    cutoff_date = least("end_date", dates.date_literal(horizon))
    max_month_offset = dates.month_index(cutoff_date) - dates.month_index(start)
    bills = (
        spread(
            agreements.filter(
                spec.covers(start) & (interval_months >= 1) & (start <= cutoff_date)
            ),
            "agreement_id",
        )
        .select(
            "*",
            posexplode(sequence(lit(0), max_month_offset, interval_months)).alias(
                "position", "months"
            ),
        )
        .withColumn("nominal_date", add_months(start, col("months")))
        .filter(nominal_date <= cutoff_date)
    )
    bills = BusinessDays(agreements.sparkSession, spec).attach(
        bills,
        nominal_date,
        is_open="is_business_day",
        earlier="previous_business_day",
        later="next_business_day",
    )
    roll_rule = col("roll_rule")
    previous_business_day = col("earlier")
    next_business_day = col("later")
    billing_date = (
        when(col("is_open"), nominal_date)
        .when(roll_rule == "following", next_business_day)
        .when(roll_rule == "preceding", previous_business_day)
        .when(
            roll_rule == "modified_following",
            when(
                next_business_day <= last_day(nominal_date), next_business_day
            ).otherwise(previous_business_day),
        )
        .otherwise(nominal_date)
    )
    return bills.select(
        "agreement_id",
        (col("position") + 1).alias("bill_number"),
        nominal_date,
        billing_date.alias("billing_date"),
    )


def merge_coverage_intervals(
    agreements: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Merge each account's agreements into coverage intervals, splitting only at uncovered business days.

    Intervals are clipped to the calendar range. A null end date is treated as open-ended.
    """
    business_calendar = BusinessDays(agreements.sparkSession, spec)
    calendar_start, calendar_end = spec.bounds()
    start, end = col("start"), col("end")
    # Agreements with the same start date always merge, so pre-aggregate to at most one row per account and day.
    intervals = (
        agreements.filter(col("account_id").isNotNull() & col("start_date").isNotNull())
        .select(
            "account_id",
            greatest("start_date", calendar_start).alias("start"),
            least("end_date", calendar_end).alias("end"),
        )
        .filter(start <= end)
        .groupBy("account_id", start)
        .agg(F.max(end).alias("end"), count("*").alias("agreements"))
    )
    intervals = business_calendar.attach(
        business_calendar.attach(intervals, date_sub(start, 1), before="ordinal"),
        end,
        through="ordinal",
    )
    return (
        with_interval_group_id(
            intervals, ["account_id"], col("before") + 1, col("through")
        )
        .groupBy("account_id", "run")
        .agg(
            F.min(start).alias("span_start"),
            F.max(end).alias("span_end"),
            F.sum("agreements").alias("agreement_count"),
            (F.max("through") - F.min("before")).alias("business_days"),
        )
        .drop("run")
    )
