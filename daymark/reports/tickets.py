"""Service ticket metrics in business days and business hours."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    trunc,
    when,
)

from daymark.functions import dates
from daymark.functions.dates import as_date
from daymark.operators.business_days import BusinessDays, with_days_between
from daymark.operators.own_business_days import with_unit_due_date
from daymark.spec import STANDARD_SPEC, CalendarSpec

# Aging buckets: output column name -> inclusive age range in business days.
AGE_BANDS = {
    "age_0_5": (0, 5),
    "age_6_20": (6, 20),
    "age_21_60": (21, 60),
    "age_over_60": (61, 2**31 - 1),
}

_MICROS_PER_SECOND = 1_000_000


def has_valid_timestamp_order() -> Column:
    """Return a predicate that is false if ``closed_at`` precedes ``opened_at`` and true otherwise, even for nulls."""
    return ~(col("closed_at") < col("opened_at")).eqNullSafe(True)


def filter_valid_tickets(tickets: DataFrame, spec: CalendarSpec) -> DataFrame:
    """Keep tickets opened within the calendar range, excluding any closed before they were opened."""
    return tickets.filter(
        spec.covers(as_date("opened_at")) & has_valid_timestamp_order()
    )


def compute_deadlines(
    tickets: DataFrame, holiday_rules: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Compute each ticket's due date and SLA status using its unit's calendar.

    Closed tickets are ``met`` or ``missed``; open tickets are ``pending`` or ``overdue`` on the as-of
    date. Tickets with invalid dates or ``allowed_days`` are marked ``invalid``.
    """
    end_date = coalesce(as_date("closed_at"), as_date(spec.clock()))
    allowed_days = when(has_valid_timestamp_order(), col("allowed_days"))
    is_late = end_date > col("due_date")
    is_open = col("closed_at").isNull()
    status = (
        when(col("due_date").isNull(), "invalid")
        .when(is_late, when(is_open, "overdue").otherwise("missed"))
        .otherwise(when(is_open, "pending").otherwise("met"))
    )
    with_due_dates = with_unit_due_date(
        tickets, col("opened_at"), allowed_days, end_date, holiday_rules, spec
    )
    return with_due_dates.select(
        "ticket_id", "due_date", status.alias("status"), "days_late"
    )


def compute_business_hours(
    tickets: DataFrame,
    open_time: dt.time = dt.time(9),
    close_time: dt.time = dt.time(17),
    spec: CalendarSpec = STANDARD_SPEC,
) -> DataFrame:
    """Compute when each ticket's SLA clock started and the whole business seconds elapsed until it was closed.

    Both timestamps are converted to cumulative business time, which advances only from ``open_time`` to
    ``close_time`` on business days. The duration is then a single subtraction, however far apart they are.
    """
    if close_time <= open_time:
        raise ValueError("The office must close later in the day than it opens")
    open_seconds, close_seconds = (
        time.hour * 3600 + time.minute * 60 + time.second
        for time in (open_time, close_time)
    )
    business_day_micros = (close_seconds - open_seconds) * _MICROS_PER_SECOND
    business_days = BusinessDays(tickets.sparkSession, spec)

    def with_business_micros(
        df: DataFrame, timestamp_col: str, output_col: str
    ) -> DataFrame:
        seconds_since_midnight = (
            col(timestamp_col) - as_date(timestamp_col).cast("timestamp_ntz")
        ).cast("decimal(11,6)")
        micros_since_open = (
            (seconds_since_midnight - open_seconds) * _MICROS_PER_SECOND
        ).cast("bigint")
        clamped_micros = least(
            greatest(micros_since_open, lit(0)), lit(business_day_micros)
        )
        cumulative_micros = col("rolled").cast("bigint") * business_day_micros + when(
            col("is_open"), clamped_micros
        ).otherwise(0)
        with_ordinals = business_days.attach(
            df,
            spec.date_within(timestamp_col),
            rolled="rolled_ordinal",
            is_open="is_business_day",
        )
        return with_ordinals.withColumn(output_col, cumulative_micros).drop(
            "rolled", "is_open"
        )

    ticket_times = with_business_micros(
        with_business_micros(tickets, "opened_at", "started"), "closed_at", "stopped"
    )
    start_micros = col("started")
    ticket_times = business_days.attach_date(
        ticket_times,
        call_function("div", start_micros, lit(business_day_micros)),
        "first_day",
    )
    micros_since_midnight = (
        start_micros % business_day_micros + open_seconds * _MICROS_PER_SECOND
    )
    clock_started_at = (
        col("first_day").cast("timestamp_ntz")
        + expr("INTERVAL 1 MICROSECOND") * micros_since_midnight
    )
    business_seconds = call_function(
        "div", col("stopped") - start_micros, lit(_MICROS_PER_SECOND)
    )
    return ticket_times.select(
        "ticket_id",
        clock_started_at.alias("clock_started_at"),
        when(has_valid_timestamp_order(), business_seconds).alias("business_seconds"),
    )


def _capped_as_of_date(spec: CalendarSpec) -> Column:
    return least(as_date(spec.clock()), dates.date_literal(spec.end))


def compute_daily_backlog(
    tickets: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Compute each queue's opened count, closed count and backlog for every business day up to the as-of date.

    Events on non-business days roll forward to the next business day. The backlog is a running sum of daily
    counts, which avoids exploding each ticket into one row per day it stays open.
    """
    business_days = BusinessDays(tickets.sparkSession, spec)
    ordinal = col("ordinal")
    as_of_date = _capped_as_of_date(spec)
    events = filter_valid_tickets(tickets, spec).select(
        "queue_name",
        posexplode(array(as_date("opened_at"), as_date("closed_at"))).alias(
            "is_closure", "day"
        ),
    )
    daily_counts = (
        business_days.attach(
            events.filter(col("day") <= as_of_date),
            col("day"),
            ordinal="rolled_ordinal",
        )
        .groupBy("queue_name", ordinal)
        .agg(
            F.sum(1 - col("is_closure")).alias("opened"),
            F.sum("is_closure").alias("closed"),
        )
    )
    queue_window = Window.partitionBy("queue_name").orderBy(ordinal)
    # Forward-fill the backlog. After a queue's last event, the remaining calendar days are an upper bound
    # on the number of business days to fill.
    fill_end_ordinal = coalesce(
        lead(ordinal).over(queue_window) - 1,
        ordinal + datediff(as_of_date, "busy_date"),
    )
    forward_filled = (
        business_days.attach_date(daily_counts, ordinal, "busy_date")
        .filter(col("busy_date") <= as_of_date)
        .withColumns(
            {
                "backlog": F.sum(col("opened") - col("closed")).over(queue_window),
                "until": fill_end_ordinal,
            }
        )
        .withColumn("each", explode(sequence(ordinal, "until")))
    )
    has_events = col("each") == ordinal
    return (
        business_days.attach_date(forward_filled, col("each"), "business_date")
        .filter(col("business_date") <= as_of_date)
        .select(
            "queue_name",
            "business_date",
            when(has_events, col("opened")).otherwise(0).alias("opened_count"),
            when(has_events, col("closed")).otherwise(0).alias("closed_count"),
            "backlog",
        )
    )


def compute_month_end_aging(
    tickets: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Count each queue's open tickets by age in business days, at every month end up to the as-of date."""
    business_days = BusinessDays(tickets.sparkSession, spec)
    opened_date = col("opened")
    ticket_count = col("count")
    age = col("age")
    first_month = dates.month_index(opened_date)
    last_month = (
        dates.month_index(
            least(as_date("closed_at"), date_add(_capped_as_of_date(spec), 1))
        )
        - 1
    )
    # Pre-aggregate tickets into cohorts before exploding them into one row per month end.
    cohorts = (
        filter_valid_tickets(tickets, spec)
        .select(
            "queue_name",
            as_date("opened_at").alias("opened"),
            last_month.alias("last_month"),
        )
        .filter(first_month <= col("last_month"))
        .groupBy("queue_name", opened_date, "last_month")
        .count()
        .withColumn("month", explode(sequence(first_month, "last_month")))
        .withColumn("month_end", last_day(dates.month_from_index(col("month"))))
    )
    return (
        business_days.count_within(
            cohorts, date_add(opened_date, 1), col("month_end"), "age"
        )
        .groupBy("queue_name", "month_end")
        .agg(
            F.sum(ticket_count).alias("open_count"),
            *(
                F.sum(when(age.between(*bounds), ticket_count).otherwise(0)).alias(name)
                for name, bounds in AGE_BANDS.items()
            ),
            F.max(age).alias("oldest_age"),
        )
    )


def compute_turnaround_quantiles(
    tickets: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    spec: CalendarSpec = STANDARD_SPEC,
) -> DataFrame:
    """Compute turnaround percentiles, in business days, by queue and closing quarter.

    Turnarounds are whole days, so an exact histogram is as compact as an approximate quantile sketch.
    """
    turnarounds = with_days_between(
        filter_valid_tickets(tickets, spec), "opened_at", "closed_at", spec
    )
    group_keys = ("queue_name", "quarter_start")
    histogram = (
        turnarounds.filter(spec.covers(as_date("closed_at")))
        .withColumn("quarter_start", trunc(as_date("closed_at"), "quarter"))
        .groupBy(*group_keys, "business_days")
        .count()
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumns(
        {
            "rank": F.sum("count").over(group_window.orderBy("business_days")),
            "ticket_count": F.sum("count").over(group_window),
        }
    )

    def build_percentile_expr(percentile: int) -> Column:
        reaches_percentile = col("rank") * 100 >= col("ticket_count") * percentile
        return F.min(when(reaches_percentile, col("business_days"))).alias(
            f"p{percentile}"
        )

    return cumulative_counts.groupBy(*group_keys, "ticket_count").agg(
        *map(build_percentile_expr, percentiles)
    )
