"""Reports on service tickets and work plans."""

from pyspark.sql import DataFrame, SparkSession

from daymark.plans.defaults import YEAR_END_SPEC
from daymark.reports import schedules, tickets
from daymark.sources.tables import read_table
from daymark.spec import CalendarSpec


def ticket_deadlines(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = YEAR_END_SPEC
) -> DataFrame:
    """Compute each ticket's due date using its unit's calendar, and report whether it was met."""
    return tickets.compute_deadlines(
        read_table(spark, data_dir, "tickets"),
        read_table(spark, data_dir, "holiday_rules"),
        spec,
    )


def ticket_business_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticket's elapsed time within business hours."""
    return tickets.compute_business_hours(read_table(spark, data_dir, "tickets"))


def ticket_backlog(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = YEAR_END_SPEC
) -> DataFrame:
    """Count each queue's opened tickets, closed tickets and backlog for every business day."""
    return tickets.compute_daily_backlog(read_table(spark, data_dir, "tickets"), spec)


def ticket_aging(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = YEAR_END_SPEC
) -> DataFrame:
    """Count each queue's open tickets by age at every month end."""
    return tickets.compute_month_end_aging(read_table(spark, data_dir, "tickets"), spec)


def approx_turnaround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of turnaround time for each queue and quarter."""
    return tickets.compute_turnaround_quantiles(read_table(spark, data_dir, "tickets"))


def plan_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's earliest start and finish."""
    tasks = read_table(spark, data_dir, "plan_tasks")
    dependencies = read_table(spark, data_dir, "task_links")
    return schedules.compute_earliest_schedule(tasks, dependencies)


def plan_slack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's latest start and finish, and flag tasks on the critical path."""
    tasks = read_table(spark, data_dir, "plan_tasks")
    dependencies = read_table(spark, data_dir, "task_links")
    return schedules.compute_schedule_slack(tasks, dependencies)
