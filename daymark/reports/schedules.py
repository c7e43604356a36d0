"""Critical-path scheduling of work plans in business days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from daymark.functions.ordinals import BusinessOrdinals
from daymark.operators.joins import join_lookup
from daymark.operators.paths import compute_earliest_starts


def _run_forward_pass(
    tasks: DataFrame, dependencies: DataFrame
) -> tuple[DataFrame, BusinessOrdinals]:
    """Return unblocked tasks with earliest ``start`` and ``finish`` as business-day ordinals, and the ordinal mapping."""
    business_ordinals = BusinessOrdinals()
    timing_cols = {
        "start": business_ordinals.on_or_after(col("ready_date")),
        "duration": greatest("work_days", lit(1)),
    }
    scheduled = compute_earliest_starts(tasks.withColumns(timing_cols), dependencies)
    return (
        scheduled.withColumn("finish", col("start") + col("duration") - 1),
        business_ordinals,
    )


def _convert_ordinals_to_dates(
    df: DataFrame, business_ordinals: BusinessOrdinals, **ordinal_cols: Column
) -> DataFrame:
    for output_col, ordinal in ordinal_cols.items():
        df = business_ordinals.with_date(df, ordinal, output_col)
    return df


def compute_earliest_schedule(tasks: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Compute each task's earliest start and finish dates from its ready date and its predecessors' finish dates.

    A task takes ``work_days`` business days, with a minimum of one. Tasks in or downstream of a dependency
    cycle are ``blocked`` and have null dates. ``depth`` is the number of edges in the longest upstream path.
    """
    scheduled, business_ordinals = _run_forward_pass(tasks, dependencies)
    with_dates = _convert_ordinals_to_dates(
        scheduled, business_ordinals, start_date=col("start"), finish_date=col("finish")
    ).drop("plan_id")
    return tasks.join(with_dates.hint("merge"), "task_id", "left").select(
        "task_id",
        "plan_id",
        col("depth").isNull().alias("blocked"),
        "start_date",
        "finish_date",
        col("depth").cast("int"),
    )


def compute_schedule_slack(tasks: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Compute how many business days each unblocked task can slip without delaying any plan's finish.

    The backward pass finds the latest dates by running the earliest-start algorithm with time negated and
    all dependencies reversed.
    """
    scheduled, business_ordinals = _run_forward_pass(tasks, dependencies)
    plan_ends = scheduled.groupBy("plan_id").agg(F.max("finish").alias("plan_end"))
    scheduled = join_lookup(scheduled, plan_ends, ["plan_id"])
    backward_pass = compute_earliest_starts(
        scheduled.withColumn("start", -col("plan_end")),
        dependencies.select("needs_task_id", "task_id").toDF(
            "task_id", "needs_task_id"
        ),
    )
    latest_finishes = backward_pass.select(
        "task_id", (-col("start")).alias("last_chance")
    )
    latest_finish_ordinal = col("last_chance")
    with_dates = _convert_ordinals_to_dates(
        scheduled.join(latest_finishes.hint("merge"), "task_id"),
        business_ordinals,
        plan_finish=col("plan_end"),
        latest_start=latest_finish_ordinal - col("duration") + 1,
        latest_finish=latest_finish_ordinal,
    )
    slack = (latest_finish_ordinal - col("finish")).cast("int")
    return with_dates.select(
        "task_id",
        "plan_id",
        "plan_finish",
        "latest_start",
        "latest_finish",
        slack.alias("slack_days"),
        (slack == 0).alias("is_critical"),
    )
