"""Reports on budgets whose periods are entered as calendar labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    year,
)

from daymark.functions import money
from daymark.operators.business_days import BusinessDays
from daymark.operators.joins import join_lookup, spread
from daymark.operators.own_business_days import (
    get_custom_closures,
    collect_closed_ordinals,
    get_required_date_ranges,
)
from daymark.operators.periods import with_period
from daymark.reports.postings import (
    filter_to_calendar_range,
    drop_null_accounts,
    aggregate_postings_by,
)
from daymark.spec import STANDARD_SPEC, CalendarSpec


def resolve_periods(
    budgets: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Resolve each budget's period and count its calendar and business days. Unparseable labels yield nulls."""
    start = col("period_start")
    end = col("period_end")
    budget_periods = with_period(budgets, "period_label", spec).select(
        "budget_id", "grain", start, end, (datediff(end, start) + 1).alias("day_count")
    )
    return BusinessDays(budgets.sparkSession, spec).count_within(
        budget_periods, start, end, "business_days"
    )


def _get_valid_budgets(budgets: DataFrame, spec: CalendarSpec) -> DataFrame:
    return with_period(budgets, "period_label", spec).filter(
        col("amount").isNotNull() & col("grain").isNotNull()
    )


def allocate_daily_targets(
    budgets: DataFrame, rules: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Allocate each budget evenly across its unit's business days. Daily targets sum exactly to the budget."""
    business_calendar = BusinessDays(budgets.sparkSession, spec)
    start = col("period_start")
    end = col("period_end")
    valid_budgets = _get_valid_budgets(budgets, spec).withColumns(
        {"year": year(start), "cents": money.to_cents(col("amount"))}
    )
    closures_by_year = (
        get_custom_closures(
            rules,
            get_required_date_ranges(valid_budgets, start, end),
            business_calendar,
        )
        .groupBy("calendar_id", year("calendar_date").alias("year"))
        .agg(collect_closed_ordinals().alias("closed"))
    )
    enriched_budgets = spread(
        join_lookup(valid_budgets, closures_by_year, ["calendar_id", "year"]),
        "budget_id",
    )
    enriched_budgets = business_calendar.attach(
        business_calendar.attach(
            enriched_budgets, date_sub(start, 1), before="ordinal"
        ),
        end,
        through="ordinal",
    )
    shared_ordinals = when(
        col("before") < col("through"), sequence(col("before") + 1, "through")
    )
    budget_days = (
        enriched_budgets.withColumn(
            "own_days", array_except(shared_ordinals, coalesce("closed", array()))
        )
        .withColumn("day_count", size("own_days"))
        .select(
            "budget_id",
            "cents",
            "day_count",
            posexplode("own_days").alias("days_before", "ordinal"),
        )
    )

    def prorate_cents(elapsed_days: Column) -> Column:
        return money.divide_cents(col("cents") * elapsed_days, col("day_count"))

    day_number = col("days_before") + 1
    return business_calendar.attach_date(
        budget_days, col("ordinal"), "calendar_date"
    ).select(
        "budget_id",
        "calendar_date",
        day_number.alias("business_day_number"),
        money.from_cents(
            prorate_cents(day_number) - prorate_cents(col("days_before"))
        ).alias("day_target"),
        money.from_cents(prorate_cents(day_number)).alias("target_to_date"),
    )


def compare_to_actuals(
    budgets: DataFrame, postings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Compare each budget to its account's actuals for the period and find the first day that ended over budget.

    Daily totals are collected into one array per account and year (at most 366 elements), which each budget
    scans. Joining budgets to daily rows instead would fan out to budgets x days for high-volume accounts.
    """
    start = col("period_start")
    end = col("period_end")
    join_keys = ["account_id", "year"]
    valid_budgets = drop_null_accounts(_get_valid_budgets(budgets, spec)).select(
        "budget_id",
        "account_id",
        start,
        end,
        year(start).alias("year"),
        col("amount").alias("budget"),
    )
    daily_totals_by_year = (
        aggregate_postings_by(
            filter_to_calendar_range(drop_null_accounts(postings), spec),
            "account_id",
            "calendar_date",
        )
        .withColumn("year", year("calendar_date"))
        .join(valid_budgets.select(*join_keys).distinct(), join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(
            sort_array(
                collect_list(struct("calendar_date", "posting_count", "amount"))
            ).alias("days")
        )
    )

    def build_state(
        posting_count: Column, actual: Column, exceeded_on: Column
    ) -> Column:
        return struct(
            posting_count.cast("bigint").alias("posting_count"),
            actual.cast(money.TOTAL_TYPE).alias("actual"),
            exceeded_on.cast("date").alias("exceeded_on"),
        )

    def add_daily_total(acc: Column, daily_total: Column) -> Column:
        actual = acc["actual"] + daily_total["amount"]
        exceeded_on = coalesce(
            acc["exceeded_on"],
            when(actual > col("budget"), daily_total["calendar_date"]),
        )
        updated_state = build_state(
            acc["posting_count"] + daily_total["posting_count"], actual, exceeded_on
        )
        return when(
            daily_total["calendar_date"].between(start, end), updated_state
        ).otherwise(acc)

    initial_state = build_state(lit(0), lit(0), lit(None))
    final_state = coalesce(
        aggregate("days", initial_state, add_daily_total), initial_state
    )
    return (
        join_lookup(spread(valid_budgets, "budget_id"), daily_totals_by_year, join_keys)
        .withColumn("outcome", final_state)
        .select(
            "budget_id",
            start,
            end,
            "outcome.posting_count",
            "outcome.actual",
            money.as_total(col("outcome.actual") - col("budget")).alias("variance"),
            "outcome.exceeded_on",
        )
    )
