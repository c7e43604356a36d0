"""Unit calendar reports: monthly profiles, long closures and holiday rule effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    desc,
    explode,
    greatest,
    last_day,
    least,
    lit,
    min_by,
    row_number,
    trunc,
    weekday,
    when,
)

from daymark.functions import dates
from daymark.functions.bits import bit, highest_bit, lowest_bit
from daymark.operators import units
from daymark.operators.joins import spread
from daymark.operators.rules import get_valid_rules

# Six-week bitmask in which bit n is set if the nth day after a Monday is a weekday.
_WEEKDAY_MASK_FROM_MONDAY = sum(0b0011111 << 7 * week for week in range(6))


def build_month_profiles(calendars: DataFrame, rules: DataFrame) -> DataFrame:
    """Count days, weekdays, holidays and business days per month within each calendar's date range.

    Each month is encoded as a bitmask of its days to avoid exploding calendars into daily rows.
    """
    month_start = col("month_start")
    join_keys = ["calendar_id", "month_start"]
    start_offset = datediff(greatest("start_date", month_start), month_start)
    end_offset = datediff(least("end_date", last_day(month_start)), month_start)
    weekday_mask = call_function(
        "shiftright", lit(_WEEKDAY_MASK_FROM_MONDAY), weekday(month_start)
    )
    calendar_months = (
        spread(units.get_valid_calendars(calendars), "calendar_id")
        .withColumn(
            "month",
            explode(dates.month_index_range(col("start_date"), col("end_date"))),
        )
        .withColumn("month_start", dates.month_from_index(col("month")))
        .select(*join_keys, (bit(end_offset + 1) - bit(start_offset)).alias("days"))
        .withColumn("weekdays", col("days").bitwiseAND(weekday_mask))
    )
    closure_bit = when(units.is_weekday_closure(), bit(dayofmonth("calendar_date") - 1))
    monthly_holidays = (
        units.resolve_unit_holidays(calendars, rules)
        .groupBy("calendar_id", trunc("calendar_date", "month").alias("month_start"))
        .agg(
            count("*").cast("int").alias("holidays"),
            bit_or(closure_bit).alias("closed"),
        )
    )
    business_day_mask = col("weekdays") - coalesce("closed", lit(0))
    return calendar_months.join(
        monthly_holidays.hint("merge"), join_keys, "left"
    ).select(
        *join_keys,
        bit_count("days").alias("day_count"),
        bit_count("weekdays").alias("weekday_count"),
        coalesce("holidays", lit(0)).alias("holiday_count"),
        bit_count(business_day_mask).alias("business_days"),
        date_add(month_start, lowest_bit(business_day_mask)).alias(
            "first_business_day"
        ),
        date_add(month_start, highest_bit(business_day_mask)).alias(
            "last_business_day"
        ),
    )


def find_long_closures(calendars: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each calendar's closures of three or more consecutive days.

    Closures are clipped to the calendar's range and named after their first holiday. Any closure longer
    than a weekend includes a weekday holiday, so only holidays need to be scanned.
    """
    day = col("calendar_date")
    run_start = greatest(
        date_add(dates.previous_weekday(F.min(day)), 1), F.min("start_date")
    )
    run_end = least(date_sub(dates.next_weekday(F.max(day)), 1), F.min("end_date"))
    return (
        units.resolve_unit_holidays(calendars, rules)
        .filter(units.is_weekday_closure())
        .withColumn("run", units.closure_group_id())
        .groupBy("calendar_id", "run")
        .agg(
            run_start.alias("run_start"),
            run_end.alias("run_end"),
            (datediff(run_end, run_start) + 1).alias("day_count"),
            count("*").cast("int").alias("weekdays_lost"),
            min_by("holiday_name", day).alias("holiday_name"),
        )
        .filter(col("day_count") >= 3)
        .drop("run")
    )


def compute_rule_effects(calendars: DataFrame, rules: DataFrame) -> DataFrame:
    """Measure each valid rule's effect within its calendar's range to identify rules that can be pruned.

    Counts the days the rule matches, the days it names, the days whose name would change or be null without
    it, and the days that only this rule closes or flags as an organisation holiday. ``verdict`` is ``unused``
    if the rule has no matches, ``redundant`` if removing only this rule would change nothing, and
    ``effective`` otherwise. Each day's effects are attributed to at most three rules, which avoids pairwise
    comparisons.
    """
    matches = units.get_rule_matches(calendars, rules)
    rule_id = col("precedence.rule_id")

    def sole_matching_rule_id(condition: Column) -> Column:
        return when(count_if(condition) == 1, F.max(when(condition, rule_id)))

    exclusive_measures = {
        "days_closed_alone": sole_matching_rule_id(units.is_weekday_closure()),
        "days_flagged_alone": sole_matching_rule_id(col("is_org")),
    }
    rank = row_number().over(
        Window.partitionBy("calendar_id", "calendar_date").orderBy(desc("precedence"))
    )
    top_two_matches = matches.withColumn("rank", rank).filter("rank <= 2")
    top_rule_id = F.max("precedence")["rule_id"]
    changes_name = (count("*") == 1) | (F.min("holiday_name") != F.max("holiday_name"))
    naming_measures = {
        "days_named": top_rule_id,
        "days_renamed": when(changes_name, top_rule_id),
    }

    def attribute_to_rules(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
        by_day = df.groupBy("calendar_id", "calendar_date")
        rules_by_measure = by_day.agg(
            *(rule_expr.alias(measure) for measure, rule_expr in measures.items())
        )
        return rules_by_measure.unpivot(
            "calendar_id", list(measures), "measure", "rule_id"
        )

    attributions = (
        attribute_to_rules(matches, exclusive_measures)
        .union(attribute_to_rules(top_two_matches, naming_measures))
        .union(matches.select("calendar_id", lit("days_matched"), rule_id))
        .union(get_valid_rules(rules).select("calendar_id", lit("listed"), rule_id))
        .filter(col("rule_id").isNotNull())
    )
    count_exprs = (
        count_if(col("measure") == name).alias(name)
        for name in ("days_matched", *naming_measures, *exclusive_measures)
    )
    is_redundant = greatest("days_renamed", *exclusive_measures) == 0
    verdict = when(col("days_matched") == 0, "unused").when(is_redundant, "redundant")
    return (
        attributions.groupBy("rule_id", "calendar_id")
        .agg(*count_exprs)
        .withColumn("verdict", verdict.otherwise("effective"))
    )
