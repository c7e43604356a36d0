"""Daily volume reports by category: year-over-year growth, holiday lift, season pacing and anomalies.

Each report first aggregates to one row per category and day, so window sizes are bounded by the calendar range.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    greatest,
    lag,
    last_day,
    lit,
    month,
    percentile,
    trunc,
    try_divide,
    when,
)

from daymark.functions import dates, seasons
from daymark.functions.holidays import holiday_columns, is_business_day
from daymark.functions.money import TOTAL_TYPE, as_total, growth
from daymark.operators.joins import join_bounded_lookup
from daymark.operators.spine import date_spine, fill_missing_dates
from daymark.reports.postings import (
    count_postings_by,
    filter_to_calendar_range,
    aggregate_postings_by,
)
from daymark.spec import STANDARD_SPEC, CalendarSpec

COMPARISON_WEEKS = 4


def _prior_year_matching_weekday(day: Column) -> Column:
    """Return the prior-year date with the same month, weekday and weekday occurrence, or null if there is none."""
    prior_year_month = add_months(trunc(day, "month"), -12)
    week_offset = dates.floor_div(dayofmonth(day) - 1, 7)
    candidate_date = date_add(
        dates.weekday_on_or_after(prior_year_month, dayofweek(day)), week_offset * 7
    )
    return when(candidate_date <= last_day(prior_year_month), candidate_date)


def compare_year_over_year(
    postings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Compare each category's daily total with the matching weekday a year earlier, e.g. the third Monday in May.

    The two days are ``comparable`` if both are business days or neither is.
    """
    day = col("calendar_date")
    prior_date = col("prior_date")
    weekday_keys = (month(day), dayofweek(day), dates.floor_div(dayofmonth(day) - 1, 7))
    yoy_window = Window.partitionBy("category", *weekday_keys).orderBy(day)
    prior_amount = as_total(
        when(lag(day).over(yoy_window) == prior_date, lag("amount").over(yoy_window))
    )
    with_prior_year = (
        aggregate_postings_by(
            filter_to_calendar_range(postings, spec), "category", "calendar_date"
        )
        .withColumn("prior_date", _prior_year_matching_weekday(day))
        .withColumn("prior_date", spec.date_within(prior_date))
        .withColumn("prior_amount", when(prior_date.isNotNull(), prior_amount))
    )
    return with_prior_year.select(
        "category",
        day,
        "amount",
        prior_date,
        "prior_amount",
        (
            is_business_day(day, spec.holidays)
            == is_business_day(prior_date, spec.holidays)
        ).alias("comparable"),
        growth(col("amount"), col("prior_amount")).alias("growth"),
    )


def _get_holiday_comparison_days(spark: SparkSession, spec: CalendarSpec) -> DataFrame:
    """Map each ``holiday_date`` to itself and to nearby non-holidays on the same weekday, as ``calendar_date``."""
    day = col("calendar_date")
    holiday_cols = holiday_columns(day, spec.holidays)
    offsets = lit(list(range(-7 * COMPARISON_WEEKS, 7 * COMPARISON_WEEKS + 1, 7)))
    return (
        date_spine(spark, spec.start, spec.end)
        .filter(holiday_cols["is_holiday"])
        .select(
            day.alias("holiday_date"),
            holiday_cols["holiday_name"].alias("holiday_name"),
        )
        .withColumn("offset", explode(offsets))
        .withColumn("calendar_date", date_add("holiday_date", col("offset")))
        .filter((col("offset") == 0) | (spec.covers(day) & ~holiday_cols["is_holiday"]))
        .withColumn(
            "comparison_days",
            (count("*").over(Window.partitionBy("holiday_date")) - 1).cast("int"),
        )
    )


def compute_holiday_lift(
    postings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Compute each category's posting count on each holiday as a ratio to its baseline.

    The baseline is the mean count for non-holidays on the same weekday in the four weeks before and after.
    """
    comparison_days = _get_holiday_comparison_days(postings.sparkSession, spec)
    daily_counts = count_postings_by(
        filter_to_calendar_range(postings, spec), "category", "calendar_date"
    )
    max_lookup_rows = spec.day_count * (2 * COMPARISON_WEEKS + 1)
    holiday_posting_count = F.sum(
        when(col("offset") == 0, col("posting_count")).otherwise(0)
    )
    return (
        join_bounded_lookup(
            daily_counts, comparison_days, ["calendar_date"], max_lookup_rows, "inner"
        )
        .groupBy("category", "holiday_date", "holiday_name")
        .agg(
            holiday_posting_count.alias("posting_count"),
            F.max("comparison_days").alias("comparison_days"),
            try_divide(
                F.sum("posting_count") - holiday_posting_count, F.max("comparison_days")
            ).alias("baseline"),
        )
        .withColumn("lift", try_divide("posting_count", "baseline"))
    )


def compute_season_pacing(
    postings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Compute each category's running total for every day of a holiday season, alongside the prior season's."""
    day = col("calendar_date")
    season_year = col("season_year")
    daily_totals = aggregate_postings_by(
        filter_to_calendar_range(postings, spec).filter(seasons.in_season(day)),
        "category",
        "calendar_date",
    )
    season_start = seasons.season_start(season_year)
    # Pad all seasons to the same length so the last days of a longer season still have a prior-season row.
    padded = fill_missing_dates(
        daily_totals.withColumn("season_year", seasons.season_year(day)),
        ["category", "season_year"],
        season_start,
        date_add(season_start, seasons.MAX_SEASON_DAYS - 1),
        "amount",
    )
    cumulative_window = (
        Window.partitionBy("category", season_year)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    yoy_window = Window.partitionBy("category", "season_day").orderBy(season_year)
    prior_season_to_date = when(
        lag(season_year).over(yoy_window) == season_year - 1,
        lag("season_to_date").over(yoy_window),
    )
    return (
        padded.select(
            "category",
            season_year,
            (datediff(day, season_start) + 1).alias("season_day"),
            day,
            col("amount").cast(TOTAL_TYPE).alias("day_amount"),
            as_total(F.sum("amount").over(cumulative_window)).alias("season_to_date"),
        )
        .withColumn("prior_season_to_date", prior_season_to_date)
        .filter(day <= seasons.season_end(season_year))
    )


def detect_daily_anomalies(
    postings: DataFrame, threshold: float = 5.0, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Flag outages and spikes: days whose posting count is far from their peer group's median.

    Days are grouped by category, quarter and ``is_business_day``. The score is measured in median absolute
    deviations (MAD), which are robust to outliers.
    """
    day = col("calendar_date")
    posting_count = col("posting_count")
    quarter = col("quarter")
    daily_counts = count_postings_by(
        filter_to_calendar_range(postings, spec), "category", "calendar_date"
    ).withColumn("quarter", trunc(day, "quarter"))
    peer_window = Window.partitionBy("category", "quarter", "is_business_day")
    deviation = posting_count - col("typical_count")
    return (
        fill_missing_dates(
            daily_counts,
            ["category", "quarter"],
            quarter,
            dates.quarter_end(quarter),
            "posting_count",
        )
        .select(
            "category",
            quarter,
            day,
            is_business_day(day, spec.holidays).alias("is_business_day"),
            posting_count,
        )
        .withColumn("typical_count", percentile(posting_count, 0.5).over(peer_window))
        .withColumn("spread", percentile(F.abs(deviation), 0.5).over(peer_window))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .withColumn("is_unusual", F.abs("score") > threshold)
        .drop("quarter")
    )
