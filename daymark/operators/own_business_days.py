"""Business-day arithmetic with custom closures defined by the rules of each row's ``calendar_id``.

A unit is represented only by the shared business days on which it is closed, within the date range its facts
need. A null ID, or one without valid rules, has no custom closures and uses the shared calendar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    greatest,
    least,
    lit,
    sort_array,
    when,
    year,
)

from daymark.functions import closures, dates
from daymark.functions.holidays import MOST_DATES_PER_YEAR, min_business_days_per_year
from daymark.operators.business_days import BusinessDays
from daymark.operators.columns import append_columns
from daymark.operators.joins import join_lookup, spread
from daymark.operators.rules import expand_rule_dates, get_valid_rules
from daymark.spec import STANDARD_SPEC, CalendarSpec


def get_required_date_ranges(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return the earliest ``start`` and latest ``end`` per ``calendar_id`` as ``first_date`` and ``last_date``."""
    return df.groupBy("calendar_id").agg(
        F.min(start).alias("first_date"), F.max(end).alias("last_date")
    )


def get_custom_closures(
    rules: DataFrame, date_ranges: DataFrame, shared_calendar: BusinessDays
) -> DataFrame:
    """Return ``(calendar_id, calendar_date, ordinal)`` for each shared business day in range that a rule closes.

    The result is not deduplicated: a date appears once for every rule that closes it.
    """
    closure_rules = join_lookup(
        get_valid_rules(rules).filter("closes"), date_ranges, ["calendar_id"], "inner"
    )
    rule_dates = expand_rule_dates(
        spread(closure_rules, "precedence"), col("first_date"), col("last_date")
    )
    joined = shared_calendar.attach(
        rule_dates, col("calendar_date"), ordinal="ordinal", was_open="is_business_day"
    )
    return joined.filter("was_open").select("calendar_id", "calendar_date", "ordinal")


def collect_closed_ordinals() -> Column:
    """Collect distinct :func:`get_custom_closures` ordinals into a sorted array, bounded by the business-day count."""
    return sort_array(collect_set("ordinal"))


def _get_due_date_search_ranges(
    facts: DataFrame, rules: DataFrame, spec: CalendarSpec
) -> DataFrame:
    """Return a date range per calendar that is guaranteed to cover its rows' start, end and due dates.

    Each rule closes a limited number of days per year, which gives an upper bound on the due date. If a calendar
    has enough rules to potentially close every day, its range extends to the end of the spec's range.
    """
    bounds = facts.groupBy("calendar_id").agg(
        F.min(least("_start", "_end")).alias("first_date"),
        F.max(greatest("_start", "_end")).alias("latest"),
        F.max("_allowed").alias("allowed"),
    )
    rule_counts = get_valid_rules(rules).filter("closes").groupBy("calendar_id").count()
    min_open_days = min_business_days_per_year(
        spec.holidays
    ) - MOST_DATES_PER_YEAR * col("count")
    max_due_year = when(
        min_open_days > 0, year("latest") + ceil(col("allowed") / min_open_days)
    )
    last_date = dates.year_end(
        dates.first_day_of_year(least(max_due_year, lit(spec.end.year)).cast("int"))
    )
    return bounds.join(rule_counts, "calendar_id").select(
        "calendar_id", "first_date", last_date.alias("last_date")
    )


def with_unit_due_date(
    df: DataFrame,
    start: Column,
    allowed_days: Column,
    end: Column,
    rules: DataFrame,
    spec: CalendarSpec = STANDARD_SPEC,
) -> DataFrame:
    """Add ``due_date`` (``allowed_days`` unit business days after ``start``) and ``days_late`` as of ``end``.

    If ``allowed_days`` is zero, the due date is the start date. Both columns are null if ``allowed_days`` is
    null or negative, or if the start, end or due date is not in the spec's range.
    """
    shared_calendar = BusinessDays(df.sparkSession, spec)
    facts = df.withColumns(
        {
            "_start": spec.date_within(start),
            "_end": spec.date_within(end),
            "_allowed": when(allowed_days >= 0, allowed_days.cast("bigint")),
        }
    )
    closed_days = get_custom_closures(
        rules, _get_due_date_search_ranges(facts, rules, spec), shared_calendar
    )
    joined = join_lookup(
        facts,
        closed_days.groupBy("calendar_id").agg(
            collect_closed_ordinals().alias("_closed")
        ),
        ["calendar_id"],
    )
    joined = shared_calendar.attach(
        shared_calendar.attach(joined, col("_start"), _first="ordinal"),
        col("_end"),
        _last="ordinal",
    )
    with_ordinals = joined.withColumns(
        {
            "_own_due": closures.to_unit_ordinal(col("_closed"), col("_first"))
            + col("_allowed"),
            "_own_end": closures.to_unit_ordinal(col("_closed"), col("_last")),
        }
    )
    with_ordinals = shared_calendar.attach_date(
        with_ordinals,
        closures.to_shared_ordinal(col("_closed"), col("_own_due")),
        "_due",
    )
    due_date = when(col("_allowed") == 0, col("_start")).otherwise(col("_due"))
    is_in_range = spec.covers(due_date) & col("_end").isNotNull()
    new_columns = {
        "due_date": when(is_in_range, due_date),
        "days_late": when(
            is_in_range, greatest(col("_own_end") - col("_own_due"), lit(0)).cast("int")
        ),
    }
    return append_columns(with_ordinals, new_columns).select(*df.columns, *new_columns)
