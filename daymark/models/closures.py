"""Detect recurring closures that a unit observes but that are missing from its calendar."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    desc,
    explode,
    first,
    format_string,
    greatest,
    ifnull,
    inline,
    last_day,
    lead,
    least,
    lit,
    log,
    map_from_entries,
    median,
    nullif,
    nvl2,
    percentile,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from daymark.functions import dates
from daymark.functions.attributes import DAY_NAMES, MONTH_NAMES, nth_word
from daymark.functions.holidays import (
    FIXED,
    LAST_WEEKDAY,
    MOST_DATES_PER_YEAR,
    OBSERVED,
    WEEKDAY_IN_RANGE,
)
from daymark.operators.business_days import BusinessDays
from daymark.operators.joins import tasks_for
from daymark.operators.own_business_days import (
    get_custom_closures,
    get_required_date_ranges,
)
from daymark.operators.rules import expand_rule_dates
from daymark.operators.spine import days_of_year
from daymark.reports.postings import count_postings_by, filter_to_calendar_range
from daymark.sources.workspace import checkpoint
from daymark.spec import STANDARD_SPEC, CalendarSpec

# A day is quiet (likely closed) below this fraction of its expected postings. Half days exceed it.
QUIET_SHARE = 0.3
# Maximum fraction of a rule's expected postings that may fall on clearly open days.
OPEN_SHARE = 0.1
# Minimum Poisson deviance for a rule. About one candidate in 250,000 reaches it by chance.
MIN_EVIDENCE = 20.0
# Rules are evaluated for every year, and for the years divisible by each of these steps.
YEAR_STEPS = (2, 3, 4)

_YEAR_LIMIT_PENALTY = 4.0
_MAX_WEEKDAY_FACTOR = 1.2
# Each unit-year has about 1,400 candidate rules, and a task should be able to sort its partition in memory.
_UNIT_YEARS_PER_TASK = 1_000

_RULE_COLUMNS = ("rule_kind", "rule_month", "day_from", "day_to", "day_of_week")
_YEAR_COLUMNS = ("first_year", "year_step")
_EVIDENCE_COLUMNS = (
    "quiet_years",
    "observed_postings",
    "expected_postings",
    "evidence",
)


def daily_counts(
    postings: DataFrame,
    batches: DataFrame | None = None,
    spec: CalendarSpec = STANDARD_SPEC,
) -> DataFrame:
    """Return ``posting_count`` per unit and day, including postings reported only as batch counts."""
    counts = count_postings_by(
        filter_to_calendar_range(postings, spec), "calendar_id", "calendar_date"
    )
    if batches is not None:
        valid_batches = batches.filter(
            spec.covers(col("posted_on")) & (col("posting_count") > 0)
        ).distinct()
        counts = counts.union(
            valid_batches.select("calendar_id", "posted_on", "posting_count")
        )
    unit_counts = counts.filter(col("calendar_id").isNotNull())
    return unit_counts.groupBy("calendar_id", "calendar_date").agg(
        F.sum("posting_count").alias("posting_count")
    )


def _business_day_counts(
    daily_df: DataFrame, rules: DataFrame | None, spec: CalendarSpec
) -> DataFrame:
    """Return zero-filled counts for each unit's business days in the years in which it has postings.

    Data is repartitioned by unit here, before years are exploded into days. All later steps work within a unit
    and need no shuffle, as long as none of them is a join.
    """
    business_days = BusinessDays(daily_df.sparkSession, spec)
    day = col("calendar_date")
    count = col("posting_count")
    daily_df = checkpoint(daily_df.select("calendar_id", day, count))
    num_unit_years = daily_df.select("calendar_id", F.year(day)).distinct().count()
    combined_df = daily_df.withColumn("is_closed", lit(False))
    is_closed = col("is_closed")
    if rules is not None:
        closures_df = get_custom_closures(
            rules, get_required_date_ranges(daily_df, day, day), business_days
        )
        combined_df = combined_df.union(
            closures_df.select("calendar_id", day, lit(None), lit(True))
        )
    active_date = when(count > 0, day)
    unit_window = Window.partitionBy("calendar_id")
    yearly_df = (
        combined_df.repartition(
            tasks_for(daily_df.sparkSession, num_unit_years, _UNIT_YEARS_PER_TASK),
            "calendar_id",
        )
        .groupBy("calendar_id", F.year(day).alias("year"))
        .agg(
            map_from_entries(collect_list(when(~is_closed, struct(day, count)))).alias(
                "counts"
            ),
            collect_set(when(is_closed, day)).alias("closed"),
            F.min(active_date).alias("start_date"),
            F.max(active_date).alias("end_date"),
        )
        .filter(size("counts") > 0)
        .withColumns(
            {
                "start_date": F.min("start_date").over(unit_window),
                "end_date": F.max("end_date").over(unit_window),
            }
        )
        .filter(col("year").between(F.year("start_date"), F.year("end_date")))
    )
    spine_df = yearly_df.withColumn("calendar_date", explode(days_of_year(col("year"))))
    return (
        business_days.attach(spine_df, day, is_open="is_business_day")
        .filter(col("is_open") & ~array_contains("closed", day))
        .select(
            "calendar_id",
            "year",
            day,
            ifnull(try_element_at("counts", day), lit(0)).alias("posting_count"),
        )
    )


def _with_expected_count(daily_df: DataFrame) -> DataFrame:
    """Add ``expected``: the centred five-month rolling median level, times the unit's weekday factor.

    The median is robust to a shutdown of a month or two, but tracks a unit that starts late or stops early.
    ``most_expected`` is an upper bound on ``expected`` summed over one day from each of the unit's years.
    """
    count = col("posting_count")
    level = col("level")
    unit_window = Window.partitionBy("calendar_id")
    num_years = F.max("year").over(unit_window) - F.min("year").over(unit_window) + 1
    monthly_df = (
        daily_df.groupBy(
            "calendar_id",
            "year",
            dates.month_index(col("calendar_date")).alias("month"),
        )
        .agg(
            least(avg(count), median(count) + 1).alias("level"),
            sort_array(collect_list(struct("calendar_date", count))).alias("days"),
        )
        .withColumn(
            "level",
            percentile(level, 0.5).over(
                unit_window.orderBy("month").rangeBetween(-2, 2)
            ),
        )
        .withColumn(
            "most_expected",
            F.max(level).over(unit_window) * _MAX_WEEKDAY_FACTOR * num_years,
        )
    )
    weekday_window = Window.partitionBy("calendar_id", dayofweek("calendar_date"))
    factor = try_divide(
        F.sum(least(count, 2 * level + 2)).over(weekday_window),
        F.sum(level).over(weekday_window),
    )
    expected = level * least(factor, lit(_MAX_WEEKDAY_FACTOR))
    baseline_df = monthly_df.select(
        "calendar_id", "year", level, "most_expected", inline("days")
    )
    return baseline_df.withColumn("expected", expected)


def _candidate_rules(day: Column) -> Column:
    """Return an array of the common rule kinds matching a weekday date, with nulls for those that do not apply."""
    weekday = dayofweek(day)
    null_int = lit(None).cast("int")

    def make_rule(kind: str, *fields: Column) -> Column:
        return struct(
            *(
                field.alias(name)
                for field, name in zip((lit(kind), *fields), _RULE_COLUMNS)
            )
        )

    def make_date_rule(kind: str, date: Column) -> Column:
        return make_rule(kind, F.month(date), dayofmonth(date), null_int, null_int)

    def make_nth_weekday_rule(start_day: int) -> Column:
        day_from = dates.floor_div(dayofmonth(day) - start_day, 7) * 7 + start_day
        return when(
            day_from.between(1, 25),
            make_rule(WEEKDAY_IN_RANGE, F.month(day), day_from, day_from + 6, weekday),
        )

    return array(
        make_date_rule(FIXED, day),
        make_date_rule(OBSERVED, day),
        when(weekday == dates.FRIDAY, make_date_rule(OBSERVED, date_add(day, 1))),
        when(weekday == dates.MONDAY, make_date_rule(OBSERVED, date_sub(day, 1))),
        # The nth weekday of the month, and the day after one, such as the Friday after Thanksgiving.
        make_nth_weekday_rule(1),
        make_nth_weekday_rule(2),
        make_rule(WEEKDAY_IN_RANGE, F.month(day), lit(1), lit(31), weekday),
        make_rule(WEEKDAY_IN_RANGE, F.month(day), lit(1), lit(31), null_int),
        when(
            datediff(last_day(day), day) < 7,
            make_rule(LAST_WEEKDAY, F.month(day), null_int, null_int, weekday),
        ),
    )


def _rule_description() -> Column:
    kind = col("rule_kind")
    month = nth_word(MONTH_NAMES, col("rule_month"))
    weekday = nth_word(DAY_NAMES, col("day_of_week"))
    range_description = format_string(
        "Closed on %s in %s %d-%d", weekday, month, "day_from", "day_to"
    )
    return (
        when(
            kind == LAST_WEEKDAY,
            format_string("Closed on the last %s of %s", weekday, month),
        )
        .when(kind == WEEKDAY_IN_RANGE, range_description)
        .otherwise(format_string("Closed on %s %d", month, "day_from"))
    )


def _shortfall_deviance(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance if ``observed`` is below ``QUIET_SHARE`` of ``expected``, otherwise zero."""
    log_ratio = coalesce(log(try_divide(observed, expected)), lit(0.0))
    return when(
        observed < expected * QUIET_SHARE,
        2 * (expected - observed + observed * log_ratio),
    ).otherwise(0.0)


def _find_significant_rules(daily_df: DataFrame, min_years: int) -> DataFrame:
    """Return statistically significant rules with at least ``min_years`` quiet years, each with its best start year."""
    day, count, expected, year = map(
        col, ("calendar_date", "posting_count", "expected", "year")
    )
    open_expected = when(count > expected * QUIET_SHARE + 1, expected).otherwise(0)
    year_steps = array(lit(1), *(when(year % step == 0, step) for step in YEAR_STEPS))
    # Deviance is at most twice the shortfall, so most rules are pruned before start years and steps are evaluated.
    min_shortfall = (MIN_EVIDENCE - 1) / 2
    rule_window = Window.partitionBy("calendar_id", *_RULE_COLUMNS)
    spans_month = col("day_to") - col("day_from") > 6
    max_days = when(
        spans_month, nvl2("day_of_week", lit(MOST_DATES_PER_YEAR), lit(31))
    ).otherwise(2)
    is_quiet = col("observed") < expected * QUIET_SHARE
    shortfall = F.sum(greatest(expected - col("observed"), lit(0))).over(rule_window)
    yearly_df = (
        daily_df.filter(expected > 0)
        .select("*", inline(_candidate_rules(day)))
        .filter(
            col("rule_kind").isNotNull()
            & (col("most_expected") * max_days >= min_shortfall)
        )
        .groupBy("calendar_id", *_RULE_COLUMNS, year)
        .agg(
            F.sum(count).alias("observed"),
            F.sum(expected).alias("expected"),
            F.sum(open_expected).alias("when_open"),
        )
        .withColumn(
            "may_convince",
            (count_if(is_quiet).over(rule_window) >= min_years)
            & (shortfall >= min_shortfall),
        )
        .filter("may_convince")
        .withColumn("year_step", explode(array_compact(year_steps)))
    )
    candidate_key = ("calendar_id", *_RULE_COLUMNS, "year_step")
    year_desc_window = Window.partitionBy(*candidate_key).orderBy(desc(year))
    cumulative_observed, cumulative_expected = (
        F.sum(name).over(year_desc_window) for name in ("observed", "expected")
    )
    cumulative_stats = {
        "evidence": F.round(
            _shortfall_deviance(cumulative_observed, cumulative_expected), 2
        ),
        "quiet_years": count_if(is_quiet).over(year_desc_window),
        "first_year": when(lead(year).over(year_desc_window).isNotNull(), year),
        "observed_postings": cumulative_observed,
        "expected_postings": F.round(cumulative_expected, 2),
        "first_seen": dates.first_day_of_year(year),
        "last_seen": dates.year_end(
            dates.first_day_of_year(first(year).over(year_desc_window))
        ),
    }
    is_rarely_open = (
        F.sum("when_open").over(year_desc_window) <= cumulative_expected * OPEN_SHARE
    )
    # A rule that is limited to some years has more ways to fit by chance, so it needs more evidence.
    num_year_limits = col("first_year").isNotNull().cast("int") + (
        col("year_step") > 1
    ).cast("int")
    strength = col("evidence") - _YEAR_LIMIT_PENALTY * num_year_limits
    return (
        yearly_df.withColumns({**cumulative_stats, "holds": is_rarely_open})
        .filter(
            col("holds")
            & (strength >= MIN_EVIDENCE)
            & (col("quiet_years") >= min_years)
        )
        .groupBy(*candidate_key)
        .agg(F.max(struct(strength.alias("strength"), *cumulative_stats)).alias("best"))
        .select(
            "calendar_id",
            *_RULE_COLUMNS,
            nullif("year_step", lit(1)).alias("year_step"),
            "best.*",
        )
    )


def discover_closures(
    daily_df: DataFrame,
    rules: DataFrame | None,
    min_years: int = 3,
    spec: CalendarSpec = STANDARD_SPEC,
) -> DataFrame:
    """Propose closure rules for business days on which a unit's :func:`daily_counts` are consistently low.

    The output has every holiday rule field except id and order, followed by the evidence columns. All units are
    evaluated. With ``rules=None`` only shared holidays are excluded, so the result also confirms a unit's custom rules.

    Each day is evidence for or against the few rules that match it. A rule is proposed if its days were quiet
    in at least ``min_years`` years and rarely open, the shortfall is statistically significant, and it is the
    strongest rule on more than half of its dates. A full-month shutdown is scored as one candidate and returned
    as one rule per weekday. A unit has only a few rows per day, which bounds the size of every window partition.
    """
    significant_df = _find_significant_rules(
        _with_expected_count(_business_day_counts(daily_df, rules, spec)), min_years
    )
    is_whole_month = (col("rule_kind") == WEEKDAY_IN_RANGE) & col(
        "day_of_week"
    ).isNull()
    weekdays = when(is_whole_month, sequence(lit(dates.MONDAY), lit(dates.FRIDAY)))
    proposals_df = significant_df.withColumn(
        "day_of_week", explode(coalesce(weekdays, array("day_of_week")))
    )
    rank_window = Window.partitionBy("calendar_id", "calendar_date").orderBy(
        desc("strength"), *_RULE_COLUMNS, *_YEAR_COLUMNS
    )
    return (
        expand_rule_dates(proposals_df, col("first_seen"), col("last_seen"))
        .withColumn("is_strongest", row_number().over(rank_window) == 1)
        .groupBy("calendar_id", *_RULE_COLUMNS, *_YEAR_COLUMNS, *_EVIDENCE_COLUMNS)
        .agg(avg(col("is_strongest").cast("int")).alias("share_explained"))
        .filter(col("share_explained") > 0.5)
        .withColumns(
            {
                "holiday_name": _rule_description(),
                "closes": lit(True),
                "is_org": lit(False),
            }
        )
        .select(
            "calendar_id",
            "holiday_name",
            *_RULE_COLUMNS,
            *_YEAR_COLUMNS,
            "closes",
            "is_org",
            *_EVIDENCE_COLUMNS,
        )
    )
