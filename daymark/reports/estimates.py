"""Approximate aggregations using sketches whose size is bounded regardless of account cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from daymark.functions import dates, seasons
from daymark.reports.postings import filter_to_calendar_range, drop_null_accounts
from daymark.spec import STANDARD_SPEC, CalendarSpec

GRAINS = ("day", "week", "month", "quarter", "year")

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Tracking this many accounts keeps the frequent-items sketch's error below 0.1% of the row count.
_MAX_TRACKED_ACCOUNTS = 4096


def active_accounts(
    postings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Estimate the number of distinct accounts per day, week, month, quarter and year.

    HyperLogLog sketches are built once at the daily grain, then merged for coarser grains.
    """
    day = col("calendar_date")
    sketch = hll_sketch_agg("account_id", _REGISTER_BITS).alias("sketch")
    daily_sketches = (
        filter_to_calendar_range(drop_null_accounts(postings), spec)
        .groupBy(day)
        .agg(sketch)
    )
    period_starts = create_map(
        *(
            expr
            for grain in GRAINS
            for expr in (lit(grain), dates.period_start(day, grain))
        )
    )
    return (
        daily_sketches.select(
            "sketch", explode(period_starts).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_accounts"))
    )


def estimate_heavy_hitters(
    postings: DataFrame, min_share: float = 0.015, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Return accounts estimated to have at least ``min_share`` of a holiday season's rows, including duplicates."""
    day = col("calendar_date")
    # Upper bound on the number of accounts that can reach min_share.
    max_candidates = int(1 / min_share) + 1
    max_items_tracked = max(_MAX_TRACKED_ACCOUNTS, 32 * max_candidates)
    top_accounts = call_function(
        "approx_top_k", col("account_id"), lit(max_candidates), lit(max_items_tracked)
    )
    return (
        filter_to_calendar_range(drop_null_accounts(postings), spec)
        .filter(seasons.in_season(day))
        .groupBy(seasons.season_year(day).alias("season_year"))
        .agg(top_accounts.alias("leaders"), count("*").alias("season_rows"))
        .select(
            "season_year",
            "season_rows",
            inline("leaders").alias("account_id", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= col("season_rows") * min_share)
        .select("season_year", "account_id", "season_rows", "estimated_rows")
    )
