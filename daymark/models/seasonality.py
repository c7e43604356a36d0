"""Decompose each category's volume into year, month and weekday effects."""

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from daymark.functions import attributes, dates
from daymark.functions.holidays import is_business_day
from daymark.operators.joins import join_bounded_lookup
from daymark.operators.shipping import runs_on_executors
from daymark.operators.spine import date_spine
from daymark.reports.postings import count_postings_by, filter_to_calendar_range
from daymark.spec import STANDARD_SPEC, CalendarSpec

CELL_KEY = ("calendar_year", "calendar_month", "day_of_week")

_TOLERANCE = 1e-13
_MAX_ITERATIONS = 1000
_SCHEMA = """
    category string, calendar_year int, calendar_month tinyint, day_of_week tinyint, day_count int,
    posting_count bigint, expected_per_day double"""


@runs_on_executors
def _fit_margins(cells: pa.Table) -> pa.Table:
    """Run iterative proportional fitting: rescale by each factor in turn until all three margins match."""
    day_counts = cells["day_count"].to_numpy()
    observed = cells["posting_count"].to_numpy()
    factor_codes = [
        np.unique(cells[name].to_numpy(), return_inverse=True)[1] for name in CELL_KEY
    ]
    expected = day_counts.astype(float)
    for _ in range(_MAX_ITERATIONS):
        previous_expected = expected
        for codes in factor_codes:
            target = np.bincount(codes, observed)
            fitted = np.bincount(codes, expected)
            expected = (
                expected
                * np.divide(
                    target, fitted, out=np.zeros_like(target), where=fitted > 0
                )[codes]
            )
        if np.allclose(expected, previous_expected, rtol=_TOLERANCE, atol=0):
            break
    else:
        warnings.warn(
            f"The profile of category {cells['category'][0]} has not converged",
            stacklevel=1,
        )
    return cells.append_column("expected_per_day", pa.array(expected / day_counts))


def seasonal_profile(
    postings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Return each category's expected daily count by month and weekday for the years in which it has postings.

    The expected count is a product of year, month and weekday factors that reproduces all three marginal
    totals, so months with different numbers of Mondays are comparable. Holiday closures are excluded.
    Spark aggregates each category to 84 cells per year, and only those are passed to the fit.
    """
    day = col("calendar_date")
    is_regular_day = is_business_day(day, spec.holidays) | ~dates.is_weekday(day)

    def assign_cells(df: DataFrame) -> DataFrame:
        return df.filter(is_regular_day).withColumns(
            {name: attributes.PARTS[name](day) for name in CELL_KEY}
        )

    cells_df = assign_cells(date_spine(postings.sparkSession, spec.start, spec.end))
    cells_df = cells_df.groupBy(*CELL_KEY).agg(
        F.count("*").cast("int").alias("day_count")
    )
    month_weekday_key = struct("calendar_month", "day_of_week")
    yearly_df = (
        count_postings_by(
            assign_cells(filter_to_calendar_range(postings, spec)),
            "category",
            *CELL_KEY,
        )
        .groupBy("category", "calendar_year")
        .agg(
            map_from_entries(
                collect_list(struct(month_weekday_key, "posting_count"))
            ).alias("counts")
        )
    )
    count = coalesce(try_element_at("counts", month_weekday_key), lit(0))
    return (
        join_bounded_lookup(
            yearly_df, cells_df, ["calendar_year"], spec.day_count, "inner"
        )
        .select("category", *CELL_KEY, "day_count", count.alias("posting_count"))
        .groupBy("category")
        .applyInArrow(_fit_margins, _SCHEMA)
    )
