"""Forecast each category's daily volume from calendar attributes."""

import datetime as dt
import warnings
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, dayofmonth, month, weekday

from daymark.functions import dates, seasons
from daymark.functions.holidays import is_business_day
from daymark.operators.shipping import runs_on_executors
from daymark.operators.spine import fill_missing_dates
from daymark.reports.postings import count_postings_by, filter_to_calendar_range
from daymark.spec import STANDARD_SPEC, CalendarSpec

# Number of levels and L2 penalty for each categorical feature.
_FACTORS = {
    "weekday": (7, 1.0),
    "closed": (2, 1.0),
    "month_end": (2, 2.0),
    "season": (2, 2.0),
    "month": (12, 400.0),
}
_TREND_PENALTY = 400.0
_LEVEL_PENALTY = 1e-3
_HALF_LIFE_YEARS = 1.5
# An outlier's influence on the fit is capped at this many standard errors.
_HUBER_THRESHOLD = 7.0
# A date is a recurring peak if its count exceeds the fit by this many standard errors in most years.
_PEAK_THRESHOLD = 4.0
_MAX_ITERATIONS = 500
# Annual recurrence keys: the day of a month, and the nth weekday of a month.
_SLOT_COLUMNS = ("date_slot", "weekday_slot")


def _standard_error(rate: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the Poisson standard error, inflated by a robust estimate of overdispersion."""
    poisson_se = np.sqrt(rate + 1)
    return poisson_se * max(1.0, 1.5 * np.median(np.abs(counts - rate) / poisson_se))


def _recurring_peaks(
    slots: np.ndarray, residuals: np.ndarray, is_peak: np.ndarray
) -> dict[int, float]:
    """Return the median residual for each slot that peaked in a majority of years, and in at least two."""
    num_years = np.bincount(slots)
    peak_years = np.bincount(slots, is_peak)
    return {
        slot: np.median(residuals[slots == slot])
        for slot in np.flatnonzero(2 * peak_years > np.maximum(num_years, 2))
    }


@runs_on_executors
def _fit_and_predict(days: pa.Table) -> pa.Table:
    """Fit a ridge Poisson regression with Huber loss on the full history and return the forecast rows.

    Huber loss makes the fit robust to one-off spikes. Large positive residuals on the same date in most
    years are treated as recurring peaks and added to the forecast.
    """
    years_ahead = days["years_ahead"].to_numpy()
    one_hot_blocks = [
        np.eye(num_levels)[days[name].to_numpy()]
        for name, (num_levels, _) in _FACTORS.items()
    ]
    design_matrix = np.column_stack([np.ones(len(days)), years_ahead, *one_hot_blocks])
    penalty = np.concatenate(
        [
            [_LEVEL_PENALTY, _TREND_PENALTY],
            *(np.full(*factor) for factor in _FACTORS.values()),
        ]
    )

    is_history = years_ahead <= 0
    features = design_matrix[is_history]
    counts = days["posting_count"].to_numpy()[is_history]
    recency_weights = 0.5 ** (-years_ahead[is_history] / _HALF_LIFE_YEARS)
    base_rate = np.average(counts, weights=recency_weights)
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        rate = base_rate * np.exp(features @ coefficients)
        z_scores = (counts - rate) / _standard_error(rate, counts)
        weights = recency_weights / np.maximum(np.abs(z_scores) / _HUBER_THRESHOLD, 1)
        gradient = features.T @ (weights * (counts - rate)) - penalty * coefficients
        step = np.linalg.solve(
            (features.T * (weights * rate)) @ features + np.diag(penalty), gradient
        )
        max_step = np.abs(step).max()
        coefficients += step / max(max_step, 1.0)
        if max_step < 1e-9:
            break
    else:
        warnings.warn(
            f"The forecast of category {days['category'][0]} has not converged",
            stacklevel=1,
        )

    future_days = days.filter(pa.array(~is_history))
    peaks = np.zeros(len(future_days))
    for name in _SLOT_COLUMNS:
        peaks_by_slot = _recurring_peaks(
            days[name].to_numpy()[is_history], counts - rate, z_scores > _PEAK_THRESHOLD
        )
        peaks = np.maximum(
            peaks,
            [peaks_by_slot.get(slot, 0) for slot in future_days[name].to_pylist()],
        )
    forecast = base_rate * np.exp(design_matrix[~is_history] @ coefficients) + peaks
    return pa.table(
        [
            future_days["category"],
            future_days["calendar_date"],
            forecast,
            future_days["posting_count"],
        ],
        names=["category", "calendar_date", "forecast", "actual"],
    )


def forecast_volume(
    postings: DataFrame,
    history_start: dt.date,
    history_end: dt.date,
    horizon: dt.date,
    spec: CalendarSpec = STANDARD_SPEC,
) -> DataFrame:
    """Return each category's daily ``forecast`` and ``actual`` count after ``history_end``, through ``horizon``.

    A category's rate is a product of weekday, holiday-closure, month-end, season, month and trend effects,
    plus its annual peaks, fitted on the history only with more weight on recent days. Categories without
    history are omitted. Spark aggregates each category to one row per day and fits the categories in parallel.
    """
    day = col("calendar_date")
    history_end_date = dates.date_literal(history_end)
    forecast_spec = replace(spec, start=history_start, end=horizon)
    daily_df = count_postings_by(
        filter_to_calendar_range(postings, forecast_spec), "category", "calendar_date"
    )
    has_history = F.min(day).over(Window.partitionBy("category")) <= history_end_date
    eligible_df = daily_df.withColumn("has_history", has_history).filter("has_history")
    features = {
        "years_ahead": datediff(day, history_end_date) / 365.25,
        "weekday": weekday(day),
        "closed": (dates.is_weekday(day) & ~is_business_day(day, spec.holidays)).cast(
            "int"
        ),
        "month_end": dates.is_near_month_end(day).cast("int"),
        "season": seasons.in_season(day).cast("int"),
        "month": month(day) - 1,
        "date_slot": month(day) * 100 + dayofmonth(day),
        "weekday_slot": month(day) * 100
        + dates.floor_div(dayofmonth(day) - 1, 7) * 10
        + weekday(day),
    }
    return (
        fill_missing_dates(
            eligible_df, ["category"], *forecast_spec.bounds(), "posting_count"
        )
        .withColumns(features)
        .groupBy("category")
        .applyInArrow(
            _fit_and_predict,
            "category string, calendar_date date, forecast double, actual bigint",
        )
    )
