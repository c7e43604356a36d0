"""Models trained on calendar features."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daymark.models.closures import daily_counts, discover_closures
from daymark.models.deadlines import predict_miss_probabilities
from daymark.models.forecast import forecast_volume
from daymark.models.rhythms import cluster_accounts
from daymark.models.seasonality import seasonal_profile
from daymark.sources.tables import read_table

PREDICTED_YEAR = 2025
HISTORY_YEARS = 5


def seasonal_profile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's expected daily count by year, month and weekday."""
    return seasonal_profile(read_table(spark, data_dir, "postings"))


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Forecast each category's daily count for ``year``, training on the previous five years."""
    training_range = dt.date(year - HISTORY_YEARS, 1, 1), dt.date(year - 1, 12, 31)
    return forecast_volume(
        read_table(spark, data_dir, "postings"),
        *training_range,
        horizon=dt.date(year, 12, 31)
    )


def deadline_miss_model(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Predict deadline-miss probabilities for tickets opened in ``year`` or later, training on earlier tickets."""
    return predict_miss_probabilities(
        read_table(spark, data_dir, "tickets"), cut_off=dt.date(year, 1, 1)
    )


def account_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four groups by temporal activity pattern."""
    return cluster_accounts(read_table(spark, data_dir, "postings"))


def closure_rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use each unit's posting activity to infer closure rules missing from its calendar."""
    daily_counts_df = daily_counts(
        read_table(spark, data_dir, "postings"),
        read_table(spark, data_dir, "posting_batches"),
    )
    return discover_closures(
        daily_counts_df, read_table(spark, data_dir, "holiday_rules")
    )
