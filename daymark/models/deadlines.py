"""Predict, when a ticket is opened, whether it will miss its business-day deadline."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, dayofweek, lit, log1p

from daymark.functions import dates, seasons
from daymark.functions.holidays import is_business_day
from daymark.functions.ordinals import BusinessOrdinals
from daymark.reports.tickets import filter_valid_tickets
from daymark.sources.workspace import checkpoint
from daymark.spec import STANDARD_SPEC, CalendarSpec

_HASH_SLOTS = 1 << 14
# Precision of the Gaussian prior on each coefficient (L2 penalty), which prevents extreme scores for rare queues.
_PRIOR_PRECISION = 1.0


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions. Strings and booleans are categorical; ``log_allowance`` is numeric."""
    day = dates.as_date("opened_at")
    allowed_days = col("allowed_days")
    return {
        "queue": col("queue_name"),
        "urgency": col("priority").cast("string"),
        "allowance": allowed_days.cast("string"),
        "log_allowance": log1p(allowed_days),
        "weekday": dayofweek(day).cast("string"),
        "month_end": dates.is_near_month_end(day),
        "season": seasons.in_season(day),
        "business_day": col("was_open"),
    }


def _with_missed_label(tickets: DataFrame, spec: CalendarSpec) -> DataFrame:
    """Add ``missed``: whether the ticket was closed on or after the first business day past its deadline."""
    valid_df = filter_valid_tickets(tickets, spec).filter(col("allowed_days") >= 0)
    ordinals = BusinessOrdinals(spec.holidays)
    opened_date = dates.as_date("opened_at")
    closed_date = dates.as_date("closed_at")
    elapsed_days = ordinals.on_or_after(
        date_add(closed_date, 1)
    ) - ordinals.on_or_after(date_add(opened_date, 1))
    columns = {
        "was_open": is_business_day(opened_date, spec.holidays),
        "missed": elapsed_days > col("allowed_days"),
    }
    return valid_df.withColumns(columns)


def predict_miss_probabilities(
    tickets: DataFrame, cut_off: dt.date, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Train on tickets closed before ``cut_off`` and score those opened on or after it.

    The model is a logistic regression on hashed features, so null and unseen queues need no vocabulary.
    Tickets with identical features and label form one weighted training row. ``missed`` is null for open tickets.
    """
    features = _feature_columns()
    hasher = FeatureHasher(
        numFeatures=_HASH_SLOTS, inputCols=list(features), outputCol="features"
    )
    features_df = _with_missed_label(tickets, spec).withColumns(features)
    cut_off_date = dates.date_literal(cut_off)
    history_df = features_df.filter(dates.as_date("closed_at") < cut_off_date)
    training_df = checkpoint(
        history_df.groupBy(
            *features, col("missed").cast("double").alias("label")
        ).count()
    )
    scoring_df = features_df.filter(dates.as_date("opened_at") >= cut_off_date)

    label_counts = dict(training_df.groupBy("label").sum("count").collect())
    num_tickets = sum(label_counts.values())
    num_missed = label_counts.get(1.0, 0)
    if len(label_counts) < 2:
        # A classifier needs both classes, so fall back to the smoothed miss rate for every ticket.
        return scoring_df.select(
            "ticket_id",
            lit((num_missed + 0.5) / (num_tickets + 1)).alias("miss_probability"),
            "missed",
        )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / num_tickets,
        standardization=False,
        tol=1e-5,
    )
    predictions_df = estimator.fit(hasher.transform(training_df)).transform(
        hasher.transform(scoring_df)
    )
    return predictions_df.select(
        "ticket_id",
        vector_to_array("probability")[1].alias("miss_probability"),
        "missed",
    )
