"""Cluster accounts by their calendar activity patterns."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from daymark.functions import dates, seasons
from daymark.functions.holidays import is_business_day
from daymark.reports.postings import (
    filter_to_calendar_range,
    drop_null_accounts,
    deduplicate_postings,
)
from daymark.sources.workspace import checkpoint
from daymark.spec import STANDARD_SPEC, CalendarSpec

SHARE_COLUMNS = ("closed_share", "month_end_share", "season_share")

_MAX_ITERATIONS = 100


def account_profiles(
    postings: DataFrame, min_postings: int = 20, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Return each account's share of postings on non-business days, at month end and in the holiday season."""
    day = col("calendar_date")
    flags = (
        ~is_business_day(day, spec.holidays),
        dates.is_near_month_end(day),
        seasons.in_season(day),
    )
    return (
        deduplicate_postings(
            filter_to_calendar_range(drop_null_accounts(postings), spec),
            "account_id",
            "calendar_date",
        )
        .groupBy("account_id")
        .agg(
            count("*").alias("posting_count"),
            *(avg(f.cast("int")).alias(name) for name, f in zip(SHARE_COLUMNS, flags))
        )
        .filter(col("posting_count") >= min_postings)
    )


def cluster_accounts(
    postings: DataFrame,
    num_clusters: int = 4,
    min_postings: int = 20,
    spec: CalendarSpec = STANDARD_SPEC,
) -> DataFrame:
    """Add ``cluster_id`` to each account's profile using k-means on the unscaled shares.

    Cluster IDs follow sorted centroid order, starting with the lowest ``closed_share``.
    """
    profiles = checkpoint(account_profiles(postings, min_postings, spec))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    # The default solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(k=num_clusters, maxIter=_MAX_ITERATIONS, seed=0, solver="row").fit(
        features_df
    )
    if model.summary.numIter >= _MAX_ITERATIONS:
        warnings.warn("The groups of accounts have not converged", stacklevel=2)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *profiles.columns, cluster_ids[col("prediction")].alias("cluster_id")
    )
