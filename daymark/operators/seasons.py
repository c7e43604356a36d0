"""Find the holiday seasons that overlap a date range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, greatest, least, sequence

from daymark.functions.parity import is_season_in_range
from daymark.functions.seasons import season_end, season_start, season_year
from daymark.spec import STANDARD_SPEC, CalendarSpec


def expand_overlapping_seasons(ranges: DataFrame) -> DataFrame:
    """Explode each row into one row per season that overlaps its ``start_date`` to ``end_date`` range.

    Adds ``season_year``, the season's unclipped bounds, and ``days_in_range``. Null or reversed bounds produce no rows.
    """
    start = col("start_date")
    end = col("end_date")
    year = col("season_year")
    overlap_days = (
        datediff(least("season_end", end), greatest("season_start", start)) + 1
    )
    return (
        ranges.filter(start <= end)
        .withColumn("season_year", explode(sequence(season_year(start), F.year(end))))
        .withColumns(
            {"season_start": season_start(year), "season_end": season_end(year)}
        )
        .withColumn("days_in_range", overlap_days)
        .filter(col("days_in_range") > 0)
    )


def holiday_seasons(
    spark: SparkSession, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Return a calendar's holiday seasons. In parity mode, January 1 of the season's year must also be in range."""
    seasons = expand_overlapping_seasons(
        spark.range(1).select(*spec.bounds()).toDF("start_date", "end_date")
    )
    if spec.parity:
        seasons = seasons.filter(is_season_in_range(col("season_year"), *spec.bounds()))
    return seasons.select("season_year", "season_start", "season_end")
