"""Parse the calendar's month, quarter and year labels into periods."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, date_sub, lit, stack, translate, trim

from daymark.functions import attributes
from daymark.functions.dates import MONTHS_PER_GRAIN, month_from_index
from daymark.operators.columns import require_columns_absent
from daymark.operators.joins import join_bounded_lookup
from daymark.spec import STANDARD_SPEC, CalendarSpec

_LABEL_BUILDERS = (
    ("month", attributes.month_year_label),
    ("quarter", attributes.year_quarter_label),
    ("year", attributes.year_label),
    ("year", attributes.fiscal_year_label),
)
_PERIOD_COLUMNS = ("grain", "period_start", "period_end")


def build_period_lookup(
    spark: SparkSession, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Return the ``label``, ``grain`` and bounds of every month, quarter and year fully within the calendar."""
    month_index = col("id").cast("int")
    start = col("period_start")
    stack_args = (
        arg
        for grain, label_fn in _LABEL_BUILDERS
        for arg in (label_fn(start), lit(grain), lit(MONTHS_PER_GRAIN[grain]))
    )
    return (
        spark.range(spec.start.year * 12, (spec.end.year + 1) * 12, numPartitions=1)
        .withColumn("period_start", month_from_index(month_index))
        .select(
            "*",
            stack(lit(len(_LABEL_BUILDERS)), *stack_args).alias(
                "label", "grain", "months"
            ),
        )
        .withColumn("period_end", date_sub(add_months(start, col("months")), 1))
        .filter(
            (month_index % col("months") == 0)
            & spec.covers(start)
            & spec.covers(col("period_end"))
        )
        .select("label", *_PERIOD_COLUMNS)
    )


def _normalize_label(label_col: str) -> Column:
    """Trim spaces and uppercase ASCII letters only, since some others, such as the long s, uppercase to ASCII."""
    return translate(trim(label_col), ascii_lowercase, ascii_uppercase)


def with_period(
    df: DataFrame, label_col: str, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Add ``grain``, ``period_start`` and ``period_end`` for labels such as ``Jan-2024``, ``2024 Q1`` and ``FY 2024``.

    Surrounding spaces and ASCII case are ignored. Labels that match no calendar period produce nulls.
    """
    require_columns_absent(df, _PERIOD_COLUMNS)
    periods = build_period_lookup(df.sparkSession, spec).select(
        _normalize_label("label").alias("_label"), *_PERIOD_COLUMNS
    )
    return join_bounded_lookup(
        df.withColumn("_label", _normalize_label(label_col)),
        periods,
        ["_label"],
        spec.day_count,
    ).drop("_label")
