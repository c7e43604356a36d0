"""Order revenue and shipment lead time reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lit,
    trunc,
    when,
)

from daymark.functions.dates import as_date
from daymark.operators.business_days import BusinessDays
from daymark.operators.dimension import enrich
from daymark.operators.joins import join_measured_lookup, measure_size_bytes
from daymark.spec import CalendarSpec

_REVENUE_TYPE = "decimal(28,2)"


def compute_quarterly_revenue(orders: DataFrame, spec: CalendarSpec) -> DataFrame:
    """Aggregate order count and revenue by fiscal quarter, split into business and non-business days.

    Orders outside the calendar range are grouped under null keys. Prices are rounded to cents before
    summing, so the result is independent of row order. Null, NaN and infinite prices count as zero.
    """
    group_keys = ("fiscal_year_label", "fiscal_quarter", "is_business_day")
    daily_totals = orders.groupBy(as_date("o_orderdate").alias("day")).agg(
        count("*").alias("orders"),
        F.sum(col("o_totalprice").try_cast(_REVENUE_TYPE)).alias("revenue"),
    )
    return (
        enrich(daily_totals, "day", spec, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("order_count"),
            coalesce(F.sum("revenue"), lit(0)).cast(_REVENUE_TYPE).alias("revenue"),
        )
    )


def compute_lead_times(
    orders: DataFrame, line_items: DataFrame, spec: CalendarSpec
) -> DataFrame:
    """Aggregate order-to-shipment lead times, in business days, by quarter and priority.

    Line items shipped before their order date are counted in ``early_count`` and excluded from the mean and max.
    """
    order_date = col("ordered")
    ship_date = col("shipped")
    order_headers = orders.select(
        "o_orderkey", "o_orderpriority", as_date("o_orderdate").alias("ordered")
    )
    order_headers = order_headers.filter(spec.covers(order_date))
    shipments = line_items.select(
        col("l_orderkey").alias("o_orderkey"), as_date("l_shipdate").alias("shipped")
    )
    joined = join_measured_lookup(
        shipments.filter(spec.covers(ship_date)),
        order_headers,
        ["o_orderkey"],
        measure_size_bytes(order_headers),
        "inner",
    )
    with_lead_times = BusinessDays(orders.sparkSession, spec).count_within(
        joined, date_add(order_date, 1), ship_date, "lead"
    )
    lead_time = when(ship_date >= order_date, col("lead"))
    return with_lead_times.groupBy(
        trunc(order_date, "quarter").alias("quarter_start"), "o_orderpriority"
    ).agg(
        count("*").alias("line_count"),
        count_if(ship_date < order_date).alias("early_count"),
        avg(lead_time).alias("mean_lead"),
        F.max(lead_time).alias("max_lead"),
    )
