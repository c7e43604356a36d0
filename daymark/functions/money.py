"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

AMOUNT_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"


def as_total(value: Column) -> Column:
    """Cast a total to the decimal type used in reports, replacing null with zero."""
    return coalesce(value, lit(0)).cast(TOTAL_TYPE)


def sum_amounts(amount: str | Column) -> Column:
    """Sum the amounts, returning zero if there are none."""
    return as_total(F.sum(amount))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount. Inverse of :func:`to_cents`."""
    return (cents.cast("decimal(15,0)") * lit("0.01").cast("decimal(2,2)")).cast(
        AMOUNT_TYPE
    )


def divide_cents(cents: Column, divisor: Column) -> Column:
    """Divide ``cents`` by a positive ``divisor``, rounding to the nearest cent with ties away from zero.

    Integer division avoids the double rounding of decimal division, which can be off by a cent.
    """
    rounding_offset = when(cents < 0, -divisor).otherwise(divisor)
    return call_function("div", cents * 2 + rounding_offset, divisor * 2)


def growth(current: Column, prior: Column) -> Column:
    """Return the change relative to the absolute value of ``prior``, or null if ``prior`` is zero."""
    return try_divide((current - prior).cast("double"), F.abs(prior).cast("double"))
