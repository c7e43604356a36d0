"""Conversions between shared and unit business-day ordinals, based on the unit's additional closures.

``closures`` is always a sorted array of distinct shared ordinals (see
:class:`daymark.operators.business_days.BusinessDays`), or null if the unit has no additional closures.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    lit,
    log2,
    sequence,
    size,
    try_element_at,
    when,
)


def _count_matching_prefix(
    closures: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Count the leading elements that satisfy ``predicate(element, position)``, using binary search."""

    def search_step(prefix_length: Column, bit: Column) -> Column:
        position = prefix_length + call_function("shiftleft", lit(1), bit)
        return when(
            predicate(try_element_at(closures, position), position), position
        ).otherwise(prefix_length)

    bits = sequence(ceil(log2(size(closures))).cast("int"), lit(0), lit(-1))
    return coalesce(aggregate(bits, lit(0), search_step), lit(0))


def to_unit_ordinal(closures: Column, shared_ordinal: Column) -> Column:
    """Count the unit's business days up to and including a shared ordinal."""
    return shared_ordinal - _count_matching_prefix(
        closures, lambda closure, _: closure <= shared_ordinal
    )


def to_shared_ordinal(closures: Column, unit_ordinal: Column) -> Column:
    """Convert a unit's business-day ordinal (see :func:`to_unit_ordinal`) to the shared ordinal."""
    return unit_ordinal + _count_matching_prefix(
        closures, lambda closure, position: closure - position < unit_ordinal
    )
