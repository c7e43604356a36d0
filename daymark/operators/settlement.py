"""Compute settlement dates using the business days common to two units' calendars.

No joint calendar is built for a pair of units. Each unit's closures after a date are encoded as a few bitmasks
with one bit per shared business day, and each fact row combines its two parties' masks in constant time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    when,
)

from daymark.functions.bits import bit, lowest_bit
from daymark.functions.dates import floor_div
from daymark.operators.business_days import BusinessDays
from daymark.operators.columns import append_columns
from daymark.operators.joins import (
    get_broadcast_threshold,
    join_measured_lookup,
    measure_size_bytes,
)
from daymark.operators.own_business_days import (
    get_custom_closures,
    get_required_date_ranges,
)
from daymark.sources.workspace import checkpoint
from daymark.spec import MAX_NEIGHBOR_SEARCH_DAYS, STANDARD_SPEC, CalendarSpec

# Each bitmask is one 64-bit word. Staying below the sign bit prevents arithmetic overflow.
_DAYS_PER_WORD = 60
_FULL_WORD_MASK = (1 << _DAYS_PER_WORD) - 1
# Enough words to cover the maximum of 262 weekdays in 366 days, starting from any bit of the first word.
_WORD_OFFSETS = range(6)

_OPEN_MASK_COLUMNS = [f"_open_{offset}" for offset in _WORD_OFFSETS]


def _build_closure_bitmasks(
    facts: DataFrame, rules: DataFrame, shared_calendar: BusinessDays
) -> DataFrame:
    """Return closure bitmasks per calendar and word index, covering that word and the following ones."""
    day = col("_day")
    parties = facts.select(
        explode(array("calendar_id", "counter_calendar_id")).alias("calendar_id"), day
    )
    ordinal = col("ordinal")
    distance = col("distance")
    closure_bit = bit(ordinal % _DAYS_PER_WORD)
    return (
        get_custom_closures(
            rules,
            get_required_date_ranges(
                parties, day, date_add(day, MAX_NEIGHBOR_SEARCH_DAYS)
            ),
            shared_calendar,
        )
        .withColumn("distance", explode(lit(list(_WORD_OFFSETS))))
        .groupBy(
            "calendar_id", (floor_div(ordinal, _DAYS_PER_WORD) - distance).alias("word")
        )
        .agg(
            *(
                bit_or(when(distance == offset, closure_bit)).alias(f"closed_{offset}")
                for offset in _WORD_OFFSETS
            )
        )
    )


def _with_joint_open_bitmasks(facts: DataFrame, closure_masks: DataFrame) -> DataFrame:
    """Add bitmasks of the days after ``_ordinal`` on which both parties are open, starting at word index ``_word``."""
    next_ordinal = col("_ordinal") + 1
    open_masks = dict.fromkeys(_OPEN_MASK_COLUMNS, lit(_FULL_WORD_MASK))
    open_masks[_OPEN_MASK_COLUMNS[0]] -= bit(next_ordinal % _DAYS_PER_WORD) - 1
    keyed_facts = facts.withColumn("_word", floor_div(next_ordinal, _DAYS_PER_WORD))
    joined = keyed_facts
    lookup_bytes = measure_size_bytes(closure_masks)
    for party_col in ("counter_calendar_id", "calendar_id"):
        closure_columns = [f"_{party_col}_{offset}" for offset in _WORD_OFFSETS]
        lookup = closure_masks.toDF(party_col, "_word", *closure_columns)
        join_keys = [party_col, "_word"]
        if (
            party_col == "counter_calendar_id"
            and lookup_bytes > get_broadcast_threshold(facts.sparkSession)
        ):
            # Most facts have no counterparty, so they skip this join to avoid the shuffle.
            with_counterparty = join_measured_lookup(
                keyed_facts.filter(col(party_col).isNotNull()),
                lookup,
                join_keys,
                lookup_bytes,
            )
            joined = with_counterparty.unionByName(
                keyed_facts.filter(col(party_col).isNull()), allowMissingColumns=True
            )
        else:
            joined = join_measured_lookup(
                joined, lookup, join_keys, lookup_bytes, keys_from=keyed_facts
            )
        for name, closure_col in zip(_OPEN_MASK_COLUMNS, closure_columns):
            open_masks[name] = open_masks[name].bitwiseAND(
                bitwise_not(coalesce(closure_col, lit(0)))
            )
    return joined.withColumns(open_masks)


def _clear_lowest_set_bit() -> dict[str, Column]:
    """Return the open-day bitmasks with the lowest set bit of the first nonzero mask cleared."""
    masks, all_previous_zero = {}, lit(True)
    for name in _OPEN_MASK_COLUMNS:
        mask = col(name)
        masks[name] = when(all_previous_zero, mask.bitwiseAND(mask - 1)).otherwise(mask)
        all_previous_zero &= mask == 0
    return masks


def _first_open_ordinal() -> Column:
    bit_positions = (
        lowest_bit(col(name)) + offset * _DAYS_PER_WORD
        for offset, name in enumerate(_OPEN_MASK_COLUMNS)
    )
    return col("_word") * _DAYS_PER_WORD + coalesce(*bit_positions)


def with_joint_settlement(
    df: DataFrame,
    date_col: str | Column,
    rules: DataFrame,
    business_days: int = 2,
    spec: CalendarSpec = STANDARD_SPEC,
) -> DataFrame:
    """Add ``settlement_date`` and ``days_to_settle``, counting only days on which both parties are open.

    The parties are ``calendar_id`` and ``counter_calendar_id``; a party that is null or has no valid rules
    uses the shared calendar. Both columns are null if the date is outside the spec's range or if
    settlement would be more than 366 days later.
    """
    if business_days < 1:
        raise ValueError("Settlement takes at least one business day")
    shared_calendar = BusinessDays(df.sparkSession, spec)
    day = col("_day")
    facts = df.withColumn("_day", spec.date_within(date_col))
    closure_masks = checkpoint(_build_closure_bitmasks(facts, rules, shared_calendar))
    with_masks = _with_joint_open_bitmasks(
        shared_calendar.attach(facts, day, _ordinal="ordinal"), closure_masks
    )
    for _ in range(business_days - 1):
        with_masks = with_masks.withColumns(_clear_lowest_set_bit())
    with_dates = shared_calendar.attach_date(
        with_masks, _first_open_ordinal(), "_settles"
    )
    settlement_date = when(
        datediff("_settles", day) <= MAX_NEIGHBOR_SEARCH_DAYS, col("_settles")
    )
    new_columns = {
        "settlement_date": settlement_date,
        "days_to_settle": datediff(settlement_date, day),
    }
    return append_columns(with_dates, new_columns).select(*df.columns, *new_columns)
