"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from daymark.llm.expressions import temp_column_name, deterministic_uniform, words
from daymark.llm.ordering import with_rank
from daymark.operators.joins import join_lookup
from daymark.sources.workspace import checkpoint

# Adds a ``weight`` column to a DataFrame with one (``source``, ``source_size``) row per source.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The ``None`` key matches the null source."""
    _validate_weights(default_weight, *weights.values())
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default_weight)))
    )


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    _validate_weights(*weights)
    weight = lit([float(weight) for weight in weights])[col("rank") % len(weights)]
    return (
        lambda sources: with_rank(sources, asc_nulls_last("source"))
        .withColumn("weight", weight)
        .drop("rank")
    )


def _validate_weights(*weights: float) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("Give at least one weight, and no negative one")


def word_count() -> Column:
    """Count the words in ``text``, the default measure of document size."""
    return F.size(words("text")).cast("long")


def with_source_targets(
    sources: DataFrame, budget_share: float, max_repeats: float
) -> DataFrame:
    """Add each weighted source's ``target`` size and sampling ``rate``.

    The budget is allocated in proportion to weight. Each source is capped at ``max_repeats`` times its size and the
    excess is redistributed to the others, which may cap more of them. Each iteration runs one small aggregation.
    """
    size = col("source_size")
    weight = col("weight")
    max_size = size * float(max_repeats)
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * scale >= max_size
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, size)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        scale = (
            total_size * budget_share - (capped_size or 0) * max_repeats
        ) / uncapped_weight
        prev_capped_count = capped_count
    target = least(weight * scale, max_size)
    return sources.withColumns(
        {"target": target, "rate": coalesce(try_divide(target, size), lit(0.0))}
    )


def with_copy_counts(
    docs: DataFrame,
    weights: WeightFunction,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, and its source's ``source_size``, ``target`` and ``rate``.

    The budget is ``budget_share`` times the total ``size``, which defaults to the word count. Each document gets
    ``floor(rate)`` copies, plus one if a uniform hash of its ``doc_id`` is below the fractional part of the rate.

    A null source is treated like any other, a null text or size counts as 0, and a source of size 0 gets no copies.
    Rows are not deduplicated, and rows with the same ``doc_id`` (including null) get the same random draw.
    """
    size = word_count() if size is None else size
    source_sizes = docs.groupBy("source").agg(
        coalesce(F.sum(size), lit(0)).alias("source_size")
    )
    targets = with_source_targets(
        checkpoint(weights(source_sizes)), budget_share, max_repeats
    )
    join_key = temp_column_name("source")
    plan_col = temp_column_name("plan")
    fields = ("source_size", "target", "rate")
    # Wrap the join key in an array for a null-safe join: arrays containing null match, but bare nulls do not.
    lookup = targets.select(
        array("source").alias(join_key), struct(*fields).alias(plan_col)
    )
    joined = join_lookup(docs.withColumn(join_key, array("source")), lookup, [join_key])
    rate = col(plan_col)["rate"]
    copies = floor(rate) + (
        deterministic_uniform("doc_id", lit(seed)) < rate - floor(rate)
    ).cast("long")
    return joined.withColumns(
        {**{field: col(plan_col)[field] for field in fields}, "copies": copies}
    ).drop(join_key, plan_col)


def mix_sources(docs: DataFrame, weights: WeightFunction, **options) -> DataFrame:
    """Explode the output of :func:`with_copy_counts` into one row per copy, with a zero-based ``copy`` index."""
    sampled = with_copy_counts(docs, weights, **options).filter(col("copies") > 0)
    return sampled.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
