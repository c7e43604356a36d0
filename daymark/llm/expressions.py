"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    regexp_replace,
    shiftrightunsigned,
    split,
    transform,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null yields an empty array."""
    return array_remove(
        split(regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def int_array_literal(values: Iterable[int]) -> Column:
    """Build an integer array literal, sent to the JVM as a single string to avoid a Py4J call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:8]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any with the same names.

    The struct is wrapped in a generator so that predicate pushdown cannot duplicate it into downstream filters.
    """
    temp_col = temp_column_name("fields")
    struct_df = df.withColumn(temp_col, explode(array(struct)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
