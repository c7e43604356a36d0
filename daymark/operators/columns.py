"""Shared helpers for appending columns without overwriting existing ones."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame


def require_columns_absent(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` already has any of the named columns (case-insensitive)."""
    existing_names = {name.lower() for name in df.columns}
    if conflicts := [name for name in names if name.lower() in existing_names]:
        raise ValueError(
            f"The input already has the columns {conflicts}; pass a prefix or rename them"
        )


def append_columns(
    df: DataFrame, columns: Mapping[str, Column], prefix: str = ""
) -> DataFrame:
    """Return ``df`` with the columns added under prefixed names."""
    prefixed_columns = {prefix + name: column for name, column in columns.items()}
    require_columns_absent(df, prefixed_columns)
    return df.withColumns(prefixed_columns)
