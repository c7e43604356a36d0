"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

import importlib
import importlib.util
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daymark.sources.tables import SCHEMAS


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a built-in query, or ``None`` if it has none."""
    module_name = f"{query.__module__}_sql"
    module_spec = importlib.util.find_spec(module_name)
    return (
        getattr(importlib.import_module(module_name), query.__name__.upper(), None)
        if module_spec
        else None
    )


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing a tolerance for floats."""
    actual, expected = _sort_table(
        result.toArrow() if isinstance(result, DataFrame) else result
    ), _sort_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls last."""
    table = _sort_table((df.select(*columns) if columns else df).toArrow())
    return [tuple(row.values()) for row in table.to_pylist()]
