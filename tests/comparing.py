"""Helpers for querying Parquet tables with DuckDB and comparing results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(
    actual, expected, tolerance: float = 1e-9, margin: float = 1e-12
) -> None:
    """Assert that both results contain the same rows, ignoring order.

    Floats may differ by a relative ``tolerance`` or an absolute ``margin``.
    """
    actual, expected = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        for actual_value, expected_value in zip(actual_row, expected_row):
            if isinstance(actual_value, float) and expected_value is not None:
                matches = math.isclose(
                    actual_value, expected_value, rel_tol=tolerance, abs_tol=margin
                )
            else:
                matches = actual_value == expected_value
            assert matches, (actual_row, expected_row)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]
