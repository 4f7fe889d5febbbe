"""Helpers for comparing results and running reference SQL queries."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def document(output_dir: Path) -> dict:
    """Load the JSON document from the single part file in an output directory."""
    (part_file,) = output_dir.glob("part-*")
    return json.loads(part_file.read_text())


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list,
    tolerance: float = 1e-9,
):
    """Assert that rows match in any order, comparing floats within `tolerance`.

    Column names must also match when `expected` is a DataFrame or Arrow table.
    """
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        expected = _to_tuples(expected)
    actual_rows = sorted(_to_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=True)
        if not _values_match(*pair, tolerance)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that floating-point error cannot misalign the compared rows."""
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right
