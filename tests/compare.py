"""Helpers for comparing a job's output with its SQL definition or with expected rows."""

import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ticketrail.definitions import get_sql_definition
from ticketrail.sources.tables import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(source_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``source_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(source_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def query_duckdb(source_dir, statement: str) -> list[tuple]:
    """Run ``statement`` in DuckDB against the tables in ``source_dir`` and return the rows."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(statement).fetchall()


def read_event(value: bytes | str | None) -> dict | None:
    """Parse a message's event with Python's JSON parser. Return None if the value is not a valid JSON object."""
    try:
        parsed = json.loads(value or "", parse_constant=int)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return parsed["payload"] if isinstance(parsed.get("payload"), dict) else parsed


def collect_sorted_rows(data: DataFrame | Iterable) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Floats come last in the sort key since they may differ slightly."""

    def sort_key(row: tuple):
        non_float_key = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, data.collect() if isinstance(data, DataFrame) else data),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""

    def values_equal(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_definition(result_df: DataFrame, name: str, source_dir) -> int:
    """Assert that the columns, types and rows match the SQL definition ``name``, and return the row count."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(get_sql_definition(name))
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        assert result_df.dtypes == [
            (c, _SPARK_TYPES.get(dtype, dtype))
            for c, dtype in zip(expected.columns, duckdb_types)
        ]
        expected_rows = expected.fetchall()
    assert_same_rows(result_df, expected_rows)
    return len(expected_rows)
