"""Helpers for comparing Spark and DuckDB results computed from the same lake directory."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wardhouse.plans.sql import with_views

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(lake_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``lake_dir``."""
    connection = duckdb.connect()
    for path in Path(lake_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    # Floats may differ by rounding error, so sort by the other columns first and use floats only to break ties.
    exact_key = [repr(value) if not isinstance(value, float) else "" for value in row]
    float_key = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_key, float_key


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that both lists contain the same rows, counting duplicates and ignoring order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(map(tuple, actual), key=_sort_key),
        sorted(map(tuple, expected), key=_sort_key),
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, lake_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as ``sql`` run in DuckDB."""
    with connect_duckdb(lake_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert result.dtypes == list(zip(relation.columns, expected_types))
        assert_same_rows(result.collect(), relation.fetchall())


def fetch_rows(query: str, lake_dir: str) -> list[tuple]:
    """Run a DuckDB query against the lake's typed views and return its rows."""
    with connect_duckdb(lake_dir) as connection:
        return connection.sql(with_views(query)).fetchall()
