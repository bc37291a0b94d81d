"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from spendtrail.sql_text import expand_sql

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _sort_key(row: tuple) -> tuple:
    def build_key(floats: bool) -> list:
        return [
            () if value is None or isinstance(value, float) != floats else (value,)
            for value in row
        ]

    return build_key(floats=False), build_key(floats=True)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Each may be a DataFrame or a list of tuples."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result_df` has the same schema and rows as `sql` run on the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(name, name)
            for name in (str(dtype).lower() for dtype in expected.types)
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, types)
        ), f"{result_df.dtypes} is not {expected.columns} {types}"
        assert_same_rows(result_df, expected.fetchall())


def run_reference_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run `sql` in DuckDB and return its rows. `$name` placeholders expand to the library's reference statements."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_sql(sql)).fetchall()
