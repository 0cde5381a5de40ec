"""Helpers for comparing a job's output with its reference SQL, executed in DuckDB."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wellbook.plans import sql
from wellbook.plans.registry import SOURCE_SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "array<string>": "VARCHAR[]",
}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each registry table."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(actual_df: DataFrame, job_name: str, data_dir) -> None:
    """Assert that column names, types and rows match the result of the job's reference SQL."""
    assert_matches_statement(actual_df, sql.load_job_sql(job_name), data_dir)


def assert_matches_statement(actual_df: DataFrame, query: str, data_dir) -> None:
    """Assert that column names, types and rows match the result of ``query``."""
    expected = connect(data_dir).sql(query)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in actual_df.dtypes
    ]
    assert actual_schema == list(
        zip(expected.columns, map(str, expected.types), strict=True)
    )
    assert_same_rows(collect_rows(actual_df), expected.fetchall())


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the system time zone."""
    table = df.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns], strict=True))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, with a tolerance for floating-point summation order."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    if isinstance(expected, DataFrame):
        expected = collect_rows(expected)
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-8)
    return got == wanted


def _sort_key(row: tuple):
    non_float_key = [
        "" if isinstance(value, float) else _to_sort_string(value) for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _to_sort_string(value) -> str:
    return value.isoformat() if isinstance(value, datetime) else repr(value)
