"""Helpers for comparing a job's output with the result of its reference SQL in DuckDB."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from carequeue.sources.schemas import SCHEMAS
from carequeue.sql_text import inline_dependencies

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = f"{folder}/{table}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(table)
    return connection


def run_query(folder: str, sql: str) -> list[tuple]:
    connection = connect_duckdb(folder)
    return connection.sql(inline_dependencies(sql)).fetchall()


def to_multiset(rows) -> Counter:
    """Count the occurrences of each row, rounding floats to nine significant digits."""
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}; {len(missing)} lacking: {missing[:2]}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    connection = connect_duckdb(folder)
    expected = connection.sql(sql)
    types = [
        _SPARK_TYPES.get(str(data_type), str(data_type)) for data_type in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types)), set(
        result.dtypes
    ) ^ set(zip(expected.columns, types))
    rows = result.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)
