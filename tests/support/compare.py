"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from showlake.sources.delivered import table_path
from showlake.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "varchar[]": "array<string>",
    "timestamp with time zone": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timezone-aware timestamps rather than naive local times."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _normalize_value(value):
    if isinstance(value, float):
        # Scale slightly to move short decimals away from rounding boundaries.
        return "NaN" if math.isnan(value) else f"{value * 1.000000123456789 + 0:.10g}"
    if isinstance(value, dict):
        return tuple(
            sorted((name, _normalize_value(item)) for name, item in value.items())
        )
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared to ten significant digits."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        schema = connection.sql(f"DESCRIBE {query}").fetchall()
        assert df.dtypes == [
            (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
            for name, dtype, *_ in schema
        ]
        assert_same_rows(df, connection.sql(query).fetchall())
