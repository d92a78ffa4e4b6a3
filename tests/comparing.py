"""Helpers for comparing a job's schema and rows with a DuckDB reference result."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playtrail.plain_sql import render_plain_sql
from playtrail.sources.schemas import RAW_TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB, with the raw tables registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in RAW_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def query_marts(data_dir: str, query: str) -> list[dict]:
    """Run a query that can reference the marts defined in ``marts.sql`` and return its rows."""
    return run_sql(
        data_dir, f"WITH {render_plain_sql('marts')} FROM ({query})"
    ).to_pylist()


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that ``result`` matches the reference query ``query_name`` and return the row count."""
    expected = run_sql(data_dir, render_plain_sql(query_name))
    assert_same_table(result.toArrow(), expected)
    return expected.num_rows


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first and timestamps in UTC."""
    table = df.select(*columns).orderBy(*columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, including duplicates, ignoring row order and small floating-point errors."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = Counter(_to_tuples(actual))
    expected_rows = Counter(_to_tuples(expected))
    extra = sorted((actual_rows - expected_rows).elements(), key=_non_float_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_non_float_sort_key)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} surplus: {extra[:3]}, {len(missing)} missing: {missing[:3]}"
    for left, right in zip(extra, missing):
        assert all(map(_is_close, left, right)), f"{left} instead of {right}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    # Cast to strings, since incorrect clocks produce dates and timestamps outside Python's supported range.
    columns = [
        column.cast(pa.string()) if pa.types.is_temporal(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
