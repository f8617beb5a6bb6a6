"""Helpers for comparing Spark and DuckDB results by column names, types and values."""

import importlib
import os
from collections import Counter
from collections.abc import Callable

import duckdb
import pyarrow as pa
import pytest

from tablewright.sources import schemas

SOURCES = [
    source for source in vars(schemas).values() if isinstance(source, schemas.Source)
]


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for source in SOURCES:
        path = source.path(data_dir)
        path_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {source.name} AS FROM read_parquet('{path_pattern}')"
        )
    return connection


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the source tables and any extra Arrow tables."""
    with connect(data_dir) as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert _columns(actual) == _columns(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    if any(pa.types.is_floating(field.type) for field in actual.schema):
        assert len(actual_rows) == len(expected_rows)
        for actual_row, expected_row in zip(
            sorted(actual_rows, key=repr), sorted(expected_rows, key=repr)
        ):
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )
    else:
        extra = list(Counter(actual_rows) - Counter(expected_rows))
        missing = list(Counter(expected_rows) - Counter(actual_rows))
        assert not extra and not missing, f"surplus {extra[:3]}, lacking {missing[:3]}"


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-7, abs=1e-7) if isinstance(value, float) else value
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*map(_values, table.columns), strict=True))


def _values(column: pa.ChunkedArray) -> list:
    # Compare temporal values as integers because some fall outside Python's year range (1-9999).
    if pa.types.is_temporal(column.type):
        column = column.cast(f"int{column.type.bit_width}")
    return column.to_pylist()
