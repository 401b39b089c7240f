"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from marketloop import schemas
from marketloop.sources.datasets import to_struct_type, create_local_df


class SimulatedCrash(BaseException):
    """Simulates the process being killed. Extends ``BaseException`` so that job error handlers do not catch it."""


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def table(
    spark: SparkSession, name: str, records: Iterable[Mapping], /, **defaults
) -> DataFrame:
    """Build an input table. Missing fields use ``defaults`` or null; the first column auto-increments from 1."""
    schema = to_struct_type(schemas.SCHEMAS_BY_TABLE[name])
    filled_records = (
        {schema.names[0]: row_number, **defaults, **record}
        for row_number, record in enumerate(records, 1)
    )
    return create_local_df(
        spark,
        [[record.get(column) for column in schema.names] for record in filled_records],
        schema,
    )


def _to_python_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    if isinstance(value, dict):
        return tuple(map(_to_python_value, value.values()))
    return list(map(_to_python_value, value)) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that floating-point error cannot reorder rows."""
    values = sorted(row, key=lambda value: isinstance(value, float))
    return tuple(
        (type(v).__name__, repr(v) if isinstance(v, list | tuple | None) else v)
        for v in values
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or the given columns of a DataFrame as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(_to_python_value, selected_df.toArrow().to_pylist()), key=_sort_key
    )


def column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    """Collect one column's values, ordered by ``order_by`` or by the column itself."""
    return _to_python_value(
        df.orderBy(order_by or name).select(name).toArrow().column(0).to_pylist()
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as ``sql`` run in DuckDB on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected_table = connection.sql(sql).to_arrow_table()
    assert df.columns == expected_table.column_names
    actual = rows(df)
    expected = sorted(map(_to_python_value, expected_table.to_pylist()), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
