"""Order-insensitive row comparisons, with a tolerance for floating-point values only."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.schemas import WAREHOUSE_TABLES, Table
from tallyhouse.sources.warehouse import Warehouse


def run_duckdb_query(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query a folder's Parquet tables with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def stored_rows(warehouse: Warehouse, tables=WAREHOUSE_TABLES) -> dict[Table, Counter]:
    """Return the currently committed rows of each warehouse table."""
    current = warehouse.reopened()
    return {table: Counter(current.table_or_empty(table).collect()) for table in tables}


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    columns, expected = run_duckdb_query(folder, sql)
    assert df.columns == columns, f"got {df.columns}, expected {columns}"
    assert_same_rows(df.collect(), expected)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _order(row: tuple):
    """Build a sort key with exact values first, so rounding errors cannot misalign rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | tuple)
    ]
    return exact_values, [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
