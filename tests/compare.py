"""Helpers for comparing query results regardless of row order."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance=0.0
):
    """Assert that rows match on the expected columns, allowing ``tolerance`` for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    actual_rows = sorted_rows(actual.select(expected.column_names))
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def sorted_rows(table: pa.Table, floats_last=True) -> list[tuple]:
    """Return the table's rows as a sorted list of tuples.

    With ``floats_last``, float columns are compared last so that rounding error cannot reorder
    rows that have a key.
    """
    rows = zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    sorts_last = [
        floats_last and pa.types.is_floating(field.type) for field in table.schema
    ]
    column_order = sorted(range(table.num_columns), key=sorts_last.__getitem__)
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])


def _normalize_value(value):
    return (
        value.astimezone(timezone.utc)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(value):
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
