"""Helpers for comparing results across engines, ignoring row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from editlake.plans.statements import expand_placeholders


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run DuckDB SQL on the Parquet tables in ``data_dir``, expanding each ``${name}`` to that plan's statement."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(expand_placeholders(sql)))


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples of Python values, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted((_normalize_value(row) for row in table.to_pylist()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    if isinstance(expected, list):
        expected_rows = sorted(expected, key=_sort_key)
    else:
        assert actual.schema.names == expected.schema.names
        expected_rows = rows_of(expected)
    actual_rows = rows_of(actual)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return 1, [_sort_key(item) for item in value]
    return 1, round(value, 9) if isinstance(value, float) else value


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
