"""Helpers for comparing results with DuckDB queries over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the table has the query's columns, types and rows, ignoring row order."""
    expected = connection.sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_rows(actual), _rows(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert equal multisets of rows. Doubles are compared with a tolerance, and NaN equals NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        matches = got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        )
        assert matches, f"{got} != {wanted} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def _rows(table: pa.Table):
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        # Epoch timestamps are large, so compare them to a microsecond, not nine significant digits.
        rel_tol = 1e-15 if 1e9 <= wanted < 2e9 and abs(got - wanted) < 10 else 1e-9
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=rel_tol, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by strings before numbers, so that floating-point error rarely affects row order."""
    strings = [value if isinstance(value, str) else "" for value in row]
    return strings, [_to_comparable(value) for value in row]


def _to_comparable(value) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.14g}"))
    return (2, repr(value) if isinstance(value, list | dict) else value)
