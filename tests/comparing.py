"""Helpers for comparing query results with their reference SQL and with each other."""

import json
import math
from pathlib import Path

import duckdb

from ticketmill.statements import load_statement

SQL_TYPES = {
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def assert_matches_definition(df, statement_name, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the named SQL statement."""
    connection = connect(data_dir)
    expected = connection.sql(load_statement(statement_name))
    columns = [
        (column, SQL_TYPES.get(dtype, dtype.upper())) for column, dtype in df.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert multiset equality of rows, with a tolerance for floating-point summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def read_latest_report(output_dir):
    """Read the metrics reported by the latest run."""
    return json.loads(max(Path(output_dir, "reports").glob("*.json")).read_text())


def get_physical_plan(df, capsys):
    """Return the formatted physical plan as a string."""
    df.explain("formatted")
    return capsys.readouterr().out


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
