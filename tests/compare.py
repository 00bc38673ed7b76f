"""Helpers for comparing Spark results with DuckDB results on the same input tables."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clicksieve.plans.statements import load_statement

TABLES = (
    "web_events",
    "event_feed",
    "audit_history",
    "audit_export_lines",
    "check_rules",
)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in TABLES:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns in the same order and the same rows in any order."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows}"


def run_reference_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the query's reference SQL in DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(load_statement(query_name)).to_arrow_table()


def assert_matches_reference_sql(
    actual: DataFrame | pa.Table, query_name: str, data_dir: str | Path
) -> None:
    assert_same_rows(actual, run_reference_sql(query_name, data_dir))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
