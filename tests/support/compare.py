"""Helpers for collecting results and comparing them regardless of row order."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from turnwire.queries import sql
from turnwire.schemas import INPUT_TABLES


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    collected_rows = [
        tuple(record.values()) for record in collect_records(df.select(*columns or "*"))
    ]
    return sorted(
        collected_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@cache
def stated(folder: str, name: str) -> list[dict]:
    """Run the library's named DuckDB query on the input tables and return its rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(folder, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql.build_statement(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_rows_equal(result: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns match in order and rows match in any order, within floating-point tolerance."""
    actual = collect_records(result) if isinstance(result, DataFrame) else result
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_record_sort_key), sorted(expected, key=_record_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[column], expected_row[column]) for column in actual_row
        ), f"\n{actual_row!a}\n{expected_row!a}"


def _record_sort_key(record: dict) -> str:
    return repr(
        [None if isinstance(value, float) else value for value in record.values()]
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
