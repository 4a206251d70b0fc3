"""Helpers for building small inputs and comparing results."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession

from starloom.definitions import expand_sql
from starloom.session import create_local_dataframe
from starloom.sources.feeds import EXTRACT_COLUMNS, to_ddl

day = date.fromisoformat


def extract(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the named extract's schema."""
    return create_local_dataframe(spark, rows, to_ddl(EXTRACT_COLUMNS[name]))


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, ignoring order but preserving duplicate counts."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in EXTRACT_COLUMNS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB over a directory of extracts, expanding `$name` references to definitions."""
    return _connect_duckdb(data_dir).sql(expand_sql(sql)).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result. Only doubles are compared with a tolerance."""
    expected = _connect_duckdb(data_dir).sql(expand_sql(sql))
    actual = duckdb.from_arrow(result.toArrow())
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    actual_rows, expected_rows = [
        sorted(relation.fetchall(), key=_non_float_key)
        for relation in (actual, expected)
    ]
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
