"""Assertions that compare a Spark query result with the equivalent SQL run in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match DuckDB's, including row order if the SQL ends with ORDER BY."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(name, name)
            for name in (str(dtype).lower() for dtype in expected.types)
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(
            result_df.collect(), expected.fetchall(), ordered="\nORDER BY" in sql
        )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates, with a tolerance for floating-point error."""
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
