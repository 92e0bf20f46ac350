"""Assertions that compare a DataFrame with a DuckDB query result over the same data folder."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from aulario.schemas import RAW_TABLE_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each table in the data folder."""
    connection = duckdb.connect()
    for table in RAW_TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(query)
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == [
        (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list[tuple]:
    rounded = (round(value, 8) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
