"""Helpers for comparing a DataFrame with a DuckDB query over the same tables."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "VARCHAR[]": "array<string>", "INTEGER": "int"}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in data_dir."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in canonical order, with naive UTC timestamps regardless of local time zone."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return sort_rows(zip(*[column.to_pylist() for column in columns], strict=True))


def _is_inexact(value) -> bool:
    return isinstance(value, float) and not math.isnan(value)


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their exact values first, so floating-point error cannot change the order."""

    def sort_key(row):
        exact_values = ["" if _is_inexact(value) else repr(value) for value in row]
        return exact_values, [value for value in row if _is_inexact(value)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(got, expected) -> bool:
    if _is_inexact(got) and _is_inexact(expected):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=2e-9)
    return got == expected or repr(got) == repr(expected) == "nan"


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that df matches the expected rows or DataFrame, ignoring row order."""
    got = collect_sorted_rows(df)
    expected = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sort_rows(expected)
    )
    for got_row, expected_row in zip(got, expected, strict=False):
        rows_match = len(got_row) == len(expected_row) and all(
            map(_values_equal, got_row, expected_row)
        )
        assert (
            rows_match
        ), f"{len(got)} rows for {len(expected)}\n got {got_row}\nwant {expected_row}"
    assert len(got) == len(expected), f"{len(got)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    """Assert that df has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, types, strict=True))
        assert (
            df.dtypes == expected_dtypes
        ), f"\n got {df.dtypes}\nwant {expected_dtypes}"
        assert_rows_equal(df, result.fetchall())


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
