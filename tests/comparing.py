"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cordon.queries.sql import with_common_tables

TABLES = (
    "yellow_trips",
    "green_trips",
    "yellow_redeliveries",
    "listing_pages",
    "weather_responses",
    "taxi_zones",
)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return to_tuples(run_sql(data_dir, with_common_tables(query)))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        return value is not None, (
            float(f"{value:.7g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within ``tolerance``."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if both_floats
                else a == b
            )
            assert is_equal, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, column types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def list_files(directory: str | Path) -> set[Path]:
    """List files recursively. Spark part file names are unique, so equal sets mean that nothing was rewritten."""
    return {path for path in Path(directory).rglob("*") if path.is_file()}
