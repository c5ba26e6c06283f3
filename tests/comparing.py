"""Helpers for comparing job output with DuckDB results over the same data."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from countersign.plain_sql import SHARED_SQL_PATH


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def query_shared_ctes(select_sql: str, data_dir: str) -> list[dict]:
    """Run a ``SELECT`` against the CTEs shared by the jobs' SQL queries and return its rows."""
    return run_sql(f"{SHARED_SQL_PATH.read_text()}{select_sql}", data_dir).to_pylist()


def to_multiset(rows: DataFrame | pa.Table) -> Counter:
    """Convert rows to a multiset of tuples, rounding doubles to twelve significant digits."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    columns = (
        [
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in c.to_pylist()
        ]
        for c in table.columns
    )
    return Counter(zip(*columns, strict=True))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names, types and rows match, including duplicates. Return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:4]}, missing: {missing[:4]}"
    return actual.num_rows


def list_stored_files(directory: str) -> set[Path]:
    """List all paths under a directory recursively, to check that a rerun wrote nothing."""
    return set(Path(directory).rglob("*"))
