"""Helpers for comparing a Spark result with its SQL definition."""

import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gridfall.definitions import build_standalone_query
from gridfall.schemas import FEED_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the feed tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in FEED_SCHEMAS:
        table_path = Path(data_dir, f"{name}.parquet")
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection


def query(data_dir: str, statement: str) -> list[tuple]:
    """Run a SELECT that may reference the SQL definitions by name and return its rows."""
    return connect(data_dir).execute(build_standalone_query(statement)).fetchall()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, this is the final plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_plan_scans(df: DataFrame) -> list[str]:
    """Return a one-line description of each table, file or cache scan in the optimized plan."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(i).simpleString(100) for i in range(leaves.size())]


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that columns, types and rows match, ignoring row order, and return the row count."""
    cursor = connect(data_dir).execute(statement)
    expected_dtypes = [
        (c[0], _SPARK_TYPES.get(str(c[1]), str(c[1]).lower()))
        for c in cursor.description
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    expected = _normalize_and_sort(cursor.fetchall(), df.columns)
    actual = _normalize_and_sort(df.collect(), df.columns)
    for got, wanted in zip(actual, expected):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)}"
    return len(actual)


def _normalize_and_sort(rows: list, columns: list[str]) -> list[list]:
    def normalize_value(column: str, value: object) -> object:
        return (
            json.dumps(json.loads(value), sort_keys=True)
            if column == "details"
            else value
        )

    def sort_key(row: list) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(([*map(normalize_value, columns, row)] for row in rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
