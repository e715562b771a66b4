"""Helpers for comparing results and computing expected results with DuckDB."""

import math

import duckdb
from pyspark.sql import DataFrame

from placard.schema import TABLE_SCHEMAS
from placard.sql_definitions import build_sql_definition


def collect_tuples(df):
    """Collect the rows of a DataFrame as plain tuples."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def _sort_key(row):
    """Return a null-safe sort key that rounds floats and uses full precision only to break ties."""
    rounded = [round(value, 6) if isinstance(value, float) else value for value in row]
    return [(0, 0) if value is None else (1, value) for value in (*rounded, *row)]


def _values_equal(value, other):
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-7)
    return value == other


def assert_rows_equal(actual, expected):
    """Assert that the rows match in any order, including duplicates. Either input may be a DataFrame or tuples."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def run_sql(data_dir, query, *definitions):
    """Run a DuckDB query against the input tables and the named SQL definitions, and return its rows."""
    connection = connect_duckdb(data_dir)
    for name in definitions:
        connection.execute(f"CREATE TABLE {name} AS {build_sql_definition(name)}")
    return connection.sql(query).fetchall()


def run_sql_definition(data_dir, name):
    """Run the SQL definition ``name`` in DuckDB and return its rows."""
    return run_sql(data_dir, build_sql_definition(name))


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
