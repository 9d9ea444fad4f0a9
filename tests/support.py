"""Test helpers for comparing results and inspecting query plans."""

import math
import re
from pathlib import Path

import duckdb

INF, NAN = math.inf, math.nan


def rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, optionally selecting only `columns`."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(records):
    """Sort rows by their non-float values first, so floating-point error does not affect the order."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        floats = [
            (math.isnan(value), 0 if math.isnan(value) else value)
            for value in row
            if isinstance(value, float)
        ]
        return non_floats, floats

    return sorted(records, key=sort_key)


def close(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order, with a float tolerance of 1e-9."""
    actual = rows(df)
    expected = sort_rows(map(tuple, expected))
    for row, exp_row in zip(actual, expected):
        assert len(row) == len(exp_row) and all(
            map(close, row, exp_row)
        ), f"{df.columns}: {row} != {exp_row}"
    assert len(actual) == len(expected)


def connect(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def query(data_dir, statement):
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_matches_sql(df, statement, data_dir):
    with connect(data_dir) as connection:
        result = connection.sql(statement)
        assert df.columns == result.columns
        assert_rows(df, result.fetchall())


def final_plan(df):
    """Execute the query and return its final physical plan, including any reuse by adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def count_nodes(plan, pattern):
    """Count the plan nodes that start with the regex `pattern`."""
    return len(re.findall(rf"^[\s:+|-]*(?:\*\(\d+\) )?{pattern}", plan, re.MULTILINE))


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_read
