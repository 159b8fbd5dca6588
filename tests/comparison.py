"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

from collections import Counter
from collections.abc import Callable
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def to_row_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return the rows as a multiset, rounding doubles to 13 significant digits."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        [
            float(f"{value:.13g}") if isinstance(value, float) else value
            for value in column
        ]
        for column in table.to_pydict().values()
    ]
    return Counter(zip(*columns))


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        list(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(
    spark: SparkSession, query: Callable, statement: str, *data_dirs: str
) -> None:
    """Assert that `query` and the SQL `statement` return the same result on each data directory."""

    def compare(data_dir: str) -> None:
        try:
            assert_tables_equal(query(spark, data_dir), run_sql(statement, data_dir))
        except AssertionError as error:
            raise AssertionError(f"on {data_dir}: {error}") from None

    run_concurrently(spark, *(partial(compare, data_dir) for data_dir in data_dirs))


def assert_rows(actual: DataFrame, *expected: tuple) -> None:
    """Assert that `actual` contains exactly the expected rows, in any order."""
    assert to_row_multiset(actual) == Counter(expected)
