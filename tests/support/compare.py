"""Helpers for comparing results as multisets of rows, ignoring row order."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from crawlframe.schemas import INPUT_TABLES


def sql_table(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return rows(sql_table(data_dir, query))


def rows(table) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or iterable as a sorted list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        map(tuple, table), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(cell, rel=tolerance) if type(cell) is float else cell
            for cell in expected_row
        )
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    expected = sql_table(data_dir, query)
    assert expected.num_rows, "an empty result would prove nothing"
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def _sort_key(value):
    if isinstance(value, float):
        return False, round(value, 6)
    return value is None, repr(value) if isinstance(value, list | dict) else value
