"""Helpers for querying tables with DuckDB and asserting on results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row


def query_duckdb(data_dir: str, sql: str) -> list[Row]:
    """Run SQL in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        make_row = Row(*(column[0] for column in result.description))
        return [make_row(*values) for values in result.fetchall()]


def collect_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets, with a tolerance for floats and exact equality otherwise."""

    def non_float_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    actual, expected = (
        sorted(collect_tuples(rows), key=non_float_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert non_float_key(actual_row) == non_float_key(expected_row)
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float):
                assert math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6), (
                    actual_row,
                    expected_row,
                )


def assert_sorted_files(rows: Sequence[Row], *sort_keys: str, one_run: bool) -> None:
    """Assert that each ``data_file`` is sorted and, if ``one_run``, that key ranges do not overlap."""
    keys_by_file = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.file_row):
        assert row.file_row == len(keys_by_file[row.data_file])
        keys_by_file[row.data_file].append([row[key] for key in sort_keys])
    assert all(file_keys == sorted(file_keys) for file_keys in keys_by_file.values())
    if one_run:
        key_ranges = sorted(
            (file_keys[0], file_keys[-1]) for file_keys in keys_by_file.values()
        )
        assert all(
            previous[1] <= current[0] for previous, current in pairwise(key_ranges)
        )


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
