"""Helpers for comparing query results with reference SQL run by DuckDB on the same tables."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from panhouse.sources.dataset import TABLE_SCHEMAS

_MAX_CONCURRENT_QUERIES = 6


def prefetch_query_results(
    request: pytest.FixtureRequest,
    queries: Mapping[str, Callable[[SparkSession, str], DataFrame]],
) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Submit the query for each selected test in the module parametrized by `name` and `folder`.

    Queries on small tables mostly wait on short sequential jobs, so several run concurrently.
    """
    spark = request.getfixturevalue("spark")

    def run_query(name: str, data_dir: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [test.callspec.params for test in tests if "folder" in test.fixturenames]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in dict.fromkeys(
            (case["name"], case["folder"]) for case in cases
        )
    }
    pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Load the tables in `data_dir` into DuckDB and return the result of `sql`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE TABLE {name} AS SELECT * FROM '{pattern}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return repr(non_floats), floats


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found: list, expected: list) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    found, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (found, expected)
    )
    for found_row, expected_row in zip(found, expected, strict=False):
        assert len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert len(found) == len(expected)


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_matches_sql(found: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the column names, column types and rows match the result of `sql`."""
    expected = run_sql(sql, data_dir)
    assert found.schema.names == expected.schema.names
    assert (
        found.schema.types == expected.schema.types
    ), f"{found.schema} != {expected.schema}"
    assert_same_rows(_rows(found), _rows(expected))
