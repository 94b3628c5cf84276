"""Compare the result of a job with its reference SQL query."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from palaver.plans.definitions import build_reference_query
from palaver.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a data folder."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as tuples."""
    return _to_rows(run_sql(data_dir, sql))


def assert_matches_reference_query(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that column names, types and rows match the reference query, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(data_dir, build_reference_query(query_name))
    assert _column_signatures(actual) == _column_signatures(expected), (
        _column_signatures(actual),
        _column_signatures(expected),
    )
    assert_same_rows(_to_rows(actual), _to_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists contain the same rows in any order, within floating-point tolerance."""
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each selected test that uses the calling fixture.

    A single small Spark job leaves most cores idle, so several run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {test.name: pool.submit(check, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


def _column_signatures(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
