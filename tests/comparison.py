"""Helpers for comparing Spark results with their SQL definitions and with expected rows."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tallywire.definitions import prepend_ctes
from tallywire.sources.tables import SCHEMAS, table_location

_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        location = Path(table_location(data_dir, table))
        files = location / "*.parquet" if location.is_dir() else location
        connection.read_parquet(str(files)).create_view(table)
    return connection


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a query over the tables in ``data_dir`` and the library's CTEs, and return its rows."""
    return connect(data_dir).sql(prepend_ctes(query)).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly these rows, in any order, with a tolerance for doubles."""
    actual = sorted(map(tuple, result.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result has the same schema and rows as ``query`` run on ``data_dir``."""
    connection = connect(data_dir)
    expected = connection.sql(query)
    actual_schema = [
        (name, _SQL_TYPES.get(dtype, dtype)) for name, dtype in result.dtypes
    ]
    expected_schema = list(zip(expected.columns, map(str, expected.types)))
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    assert_rows(result, expected.fetchall())


def read_report_lines(report_dir: Path) -> list[str]:
    """Return the lines of the report in ``report_dir``, which must contain exactly one CSV file."""
    (report,) = report_dir.glob("*.csv")
    return report.read_text(encoding="utf-8").splitlines()


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[tuple, Future]]:
    """Run ``check`` concurrently for each selected test case that uses the requesting fixture.

    A Spark job on small tables leaves most cores idle, so running several at once saves minutes.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {tuple(case.values()): pool.submit(check, **case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
