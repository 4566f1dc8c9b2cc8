"""Helpers for comparing results as multisets of rows."""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame

from moorline.sources.schemas import BY_TABLE


def run_sql(query: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in BY_TABLE:
            path = Path(input_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def list_data_files(output_dir: str) -> set[Path]:
    """Recursively list the Parquet and JSON part files that Spark wrote under a directory."""
    return set(Path(output_dir).rglob("part-*"))


def read_json_documents(output_dir: str) -> list[Any]:
    """Read the JSON documents under a directory in file order, without using Spark."""
    contents = [path.read_bytes() for path in sorted(list_data_files(output_dir))]
    return [json.loads(line) for content in contents for line in content.splitlines()]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple[str, str]:
    """Sort by non-float values first, so rounding errors in a sum can't change the row order."""
    floats = [f"{value + 0.0:.15g}" for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), repr(floats)


def _values_match(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        is_close = math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return is_close or (math.isnan(left) and math.isnan(right))
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-14,
) -> None:
    """Assert that both inputs have the same rows and value types, ignoring row order."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                side.collect() if isinstance(side, DataFrame) else side,
            ),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, query: str, input_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, rows = run_sql(query, input_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Run ``check`` concurrently on the ``case`` of each selected test using the calling fixture.

    A query on small tables is a long chain of tiny jobs, so serial runs leave most cores idle.
    """
    cases = [
        test.callspec.params["case"]
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(check, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
