"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _is_number(value: Any) -> bool:
    return isinstance(value, int | float | Decimal) and not isinstance(value, bool)


def _sort_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                (0, round(float(value), 6), "")
                if _is_number(value)
                else (1, 0, repr(value))
            )
            for value in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_equal(left: Any, right: Any) -> bool:
    if _is_number(left) and _is_number(right) and float in (type(left), type(right)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def differences(actual: pa.Table, expected: pa.Table) -> str:
    """Describe the first mismatch between two tables, ignoring row order and float rounding; return "" if equal."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names}, expected {expected.column_names}"
    for actual_row, expected_row in zip_longest(
        _sort_rows(actual), _sort_rows(expected)
    ):
        if (
            actual_row is None
            or expected_row is None
            or not all(map(_values_equal, actual_row, expected_row))
        ):
            return f"{actual.num_rows} rows for {expected.num_rows}; first difference: {actual_row}, expected {expected_row}"
    return ""


def submit_selected_cases(
    request: pytest.FixtureRequest, check: Callable[..., Any]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check`` to a thread pool for each selected parametrized case in the requesting test module.

    A single small query uses few cores, so running them concurrently makes tests over all queries several times faster.
    """
    items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    cases = {
        tuple(
            value for _, value in sorted(item.callspec.params.items())
        ): item.callspec.params
        for item in items
    }
    pool = ThreadPoolExecutor(6)
    yield {key: pool.submit(check, **params) for key, params in cases.items()}
    pool.shutdown(cancel_futures=True)
