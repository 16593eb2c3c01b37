"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame


def as_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def close(actual, expected) -> bool:
    """Check equality, allowing floats an absolute tolerance of 1e-6 or a relative tolerance of 1e-9."""
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected


def _sort_key(row: tuple):
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        (is_null, repr(value) if not hasattr(value, "timestamp") else value)
        for is_null, value in non_float_values
    ]


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
