"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    floats = [value + 0.0 for value in values if isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in floats], list(map(repr, floats))


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    df: DataFrame, expected: Iterable[dict], tolerance: float = 0.0
) -> None:
    """Assert that `df` equals the expected rows in any order. Floats must match exactly unless `tolerance` is set."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatches = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatches, f"{actual_row} != {expected_row}"
