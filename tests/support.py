"""Test helpers for collecting and comparing results."""

import math
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from acervo.storage.table import Table

TOLERANCE = 1.5e-6


class Result(NamedTuple):
    columns: str
    records: list[dict]

    @property
    def rows(self) -> list[tuple]:
        return [tuple(record.values()) for record in self.records]


def collect(df: DataFrame) -> Result:
    columns = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    return Result(columns, df.toArrow().to_pylist())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(collect(df.select(*columns or "*")).rows, key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row!r:.600}\nwanted {expected_row!r:.600}"
    assert len(actual) == len(expected)


@cache
def run_query(query: Callable, spark: SparkSession, folder: str) -> Result:
    return collect(query(spark, folder))


@contextmanager
def stopping(before_commit_to: str):
    """Inject a failure just before a commit to the named table, and assert that the job raises it."""
    original_commit = Table.commit

    def commit_or_fail(table: Table, *args, **kwargs) -> None:
        if table.folder.path.endswith(f"/{before_commit_to}"):
            raise InterruptedError
        original_commit(table, *args, **kwargs)

    with patch.object(Table, "commit", commit_or_fail), pytest.raises(InterruptedError):
        yield


def _sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (3, 0) if math.isnan(value) else (1, round(value, 4))
    return (0, 0) if value is None else (1, value)


def _is_close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return False
