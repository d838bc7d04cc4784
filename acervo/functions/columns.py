"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once even if `func` reuses it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def lookup_number(numbers: Iterable[int], index: ColumnOrName) -> Column:
    """Return the element at `index` of a constant list. Supports lists too large for `lit`."""
    return F.get(F.from_json(F.lit(json.dumps(list(numbers))), "array<bigint>"), index)


def nulls_last_key(value: ColumnOrName) -> Column:
    """Build a sort key for `min` and `min_by` that orders by `value` with nulls last."""
    return F.struct(F.isnull(value).alias("missing"), column(value).alias("value"))
