"""Validation for vector columns. Avoids lambdas, which Spark interprets element by element."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from acervo.functions.columns import ColumnOrName, column


def is_complete(vector: ColumnOrName) -> Column:
    """Check whether the vector is non-null and contains no null or NaN values."""
    # `array_contains` returns null, not false, if there is no match and the array contains a null.
    nan = F.lit(math.nan).cast("float")
    return F.array_contains(vector, nan).eqNullSafe(False)


def max_abs(vector: ColumnOrName) -> Column:
    """Return the maximum absolute value, or null for an empty vector."""
    return F.greatest(F.array_max(vector), -F.array_min(vector))


def is_valid_vector(vector: ColumnOrName, width: int | None = None) -> Column:
    """Check whether the vector is non-empty, finite and, if specified, of dimension `width`."""
    is_valid = (
        is_complete(vector) & (F.array_size(vector) > 0) & (max_abs(vector) < math.inf)
    )
    return (
        is_valid if width is None else F.array_size(vector).eqNullSafe(width) & is_valid
    )


def is_valid_nonzero_vector(vector: ColumnOrName, width: int | None = None) -> Column:
    """Check whether the vector is valid and nonzero, as required for cosine similarity."""
    return is_valid_vector(vector, width) & (max_abs(vector) > 0)


def has_invalid_values(vector: ColumnOrName) -> Column:
    """Check whether the vector contains a null, NaN or infinite value."""
    return (
        column(vector).isNotNull()
        & (F.array_size(vector) > 0)
        & ~is_valid_vector(vector)
    )


def is_zero(vector: ColumnOrName) -> Column:
    """Check whether the vector is non-empty and contains only zeros."""
    return is_complete(vector) & max_abs(vector).eqNullSafe(0)


def zeros(width: int) -> Column:
    return F.array_repeat(F.lit(0).cast("float"), width)
