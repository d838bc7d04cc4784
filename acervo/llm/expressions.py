"""Column expressions that Spark lacks: running totals, match positions and range buckets."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions.columns import let, lookup_number


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of an array of non-negative numbers.

    The stride doubles on each pass, so the cost is O(n log n) rather than the O(n^2) of appending.
    """
    n_passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int")

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        zero = F.lit(0)
        return F.transform(
            totals, lambda x, i: combine(x, F.nvl(F.get(totals, i - stride), zero))
        )

    return F.aggregate(F.sequence(F.lit(0), n_passes - 1), values, scan_step)


def matches(text: Column, pattern: str) -> Column:
    """Return `start, end, value` for each leftmost non-overlapping match of `pattern`.

    Offsets are in code points and `end` is exclusive.
    """

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(values, prefix_scan(lengths, lambda a, b: a + b), build_span)

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches_or_empty(values: Column) -> Column:
        return F.when(F.size(values) > 0, locate_matches(values)).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches_or_empty)


def quantile_bounds(df: DataFrame, value: Column, n_buckets: int) -> list[int]:
    """Return up to `n_buckets` approximate quantiles of the integer `value`, starting at its minimum."""
    probabilities = [n / n_buckets for n in range(n_buckets)]
    quantiles = F.percentile_approx(value, probabilities, max(1000, 4 * n_buckets))
    min_value, bounds = df.agg(F.min(value), quantiles).first()
    return sorted({min_value, *bounds[1:]}) if bounds else []


def bucket_index(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending `bounds` that are <= `value` using binary search. Null returns 0."""
    strides = F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(count: Column, stride: Column) -> Column:
        should_advance = lookup_number(bounds, count + stride - 1) <= value
        return F.when(should_advance, count + stride).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
