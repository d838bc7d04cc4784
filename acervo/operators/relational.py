"""Relational operators that tolerate data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.functions.columns import ColumnOrName

SMALL_INPUT_BYTES = 32 << 20
MIN_TASK_BYTES = 32 << 10


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **totals: Column
) -> DataFrame:
    """Return each key's first row by `order`, with the aggregates in `totals` over all its rows.

    Uses an aggregate instead of a window: partial aggregation leaves one row per key in each task
    before the shuffle, so a hot key does not overload a single task.
    """
    return _pick_per_key(F.min_by, rows, keys, order, totals)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **totals: Column
) -> DataFrame:
    """Return each key's last row by `order`; see `first_per_key`."""
    return _pick_per_key(F.max_by, rows, keys, order, totals)


def top_per_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return each key's first `k` rows by `order`, with a 1-based `rank`.

    Spark applies the limit in every task before the shuffle, so a key's window receives at most
    `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: ColumnOrName | list[ColumnOrName],
    how: str = "left",
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` table with one row per join key.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides
    come directly from a shuffle. An aggregated `lookup` would not, so it is rebalanced.
    """
    return rows.join(lookup.hint("rebalance"), on, how)


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing downstream filters from re-evaluating them.

    Predicate pushdown moves a filter below a projection and inlines the column's full expression
    once per reference. A filter on a generator's output cannot be pushed down.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, F.inline(F.array(struct_col)))


def repartition_small_input(
    rows: DataFrame, *keys: str, up_to_bytes: int = SMALL_INPUT_BYTES
) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work.

    Spark assigns a few megabytes to a single task regardless of downstream cost. Large inputs have
    enough splits and are returned unchanged. Pass `keys` for nondeterministic inputs, such as
    downloads, so that a retried task sends each row to the same partition.
    """
    if rows.isStreaming:
        return rows
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    n_bytes = sum(int(str(size)) for size in sizes)
    n_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, n_bytes // MIN_TASK_BYTES
    )
    return (
        rows.repartition(n_partitions, *keys)
        if n_partitions > 1 and n_bytes <= up_to_bytes
        else rows
    )


def _pick_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    totals: dict[str, Column],
) -> DataFrame:
    row_struct = F.struct(
        *(name for name in rows.columns if name not in (*keys, *totals))
    )
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(row_struct, F.struct(*order)).alias("_row"), *agg_exprs
    )
    return aggregated.select(*keys, "_row.*", *totals)
