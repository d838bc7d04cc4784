"""Global row numbering and ranking without a window over the whole table."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.columns import lookup_number
from acervo.operators.relational import top_per_key
from acervo.storage.scratch import stage

SMALL_LIMIT_ROWS = 1000
# Number of low bits `monotonically_increasing_id` uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str = "id"
) -> DataFrame:
    """Assign consecutive row numbers from 0. `order_by` must uniquely identify each row.

    Rows are range-partitioned, sorted and staged with their offset within the partition, so
    recomputation cannot change the boundaries. Only one count per partition is collected, to
    compute each partition's starting offset.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged = stage(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), "numbering"
    ).rows
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(staged.groupBy(partition_id).count().collect())
    preceding_counts = (row_counts.get(i, 0) for i in range(max(row_counts, default=0)))
    partition_offset = lookup_number(
        accumulate(preceding_counts, initial=0), partition_id
    )
    row_offset = F.col("_place").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return staged.select((partition_offset + row_offset).alias(output_col), *df.columns)


def rank_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows with a 1-based `rank`, or all rows if `n <= 0`."""
    if 0 < n <= SMALL_LIMIT_ROWS:
        return top_per_key(df, [], order_by, n)
    ranked = number_rows(df, order_by, "rank").withColumn(
        "rank", (F.col("rank") + 1).cast("int")
    )
    return ranked.where(F.col("rank") <= n) if n > 0 else ranked


def pair_with_previous(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the preceding row as the struct `previous`, dropping the first row of each group.

    Unlike `lag` over a window, this does not shuffle a whole group into one task.
    """
    numbered = number_rows(df, [*partition_by, *order_by], "_number")
    shifted = numbered.select(
        (F.col("_number") + 1).alias("_number"),
        *partition_by,
        F.struct(*df.columns).alias("previous")
    )
    return numbered.join(shifted, ["_number", *partition_by]).drop("_number")
