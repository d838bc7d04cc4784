"""Data profiling for the layers: row counts, size statistics and previews."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions.vectors import has_invalid_values, is_zero
from acervo.operators.relational import top_per_key

PERCENTILES = (50, 90, 99)
# A HyperLogLog sketch with 2**16 registers has a standard error of 0.4%.
SKETCH_BITS = 16


def stage_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return `stage, n_rows` for each named DataFrame, computed in a single query."""
    counts = (
        df.agg(F.lit(name).alias("stage"), F.count("*").alias("n_rows"))
        for name, df in stages.items()
    )
    return reduce(DataFrame.union, counts)


def mean_length(text_col: str) -> Column:
    """Return the mean character count as an integer, using half-even rounding."""
    return F.bround(F.avg(F.length(text_col))).cast("bigint")


def text_length_stats(
    df: DataFrame, text_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-null count, null count and mean length of a text column."""
    return df.groupBy(*group_by).agg(
        F.count(text_col).alias("n_texts"),
        F.count_if(F.isnull(text_col)).alias("n_missing"),
        mean_length(text_col).alias("avg_chars"),
    )


def embedding_shape(
    df: DataFrame, vector_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the dimension range and count vectors that have invalid values or are all zero."""
    return df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"),
        F.count(vector_col).alias("n_vectors"),
        F.min(F.array_size(vector_col)).alias("min_dim"),
        F.max(F.array_size(vector_col)).alias("max_dim"),
        F.count_if(has_invalid_values(vector_col)).alias("n_damaged"),
        F.count_if(is_zero(vector_col)).alias("n_zero"),
    )


def preview_rows(
    df: DataFrame, order_by: Sequence[str], n: int = 5, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows overall, or per group with a `rank` if `group_by` is given."""
    return (
        top_per_key(df, group_by, order_by, n)
        if group_by
        else df.orderBy(*order_by).limit(n)
    )


def preview_texts(
    df: DataFrame,
    text_col: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    n: int = 3,
    max_chars: int = 100,
) -> DataFrame:
    """Return a truncated `preview` of the first `n` non-null texts, overall or per group."""
    preview = F.concat(F.substring(text_col, 1, max_chars), F.lit("...")).alias(
        "preview"
    )
    previews = df.where(F.isnotnull(text_col)).select(*group_by, *order_by, preview)
    return preview_rows(previews, order_by, n, group_by)


def layer_profile(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the non-null values of each single-column DataFrame.

    Value counts and total bytes are exact; distinct counts and size percentiles are approximate.
    Every task reduces its values to fixed-size sketches, so no content is shuffled.
    """
    return reduce(
        DataFrame.union, (_profile_layer(name, df) for name, df in layers.items())
    )


def _profile_layer(name: str, df: DataFrame) -> DataFrame:
    non_null = df.toDF("value").where(F.isnotnull("value"))
    size_bytes = F.octet_length("value").cast("bigint")
    # Hash values first because the sketch would otherwise skip empty ones.
    sketch = F.hll_sketch_agg(F.xxhash64("value"), SKETCH_BITS)
    stats = non_null.agg(
        F.lit(name).alias("layer"),
        F.count("*").alias("n_values"),
        F.zeroifnull(F.sum(size_bytes)).alias("total_bytes"),
        F.zeroifnull(F.hll_sketch_estimate(sketch)).alias("n_distinct"),
        F.percentile_approx(size_bytes, [pct / 100 for pct in PERCENTILES]).alias(
            "sizes"
        ),
    )
    percentile_cols = {
        f"p{pct}_bytes": F.get("sizes", i) for i, pct in enumerate(PERCENTILES)
    }
    return stats.withColumns(percentile_cols).drop("sizes")
