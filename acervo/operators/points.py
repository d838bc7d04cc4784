"""Validation and conversion of rows into vector collection points."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions.columns import let
from acervo.functions.strict_json import parse_object, get_string
from acervo.functions.vectors import is_valid_vector, max_abs
from acervo.matrices import to_matrix, to_vectors
from acervo.operators.numbering import number_rows
from acervo.operators.relational import last_per_key

# Payload key for a ticket's passage text.
CONTENT_KEY = "Conteúdo"
WRITE_ORDER = ["batch_no", "upsert_id"]
MAX_QUANTIZED_VALUE = 127


def valid_vector_dim(vector_col: str) -> Column:
    """Return the vector's dimension if it is non-empty and finite, otherwise null."""
    return F.when(is_valid_vector(vector_col), F.size(vector_col))


def vector_rejection_reason(vector_col: str) -> Column:
    """Return the reason code for a vector already known to be rejected."""
    return (
        F.when(F.zeroifnull(F.array_size(vector_col)) == 0, "no_vector")
        .when(~is_valid_vector(vector_col), "damaged")
        .otherwise("wrong_width")
    )


def rejected_vectors(df: DataFrame, vector_col: str, dim: int) -> DataFrame:
    """Return the rows a collection of dimension `dim` would reject, with the `reason`."""
    return df.where(~is_valid_vector(vector_col, dim)).withColumn(
        "reason", vector_rejection_reason(vector_col)
    )


def build_points(
    df: DataFrame,
    keys_df: DataFrame,
    vector_col: str = "embeddings",
    payload_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert the rows matching `keys_df` to points: `id`, the key columns, `vector` and `payload`.

    IDs are assigned from 0 in key order, which requires sorting only the keys. `payload_cols` maps
    payload keys to column names and defaults to the ticket's passage.
    """
    entries = (payload_cols or {CONTENT_KEY: "texto"}).items()
    map_args = [expr for key, name in entries for expr in (F.lit(key), F.col(name))]
    return df.join(number_rows(keys_df, keys_df.columns), keys_df.columns).select(
        "id",
        *keys_df.columns,
        F.col(vector_col).alias("vector"),
        F.create_map(*map_args).alias("payload"),
    )


def latest_writes(writes: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest write for each point `id`, with `aggregates` over all its writes."""
    return last_per_key(
        writes.withColumnRenamed("point_id", "id"), ["id"], WRITE_ORDER, **aggregates
    )


def most_common_dim(df: DataFrame, vector_col: str = "vector") -> int | None:
    """Return the most common dimension among valid vectors, or None if there are none."""
    return df.agg(F.mode(valid_vector_dim(vector_col), deterministic=True)).first()[0]


def payload_content(json_col: str) -> Column:
    """Extract the passage from a JSON payload string, or return null if it has none."""
    return let(
        parse_object(json_col),
        lambda payload: get_string(payload, f"$['{CONTENT_KEY}']"),
    )


def quantize(df: DataFrame, vector_col: str) -> DataFrame:
    """Replace each non-zero vector with int8 `codes` and a `scale` for dequantization.

    The error per value is at most half a step, or 1/254 of the vector's largest absolute value.
    """

    @F.arrow_udf("array<tinyint>")
    def quantize_batch(vectors: pa.Array, scales: pa.Array) -> pa.Array:
        return to_vectors(
            np.rint(to_matrix(vectors) / np.asarray(scales)[:, None]).astype(np.int8)
        )

    scale = max_abs(vector_col).cast("double") / MAX_QUANTIZED_VALUE
    return df.withColumns(
        {"codes": quantize_batch(vector_col, scale), "scale": scale}
    ).drop(vector_col)
