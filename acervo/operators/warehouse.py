"""Build warehouse rows, and decode, validate and repair their embeddings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions.columns import nulls_last_key
from acervo.functions.model_io import reply_vector
from acervo.functions.strict_json import parse_numbers
from acervo.functions.text import is_blank
from acervo.functions.vectors import is_valid_nonzero_vector
from acervo.operators.relational import (
    first_per_key,
    repartition_small_input,
    with_pushdown_barrier,
)
from acervo.operators.replies import EMBED, latest_responses
from acervo.schemas import DOCUMENT_DIM

PREVIEW_CHARS = 500


def project_warehouse_rows(
    enriched: DataFrame, preview_chars: int = PREVIEW_CHARS
) -> DataFrame:
    """Project enriched documents to the warehouse schema, with a JSON vector and a text preview."""
    return enriched.select(
        "file_name",
        "blob_path",
        "classification",
        F.to_json("embedding").alias("embedding_json"),
        F.substring("text", 1, preview_chars).alias("text_preview"),
    )


def decode_embeddings(df: DataFrame) -> DataFrame:
    """Parse `embedding_json` into `embedding`. Any extra columns come last."""
    decoded = df.withColumn("embedding", F.from_json("embedding_json", "array<float>"))
    leading_cols = [
        "file_name",
        "blob_path",
        "classification",
        "embedding",
        "text_preview",
    ]
    return decoded.select(
        *leading_cols, *decoded.drop("embedding_json", *leading_cols).columns
    )


def with_valid_vector(
    df: DataFrame, dim: int = DOCUMENT_DIM, precision: str = "float"
) -> DataFrame:
    """Add `vector`: the parsed embedding if it has `dim` finite values, not all zero; else null."""
    values = parse_numbers("embedding_json", precision)
    return _with_validated_vector_column(
        repartition_small_input(df), "vector", values, dim
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep the row that sorts first for each path, as the warehouse has no key or timestamp."""
    sort_keys = [
        nulls_last_key("classification"),
        nulls_last_key("text_preview"),
        "embedding_json",
    ]
    return first_per_key(documents.drop("file_name"), ["blob_path"], sort_keys)


def document_vectors(df: DataFrame, dim: int = DOCUMENT_DIM) -> DataFrame:
    """Return `blob_path, classification, text_preview, vector` per document with a valid vector."""
    valid = with_valid_vector(df, dim).where(F.isnotnull("vector"))
    return deduplicate_documents(valid).drop("embedding_json")


def replacement_vectors(
    df: DataFrame, responses: DataFrame, dim: int = DOCUMENT_DIM
) -> DataFrame:
    """Return each path with a row that has text but no valid vector.

    The `fresh` column holds the replacement vector, if there is one.
    """
    validated = with_valid_vector(df.where(~is_blank("text_preview")), dim)
    paths_to_repair = validated.where(F.isnull("vector")).select("blob_path").distinct()
    with_responses = paths_to_repair.join(
        latest_responses(responses, EMBED), "blob_path", "left"
    )
    replacements = _with_validated_vector_column(
        with_responses, "fresh", reply_vector("status", "body"), dim
    )
    return replacements.select("blob_path", "fresh")


def plan_vector_repairs(
    df: DataFrame, replacements: DataFrame, dim: int = DOCUMENT_DIM
) -> DataFrame:
    """Add a repair `action` and the resulting `embedding` to every warehouse row.

    A row is 'kept' if its vector is valid, 'blank' if it has no text to embed, 'repaired' if its
    path has a replacement, and otherwise 'broken'.
    """
    joined = with_valid_vector(df.join(replacements, "blob_path", "left"), dim)
    has_text = ~is_blank("text_preview")
    action = (
        F.when(F.isnotnull("vector"), "kept")
        .when(~has_text, "blank")
        .when(F.isnotnull("fresh"), "repaired")
        .otherwise("broken")
    )
    embedding = F.coalesce("vector", F.when(has_text, F.col("fresh")))
    return joined.select(
        *df.columns, action.alias("action"), embedding.alias("embedding")
    )


def _with_validated_vector_column(
    df: DataFrame, col_name: str, vector: Column, dim: int
) -> DataFrame:
    parsed = with_pushdown_barrier(df, **{col_name: vector})
    return parsed.withColumn(
        col_name, F.when(is_valid_nonzero_vector(col_name, dim), F.col(col_name))
    )
