"""Parsing and metrics for logged responses from the hosted embedding and classification models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions import model_io
from acervo.functions.columns import let
from acervo.functions.dates import utc_day
from acervo.functions.text import strip
from acervo.functions.vectors import zeros
from acervo.operators.relational import last_per_key, with_pushdown_barrier
from acervo.schemas import DOCUMENT_DIM

EMBED = "embed"
CLASSIFY = "classify"


def latest_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return `blob_path, status, body` of each path's latest `endpoint` call, even if it failed."""
    calls = responses.where(F.col("endpoint") == endpoint).drop(
        "endpoint", "replied_at"
    )
    return last_per_key(calls, ["blob_path"], ["call_id"]).drop("call_id")


def latest_vectors(responses: DataFrame) -> DataFrame:
    """Return each `blob_path` with the `vector` from its latest embedding call, null on failure."""
    vector = model_io.reply_vector("status", "body")
    return with_pushdown_barrier(
        latest_responses(responses, EMBED), vector=vector
    ).drop("status", "body")


def parse_embedding_responses(
    responses: DataFrame, dim: int = DOCUMENT_DIM
) -> DataFrame:
    """Parse each path's latest `embedding`, falling back to a zero vector if the call `failed`."""
    return latest_vectors(responses).select(
        "blob_path",
        F.coalesce("vector", zeros(dim)).alias("embedding"),
        F.isnull("vector").alias("failed"),
    )


def parse_label_responses(responses: DataFrame) -> DataFrame:
    """Parse each path's latest `answer` and `classification`.

    `defaulted` is true if the answer contains no recognized label.
    """
    answer = model_io.reply_answer("status", "body")
    answers = with_pushdown_barrier(
        latest_responses(responses, CLASSIFY), answer=answer
    )
    return answers.select("blob_path", "answer").withColumns(
        {
            "classification": model_io.normalize_label("answer"),
            "defaulted": model_io.recognised_label("answer").isNull(),
        }
    )


def count_answer_variants(responses: DataFrame) -> DataFrame:
    """Count documents by their latest answer (stripped and lowercased) and its label."""
    normalized_answer = F.lower(strip("answer")).alias("wording")
    grouped = parse_label_responses(responses).groupBy(
        normalized_answer, "classification", "defaulted"
    )
    return grouped.agg(F.count("*").alias("n_documents"))


def failure_rates(responses: DataFrame) -> DataFrame:
    """Compute error counts, unusable response counts and the fallback rate per day and endpoint."""
    no_vector = model_io.reply_vector("status", "body").isNull()
    no_label = let(
        model_io.reply_answer("status", "body"), model_io.recognised_label
    ).isNull()
    is_unusable = F.when(F.col("endpoint") == EMBED, no_vector).otherwise(no_label)
    # Parse before deduplicating so that flags are shuffled instead of response bodies.
    calls = responses.where(F.col("endpoint").isin(EMBED, CLASSIFY)).select(
        "call_id",
        utc_day("replied_at").alias("day"),
        "endpoint",
        model_io.is_error("status").alias("is_error"),
        is_unusable.alias("fell_back"),
    )
    return (
        calls.distinct()
        .groupBy("day", "endpoint")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if("is_error").alias("n_errors"),
            F.count_if(F.col("fell_back") & ~F.col("is_error")).alias("n_unusable"),
            (F.count_if("fell_back") / F.count("*")).alias("fallback_rate"),
        )
    )
