"""Batch embedding service: transforms a DataFrame of requests into a DataFrame of responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.backends.encoders import Encoder, encode_lists
from acervo.functions.strict_json import is_string, parse_object
from acervo.operators.relational import with_pushdown_barrier

BATCH_SIZE = 8
MAX_TOKENS = 8192


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add `texts`, or a rejection `reason` if `body` is not an object with a list of strings."""
    items = F.try_variant_get("_request", "$.texts", "array<variant>")
    reason = (
        F.when(F.isnull("_request"), "bad_body")
        .when(items.isNull(), "no_list")
        .when(~F.forall(items, is_string), "bad_item")
    )
    texts = F.when(
        F.isnull("reason"), F.try_variant_get("_request", "$.texts", "array<string>")
    )
    validated = with_pushdown_barrier(
        requests, _request=parse_object("body")
    ).withColumn("reason", reason)
    return validated.withColumn("texts", texts).drop("_request")


def embed_text_batches(
    requests: DataFrame,
    encoder: Encoder,
    batch_size: int = BATCH_SIZE,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Add `dense_vecs` and `truncated`, each with one entry per item of `texts`.

    Texts are encoded in batches of at most `batch_size`, and each is truncated to `max_tokens`.
    """
    encoded = requests.withColumn(
        "_answers", encode_lists("texts", encoder, batch_size, max_tokens)
    )
    return encoded.select(
        *requests.columns,
        F.col("_answers.vector").alias("dense_vecs"),
        F.col("_answers.truncated").alias("truncated"),
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return `request_id, reason, body` for the requests that failed validation."""
    return requests.where(F.isnotnull("reason")).select("request_id", "reason", "body")
