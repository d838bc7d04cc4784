"""Batch processing of embedding requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.backends.encoders import Encoder
from acervo.operators.relational import repartition_small_input
from acervo.operators.requests import embed_text_batches, validate_requests
from acervo.plans.outcome import Outcome, finish_job
from acervo.storage.table import Table


def answer_requests(
    requests: DataFrame, responses_path: str, encoder: Encoder
) -> Outcome:
    """Deduplicate requests by `request_id` and upsert one response for each.

    `accepted` requests get `dense_vecs`; rejected ones keep their `body` and get a `reason`.
    """
    validated = validate_requests(
        repartition_small_input(requests.dropDuplicates(["request_id"]))
    )
    is_accepted = F.isnull("reason")
    responses = embed_text_batches(validated, encoder).select(
        "request_id",
        is_accepted.alias("accepted"),
        "dense_vecs",
        "reason",
        F.when(~is_accepted, F.col("body")).alias("body"),
    )
    written = Table(requests.sparkSession, responses_path, key=["request_id"]).upsert(
        responses
    )
    return finish_job("embed requests", written.rows, replies=written.count)
