"""Streaming jobs for ticket files, point writes, embedding requests and questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.backends.encoders import Encoder, encode
from acervo.functions.vectors import is_valid_vector
from acervo.operators import tickets
from acervo.operators.points import latest_writes, rejected_vectors
from acervo.operators.relational import last_per_key
from acervo.operators.requests import (
    embed_text_batches,
    rejected_requests,
    validate_requests,
)
from acervo.schemas import TICKET_DIM
from acervo.search.ranking import Ranking, cosine_top_k
from acervo.search.retrieval import ticket_queries
from acervo.storage.collection import Collection
from acervo.storage.table import Table, WriteId
from acervo.streaming.feeds import deduplicate_stream, run_available


def index_tickets(
    files: DataFrame, collection: Collection, encoder: Encoder, checkpoint: str
) -> None:
    """Upsert one point per ticket, using its latest file with a valid passage.

    Only new tickets and files newer than the stored point are encoded. Invalid files are
    quarantined.
    """
    collection.create_if_missing(encoder.width)
    order_cols = ["modified_at", "source_file"]

    def upsert_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        collection.quarantine.append(tickets.rejected_tickets(batch_df), write_id)
        passages = tickets.valid_tickets(batch_df).select("id", *order_cols, "content")
        latest = last_per_key(passages, ["id"], order_cols)
        if not collection.is_empty():
            existing = collection.points().select(
                "id", F.struct(*order_cols).alias("stored")
            )
            joined = latest.join(existing.join(latest.select("id"), "id"), "id", "left")
            is_newer = F.isnull("stored") | (F.struct(*order_cols) > F.col("stored"))
            latest = joined.where(is_newer).drop("stored")
        collection.upsert(
            latest.withColumn("vector", encode("content", encoder)), write_id
        )

    parsed = tickets.read_tickets(files).select(
        F.coalesce("custom_id", "source_file").alias("id"),
        *order_cols,
        F.col("texto").alias("content"),
        "fault",
        F.when(F.isnotnull("fault"), F.col("raw_json")).alias("raw_json"),
    )
    run_available(parsed, checkpoint, upsert_batch)


def apply_point_writes(
    writes: DataFrame, collection: Collection, checkpoint: str
) -> None:
    """Deduplicate and apply point writes that may arrive late, tracking `n_writes` per point.

    The streaming state holds only the `upsert_id` values seen so far. Each batch is merged with the
    stored points by ID, keeping the latest write, so a late, older write only increments the count.
    """
    dim = collection.dimension()

    def upsert_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        collection.quarantine.append(
            rejected_vectors(batch_df, "vector", dim), write_id
        )
        valid = batch_df.where(is_valid_vector("vector", dim)).withColumnRenamed(
            "point_id", "id"
        )
        candidates = valid.withColumn("n_writes", F.lit(1).cast("bigint"))
        if not collection.is_empty():
            existing = collection.points().join(valid.select("id"), "id", "left_semi")
            candidates = candidates.unionByName(existing, allowMissingColumns=True)
        collection.upsert(
            latest_writes(candidates, n_writes=F.sum("n_writes")), write_id
        )

    run_available(deduplicate_stream(writes, ["upsert_id"]), checkpoint, upsert_batch)


def serve_requests(
    requests: DataFrame, output_path: str, encoder: Encoder, checkpoint: str
) -> Table:
    """Append one embedding per text in each new request. Invalid requests go to `rejected/`."""
    output_table = Table(requests.sparkSession, output_path)
    rejected_table = Table(requests.sparkSession, f"{output_path}/rejected")

    def embed_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        rejected_table.append(rejected_requests(batch_df), write_id)
        responses = embed_text_batches(batch_df.select("request_id", "texts"), encoder)
        pairs = F.arrays_zip(F.col("dense_vecs").alias("vector"), "truncated")
        embeddings = responses.select(
            "request_id", F.posexplode(pairs).alias("pos", "answer")
        )
        output_table.append(
            embeddings.select("request_id", "pos", "answer.*"), write_id
        )

    run_available(
        validate_requests(deduplicate_stream(requests, ["request_id"])),
        checkpoint,
        embed_batch,
    )
    return output_table


def answer_questions(
    questions: DataFrame,
    points: DataFrame,
    ranking: Ranking,
    output_path: str,
    checkpoint: str,
    dim: int = TICKET_DIM,
) -> Table:
    """Append the top-k matches for each incoming question. `points` should be a stored table."""
    output_table = Table(questions.sparkSession, output_path)

    def search_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        hits = cosine_top_k(batch_df, points, ranking, dim)
        output_table.append(hits.withColumnRenamed("query_id", "question_id"), write_id)

    run_available(ticket_queries(questions, dim), checkpoint, search_batch)
    return output_table
