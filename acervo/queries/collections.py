"""Queries that build and update vector collections and process embedding requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.backends.encoders import Encoder
from acervo.functions.vectors import is_valid_nonzero_vector
from acervo.operators import points
from acervo.operators.snapshots import ROW_ORDER
from acervo.plans import collections
from acervo.plans.migration import migrate_collection
from acervo.plans.requests import answer_requests
from acervo.plans.tickets import refresh_ticket_index
from acervo.queries.search import TEXT_ENCODER
from acervo.queries.tickets import ENCODER, RUN_EPOCH_SECONDS
from acervo.queries.workspace import Workspace
from acervo.schemas import TICKET_DIM
from acervo.search.retrieval import ticket_points
from acervo.storage.collection import Collection
from acervo.storage.table import Table


def ticket_collection_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ticket collection from all snapshots and return one row per point."""
    ws = Workspace(spark, data_dir)
    collection = Collection(
        spark, ws.location("collections"), collections.TICKET_COLLECTION
    )
    return _with_content(
        collections.recreate_collection(ws["ticket_snapshots"], collection).rows
    )


def ticket_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a new snapshot, then rebuild the collection from all snapshots."""
    ws = Workspace(spark, data_dir)
    result = refresh_ticket_index(
        ws["ticket_files"],
        ws.seed_snapshots(),
        ws.location("collections"),
        ENCODER,
        RUN_EPOCH_SECONDS,
    )
    return _with_content(result.rows)


def document_collection_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse's vectors as a collection with one point per document."""
    ws = Workspace(spark, data_dir)
    return collections.build_document_collection(
        ws["warehouse_rows"], ws.location("collections")
    ).rows


def upsert_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first batch, upsert the remaining batches and return the resulting points."""
    ws = Workspace(spark, data_dir)
    collection = Collection(spark, ws.location("collections"), "live")
    collection.create_if_missing(TICKET_DIM)
    upserts = ws["point_upserts"]
    is_first = F.col("batch_no") == upserts.agg(F.min("batch_no")).first()[0]
    collections.upsert_points(upserts.where(is_first), collection, "first load")
    collections.upsert_points(upserts.where(~is_first), collection, "later batches")
    content = points.payload_content("payload").alias("content")
    return collection.points().select(
        F.col("id").alias("point_id"), "upsert_id", "vector", content
    )


def migrate_collection_encoder(
    spark: SparkSession, data_dir: str, encoder: Encoder = TEXT_ENCODER
) -> DataFrame:
    """Migrate the live collection to a higher-dimensional encoder during the last upsert batch."""
    ws = Workspace(spark, data_dir)
    root = ws.location("collections")
    upserts = ws["point_upserts"]
    live = Collection(spark, root, "live").create_if_missing(TICKET_DIM)
    is_last = F.col("batch_no") == upserts.agg(F.max("batch_no")).first()[0]
    collections.upsert_points(upserts.where(~is_last), live, "earlier batches")
    return migrate_collection(
        spark, root, live.name, encoder, upserts.where(is_last)
    ).rows.select(
        F.col("id").alias("point_id"),
        "upsert_id",
        "vector",
        points.payload_content("payload").alias("content"),
        is_valid_nonzero_vector("vector").alias("searchable"),
    )


def quantize_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the ticket vectors to one byte per dimension and store them."""
    ws = Workspace(spark, data_dir)
    quantized = points.quantize(
        ticket_points(ws["ticket_snapshots"], *ROW_ORDER), "vector"
    )
    return Table(spark, ws.location("compact")).replace(quantized).rows


def embed_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each request's batch of texts, rejecting invalid requests."""
    ws = Workspace(spark, data_dir)
    result = answer_requests(ws["embed_requests"], ws.location("replies"), ENCODER)
    return result.rows.select("request_id", "accepted", "dense_vecs")


def _with_content(points_df: DataFrame) -> DataFrame:
    content = F.col("payload")[points.CONTENT_KEY].alias("content")
    return points_df.select("id", *ROW_ORDER, "vector", content)
