"""Run the streaming jobs by replaying a table in batches, restarting before each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.functions.paths import bronze_path
from acervo.operators.snapshots import current_ticket_vectors
from acervo.operators.warehouse import decode_embeddings
from acervo.plans.collections import TICKET_COLLECTION
from acervo.plans.enrichment import EnrichmentJob
from acervo.queries.tickets import ENCODER
from acervo.queries.workspace import Workspace
from acervo.schemas import TICKET_DIM
from acervo.search.ranking import Ranking
from acervo.storage import layers
from acervo.storage.collection import Collection
from acervo.storage.scratch import stage
from acervo.streaming import help_centre, vectors
from acervo.streaming.feeds import replay_as_stream


def enrich_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and embed incoming text files, and return the appended warehouse rows."""
    workspace = Workspace(spark, data_dir)
    job = EnrichmentJob(
        spark,
        workspace.seed_ledger(),
        workspace.location("warehouse"),
        workspace.recorded_models(),
    )
    for stream in replay_as_stream(workspace["silver_blobs"]):
        help_centre.incremental_enrich(stream, job, workspace.location("checkpoint"))
    return decode_embeddings(job.warehouse.read())


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article text from incoming pages and return the texts added to the silver layer."""
    workspace = Workspace(spark, data_dir)
    silver_root = workspace.seed_silver()
    for stream in replay_as_stream(workspace["bronze_blobs"]):
        help_centre.extract_arriving_pages(
            stream, silver_root, workspace.location("checkpoint")
        )
    return layers.extracted_texts(layers.silver_layer(spark, silver_root).read())


def link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover links in incoming index pages and flag those already stored in the bronze layer."""
    workspace = Workspace(spark, data_dir)
    for stream in replay_as_stream(workspace["index_pages"]):
        links_table = help_centre.discover_links(
            stream, workspace.location("links"), workspace.location("checkpoint")
        )
    links = links_table.read()
    pages = workspace["bronze_blobs"].select("blob_path", F.lit(True).alias("stored"))
    joined = links.withColumn("blob_path", bronze_path("link")).join(
        pages, "blob_path", "left"
    )
    return joined.drop("blob_path").fillna({"stored": False})


def fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawl responses, throttled requests and connection failures by hour and host."""
    workspace = Workspace(spark, data_dir)
    for stream in replay_as_stream(workspace["fetch_replies"].drop("body")):
        counts = help_centre.monitor_fetches(
            stream, workspace.location("counts"), workspace.location("checkpoint")
        )
    return counts.read()


def ticket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one point per ticket as summary files arrive."""
    workspace = Workspace(spark, data_dir)
    collection = Collection(spark, workspace.location("collections"), TICKET_COLLECTION)
    for stream in replay_as_stream(workspace["ticket_files"]):
        vectors.index_tickets(
            stream, collection, ENCODER, workspace.location("checkpoint")
        )
    return collection.points().selectExpr(
        "id AS ticket", "source_file", "modified_at", "content", "vector"
    )


def point_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert points into a live collection, handling late and duplicate writes."""
    workspace = Workspace(spark, data_dir)
    collection = Collection(spark, workspace.location("collections"), "live")
    collection.create_if_missing(TICKET_DIM)
    for stream in replay_as_stream(workspace["point_upserts"]):
        vectors.apply_point_writes(stream, collection, workspace.location("checkpoint"))
    return collection.points().selectExpr(
        "id AS point_id", "upsert_id", "vector", "payload", "n_writes"
    )


def embed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process queued embedding requests exactly once and return one row per text."""
    workspace = Workspace(spark, data_dir)
    for stream in replay_as_stream(workspace["embed_requests"]):
        responses = vectors.serve_requests(
            stream,
            workspace.location("answers"),
            ENCODER,
            workspace.location("checkpoint"),
        )
    return responses.read()


def question_search(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the `k` most similar current tickets for each incoming question."""
    workspace = Workspace(spark, data_dir)
    tickets = stage(
        current_ticket_vectors(workspace["ticket_snapshots"], keep=["texto"]), "tickets"
    ).rows
    ranking = Ranking(k, ["custom_id"])
    for stream in replay_as_stream(workspace["search_questions"]):
        answers = vectors.answer_questions(
            stream,
            tickets,
            ranking,
            workspace.location("answers"),
            workspace.location("checkpoint"),
        )
    return answers.read().selectExpr(
        "question_id", "rank", "custom_id", "score", "texto AS content"
    )
