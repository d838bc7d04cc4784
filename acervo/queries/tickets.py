"""Queries that transform ticket summary files into passages and snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.backends.encoders import HashingEncoder
from acervo.operators import profile, tickets
from acervo.operators.relational import repartition_small_input
from acervo.plans import tickets as jobs
from acervo.queries.workspace import Workspace
from acervo.schemas import TICKET_DIM
from acervo.sources import files

RUN_EPOCH_SECONDS = 1_750_000_000
ENCODER = HashingEncoder(TICKET_DIM)


def scan_ticket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tickets as files, then read back each JSON file's text and top-level keys."""
    workspace = Workspace(spark, data_dir)
    blobs = workspace["ticket_files"].selectExpr(
        "source_file AS blob_path", "raw_json AS content"
    )
    files.export_files(
        repartition_small_input(blobs), workspace.location("tickets"), flat=True
    )
    parsed = tickets.parse_envelopes(
        files.scan_json_documents(spark, workspace.location("tickets"))
    )
    top_keys = F.sort_array(F.map_keys(tickets.top_level_entries())).alias("top_keys")
    return parsed.select("source_file", "raw_json", "custom_id", top_keys)


def parse_ticket_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five summary fields from each result file's first tool call."""
    return _load_tickets(spark, data_dir).select(
        "source_file", "parsed", *tickets.FIELDS
    )


def render_ticket_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's rendered passage, or null if its summary is incomplete."""
    return _load_tickets(spark, data_dir).select("source_file", "texto")


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passage count, missing count and mean length for the current ticket files."""
    return profile.text_length_stats(_load_tickets(spark, data_dir), "texto")


def quarantine_bad_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine files that produce no passage, recording the rejection reason."""
    workspace = Workspace(spark, data_dir)
    result = jobs.quarantine_bad_tickets(
        workspace["ticket_files"], workspace.location("gold")
    )
    return result.rows.drop("raw_json")


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ticket resolution statuses by week."""
    return tickets.status_summary(_load_tickets(spark, data_dir))


def token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate LLM token usage by day and model, including tokens wasted on invalid summaries."""
    return tickets.token_usage(_load_tickets(spark, data_dir))


def gold_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and embed every file, save a new snapshot and return the stored rows."""
    workspace = Workspace(spark, data_dir)
    result = jobs.gold_snapshot(
        workspace["ticket_files"],
        workspace.location("gold"),
        ENCODER,
        RUN_EPOCH_SECONDS,
    )
    return result.rows.select(
        "snapshot_ts", "source_file", "custom_id", "texto", "embeddings"
    )


def incremental_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a new snapshot, encoding only the files that are new or changed."""
    workspace = Workspace(spark, data_dir)
    result = jobs.incremental_snapshot(
        workspace["ticket_files"],
        workspace.seed_snapshots(),
        ENCODER,
        RUN_EPOCH_SECONDS,
    )
    return result.rows.select("source_file", "action", "texto", "embeddings")


def _load_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets.read_tickets(Workspace(spark, data_dir)["ticket_files"])
