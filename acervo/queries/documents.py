"""Queries that classify and embed documents and maintain the ledger and warehouse."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.backends.encoders import HashingEncoder
from acervo.backends.models import DocumentModels
from acervo.functions.paths import TEXT_SUFFIX
from acervo.functions.text import decode_utf8_or_empty
from acervo.operators import enrich, incremental, ledger, profile, replies
from acervo.operators.relational import repartition_small_input
from acervo.operators.warehouse import decode_embeddings
from acervo.plans import daily, enrichment, upkeep
from acervo.plans.enrichment import EnrichmentJob, Publisher
from acervo.queries.workspace import Workspace
from acervo.schemas import TICKET_DIM, WAREHOUSE_ROWS
from acervo.sources import files
from acervo.storage import layers

SECOND_APPEND_FROM = datetime(2025, 4, 1, tzinfo=UTC)


def enrich_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and embed texts missing from the ledger and return the new warehouse rows."""
    ws = Workspace(spark, data_dir)
    result = enrichment.enrich_to_warehouse(
        spark,
        ws.seed_silver(),
        ws.seed_ledger(),
        ws.location("warehouse"),
        ws.recorded_models(),
    )
    return decode_embeddings(result.rows)


def enrich_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt enrichment between its two writes, resume it, rerun it and count the rows."""
    ws = Workspace(spark, data_dir)
    silver = ws["silver_blobs"]
    job_args = (spark, ws.seed_ledger(), ws.seed_warehouse(), ws.recorded_models())
    interrupted_job, resumed_job, rerun_job = (
        EnrichmentJob(*job_args) for _ in range(3)
    )
    interrupted_job.load_pending(silver)
    resumed_job.run(silver)
    rerun_job.run(silver)
    return ledger.rows_per_document(rerun_job.ledger.read(), rerun_job.warehouse.read())


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally crawl, extract, classify and embed, and return the new warehouse rows."""
    ws = Workspace(spark, data_dir)
    models = DocumentModels.stand_ins()
    job = EnrichmentJob(spark, ws.seed_ledger(), ws.location("warehouse"), models)
    result = daily.daily_refresh(
        ws["index_pages"], ws.seed_bronze(), ws.seed_silver(), ws.web(), job
    )
    return decode_embeddings(result.rows)


def update_changed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate article changes through bronze and silver; return one row per enriched document."""
    ws = Workspace(spark, data_dir)
    models = DocumentModels.stand_ins()
    job = EnrichmentJob(spark, ws.seed_ledger(), ws.seed_warehouse(), models)
    urls = ws["fetch_replies"].select("url")
    result = daily.update_changed_articles(
        urls, ws.seed_bronze(), ws.seed_silver(), ws.web(), job
    )
    return decode_embeddings(result.rows)


def backfill_missed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill documents that are marked as processed but missing from the warehouse."""
    ws = Workspace(spark, data_dir)
    return decode_embeddings(
        _build_enrichment_job(ws).backfill(ws["silver_blobs"]).rows
    )


def refresh_edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich files modified since they were processed, replacing their warehouse rows."""
    ws = Workspace(spark, data_dir)
    return decode_embeddings(
        _build_enrichment_job(ws).refresh_edited(ws["silver_blobs"]).rows
    )


def repair_fallback_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace zero and malformed warehouse vectors with those from newer successful calls."""
    ws = Workspace(spark, data_dir)
    result = upkeep.repair_fallback_vectors(ws["model_replies"], ws.seed_warehouse())
    return result.rows.select("file_name", "blob_path", "action", "embedding")


def pending_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text files pending enrichment, with their sizes in bytes."""
    ws = Workspace(spark, data_dir)
    n_bytes = F.zeroifnull(F.octet_length("content")).cast("bigint").alias("n_bytes")
    manifest = incremental.text_files(ws["silver_blobs"]).select(
        "blob_path", "file_name", n_bytes
    )
    return incremental.anti_join_processed(manifest, ws["control_ledger"]).select(
        *manifest.columns
    )


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first `n` pending files as a preview of the next run."""
    return profile.preview_rows(pending_documents(spark, data_dir), ["blob_path"], n)


def build_model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classification and embedding requests for each readable document."""
    documents = enrich.readable_documents(Workspace(spark, data_dir)["silver_blobs"])
    return enrich.build_model_requests(documents).drop("file_name", "text")


def parse_embedding_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's latest embedding response into a vector, flagging failures."""
    return replies.parse_embedding_responses(
        Workspace(spark, data_dir)["model_replies"]
    )


def parse_label_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's latest classification response into a label, flagging defaults."""
    return replies.parse_label_responses(Workspace(spark, data_dir)["model_replies"])


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct classifier answer with its normalized label."""
    return replies.count_answer_variants(Workspace(spark, data_dir)["model_replies"])


def model_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure counts and the fallback rate per day and model."""
    return replies.failure_rates(
        repartition_small_input(Workspace(spark, data_dir)["model_replies"])
    )


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each text file using recorded model responses, flagging fallback labels."""
    ws = Workspace(spark, data_dir)
    return enrich.classify_documents(
        _silver_texts(ws), ws.recorded_models().labeller
    ).drop("text")


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each text file using recorded model responses, flagging fallback vectors."""
    ws = Workspace(spark, data_dir)
    return enrich.embed_documents(
        _silver_texts(ws), ws.recorded_models().embedder
    ).drop("text")


def enrich_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and embed a plain table of texts with the stub models."""
    enriched = enrich.enrich_documents(
        _load_corpus(spark, data_dir), DocumentModels.stand_ins()
    )
    return enriched.select("doc_id", "classification", "embedding", "called")


def embed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each text in the corpus as a dense vector using the hashing encoder."""
    embedded = enrich.embed_corpus(
        _load_corpus(spark, data_dir), HashingEncoder(TICKET_DIM)
    )
    return embedded.select("doc_id", "embeddings")


def export_and_scan_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver layer as one file per blob, then list and read each text file in full."""
    root, manifest = _export_texts(Workspace(spark, data_dir))
    return files.scan_whole_text(manifest.select("blob_path", "file_name"), root)


def scan_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver layer and list the text files and their sizes without opening them."""
    return _export_texts(Workspace(spark, data_dir))[1].drop("modified_at")


def ledger_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ledger entries to a new CSV ledger in two batches and read them back unchanged."""
    ws = Workspace(spark, data_dir)
    csv_ledger = layers.control_ledger(spark, ws.location("ledger"))
    is_first_batch = (F.col("processed_at") < SECOND_APPEND_FROM).eqNullSafe(True)
    csv_ledger.append(ws["control_ledger"].where(is_first_batch))
    csv_ledger.append(ws["control_ledger"].where(~is_first_batch))
    return layers.scan_control_ledger(spark, ws.location("ledger"))


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ledger to the latest entry per file name."""
    return upkeep.compact_ledger(spark, Workspace(spark, data_dir).seed_ledger()).rows


def reconcile_ledger_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ledger and warehouse to find missing, unlogged, conflicting and duplicate loads."""
    ws = Workspace(spark, data_dir)
    return ledger.reconcile(ws["control_ledger"], ws["warehouse_rows"])


def orphan_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that are still searchable but no longer exist in the silver layer."""
    ws = Workspace(spark, data_dir)
    return incremental.orphan_documents(ws["silver_blobs"], ws["warehouse_rows"])


def sink_warehouse_append(
    spark: SparkSession, data_dir: str, connector: str = "orc"
) -> DataFrame:
    """Run enrichment with an external warehouse sink and read back the published rows."""
    ws = Workspace(spark, data_dir)
    sink_path = ws.location("outside")
    publish = partial(layers.sink_warehouse_append, path=sink_path, connector=connector)
    publish(ws["warehouse_rows"], "earlier")
    _build_enrichment_job(ws, publish).run(ws["silver_blobs"])
    return (
        spark.read.schema(WAREHOUSE_ROWS)
        .format(connector)
        .load(sink_path)
        .drop("load_id")
    )


def _build_enrichment_job(
    ws: Workspace, publish: Publisher | None = None
) -> EnrichmentJob:
    ledger_path = ws.seed_ledger()
    warehouse_path = ws.seed_warehouse()
    return EnrichmentJob(
        ws.spark, ledger_path, warehouse_path, ws.recorded_models(), publish
    )


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and repartition the corpus.

    Corpora from other tools often have one large row group, which a single task would read.
    """
    return repartition_small_input(
        Workspace(spark, data_dir)["documents"], "doc_id", up_to_bytes=1 << 30
    )


def _silver_texts(ws: Workspace) -> DataFrame:
    texts = incremental.text_files(ws["silver_blobs"])
    return texts.select("blob_path", decode_utf8_or_empty("content").alias("text"))


def _export_texts(ws: Workspace) -> tuple[str, DataFrame]:
    root = ws.location("files")
    files.export_files(repartition_small_input(ws["silver_blobs"]), root)
    return root, files.scan_file_manifest(
        ws.spark, root, prefix="silver", suffix=TEXT_SUFFIX
    )
