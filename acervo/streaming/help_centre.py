"""Streaming jobs for index pages, HTTP responses, downloaded pages and text files.

Rows can arrive days late and must still be processed, so the stateful queries set no watermark.
Their state is one small RocksDB entry per link or request.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.backends.http import OK, THROTTLED
from acervo.functions import paths
from acervo.operators.incremental import (
    anti_join_processed,
    extraction_candidates,
    text_files,
)
from acervo.operators.pages import distinct_links, extract_article_text
from acervo.operators.relational import first_per_key
from acervo.plans.enrichment import EnrichmentJob
from acervo.storage import layers
from acervo.storage.scratch import stage
from acervo.storage.table import Table, WriteId
from acervo.streaming.feeds import deduplicate_stream, run_available


def incremental_enrich(blobs: DataFrame, job: EnrichmentJob, checkpoint: str) -> None:
    """Enrich incoming text files, skipping those in the ledger when the stream first started.

    A snapshot of those file names is stored with the checkpoint. Otherwise the stream's own ledger
    entries would filter out a file with the same name in a later batch. The snapshot is semi-joined
    with each batch's file names, so a small batch is broadcast and the snapshot is not shuffled.
    """
    ledger_snapshot = Table(blobs.sparkSession, f"{checkpoint}/ledger_at_start")
    if not ledger_snapshot.version().parts:
        job.record_last_load()
        ledger_snapshot.replace(job.ledger.read().select("file_name").distinct())
    ledger_at_start = ledger_snapshot.read()

    def enrich_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        job.record_last_load()
        if not job.warehouse.version().has(write_id):
            incoming = stage(batch_df.select("blob_path", "file_name"), "arrived")
            processed = ledger_at_start.join(incoming.rows, "file_name", "left_semi")
            pending = stage(anti_join_processed(incoming.rows, processed), "pending")
            job.load(batch_df, pending, write_id)
            job.record_last_load()
            incoming.release()
            pending.release()

    run_available(text_files(blobs), checkpoint, enrich_batch)


def extract_arriving_pages(blobs: DataFrame, silver_path: str, checkpoint: str) -> None:
    """Extract article text from incoming pages and upsert it into the silver layer.

    If several pages map to one target, the earliest written is kept regardless of arrival order.
    Blobs not written by a stream have no `source_updated_at` and are never replaced.
    """
    silver = layers.silver_layer(blobs.sparkSession, silver_path)
    order_cols = ["source_updated_at", "source_path"]

    def upsert_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        existing = silver.read().select(
            "blob_path", F.struct(*order_cols).alias("stored")
        )
        is_earlier = F.isnotnull("stored.source_updated_at") & (
            F.struct(*order_cols) < F.col("stored")
        )
        earliest = first_per_key(batch_df, ["blob_path"], order_cols)
        # Inner join first so that a small batch is broadcast and the silver layer is not shuffled.
        matched = existing.join(earliest.select("blob_path"), "blob_path")
        updates = earliest.join(matched, "blob_path", "left").where(
            F.isnull("stored") | is_earlier
        )
        texts = extract_article_text(updates).withColumn(
            "content", F.col("text").cast("binary")
        )
        silver.upsert(layers.with_blob_metadata(texts, layers.TEXT_TYPE), write_id)

    run_available(extraction_candidates(blobs), checkpoint, upsert_batch)


def discover_links(index_pages: DataFrame, links_path: str, checkpoint: str) -> Table:
    """Maintain a table of all discovered links with first and last seen times and page counts."""
    links_table = Table(index_pages.sparkSession, links_path, key=["link"])
    link_stats = (
        distinct_links(index_pages)
        .groupBy("link")
        .agg(
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            F.count("*").alias("n_pages"),
        )
    )
    run_available(link_stats, checkpoint, links_table.upsert, "update")
    return links_table


def monitor_fetches(responses: DataFrame, counts_path: str, checkpoint: str) -> Table:
    """Maintain hourly response, success, throttling and connection failure counts per host."""
    counts_table = Table(
        responses.sparkSession, counts_path, key=["window_start", "host"]
    )
    hourly_counts = (
        deduplicate_stream(responses.drop("body"), ["url", "attempt"])
        .groupBy(F.window("replied_at", "1 hour"), paths.host("url").alias("host"))
        .agg(
            F.count("*").alias("n_replies"),
            F.count_if(F.col("status") == OK).alias("n_ok"),
            F.count_if(F.col("status") == THROTTLED).alias("n_throttled"),
            F.count_if(F.isnull("status")).alias("n_unreachable"),
        )
    )
    updates = hourly_counts.select(
        F.col("window.start").alias("window_start"), "*"
    ).drop("window")
    run_available(updates, checkpoint, counts_table.upsert, "update")
    return counts_table
