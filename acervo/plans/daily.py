"""Scheduled jobs of the help-centre pipeline: one for new articles, one for changed ones."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.backends.transports import Transport
from acervo.operators.crawl import NO_CAP
from acervo.plans.enrichment import EnrichmentJob
from acervo.plans.ingest import (
    ingest_to_silver,
    refresh_changed_pages,
    refresh_stale_texts,
)
from acervo.plans.outcome import Outcome, finish_job
from acervo.storage.layers import silver_layer


def daily_refresh(
    index_pages: DataFrame,
    bronze_path: str,
    silver_path: str,
    transport: Transport,
    enrichment: EnrichmentJob,
    max_downloads: int = NO_CAP,
) -> Outcome:
    """Crawl, extract and enrich all new articles.

    Each stage reads the persisted output of the previous one, so a failure stops the downstream
    stages and a retry resumes from there. Returns the new warehouse rows with their `origin`:
    'crawled' or 'extracted' in this run, or 'waiting' if already in the silver layer.
    """
    ingested = ingest_to_silver(
        index_pages, bronze_path, silver_path, transport, max_downloads
    )
    enriched = enrichment.run(
        silver_layer(index_pages.sparkSession, silver_path).read()
    )
    origin = (
        F.when(F.isnotnull("url"), "crawled").otherwise("extracted").alias("origin")
    )
    with_origin = enriched.rows.join(
        ingested.rows.select("blob_path", origin), "blob_path", "left"
    )
    return Outcome(
        with_origin.fillna({"origin": "waiting"}), ingested.report | enriched.report
    )


def update_changed_articles(
    urls: DataFrame,
    bronze_path: str,
    silver_path: str,
    transport: Transport,
    enrichment: EnrichmentJob,
    run_ts: datetime | None = None,
) -> Outcome:
    """Refetch the stored pages listed in `urls` and propagate changes to the warehouse.

    All writes are timestamped with `run_ts`. Each stage finds its work by comparing timestamps in
    the stored tables, so an interrupted run is completed by the next. Returns the new warehouse
    rows with their `origin`: 'downloaded' if this run replaced both page and text, 'extracted'
    if only the text, and 'edited' if the text had been changed before.
    """
    spark = urls.sparkSession
    run_ts = run_ts or datetime.now(UTC)
    pages = refresh_changed_pages(urls, bronze_path, transport, run_ts)
    texts = refresh_stale_texts(spark, bronze_path, silver_path, run_ts)
    enriched = enrichment.refresh_edited(
        silver_layer(spark, silver_path).read(), run_ts
    )

    replaced = pages.rows.where("outcome = 'replaced'")
    new_pages = replaced.selectExpr("blob_path AS source_path", "url")
    origin = (
        F.when(F.isnotnull("url"), "downloaded").otherwise("extracted").alias("origin")
    )
    origins = texts.rows.join(new_pages, "source_path", "left").select(
        "blob_path", origin
    )
    return finish_job(
        "update changed articles",
        enriched.rows.join(origins, "blob_path", "left").fillna({"origin": "edited"}),
        pages=pages.report["replaced"],
        texts=texts.report["replaced"],
        documents=enriched.report["written"],
    )
