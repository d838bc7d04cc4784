"""Crawl the portals' index pages into raw pages (bronze) and extract article text (silver)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.backends.http import OK
from acervo.backends.transports import Transport
from acervo.functions import markup, paths
from acervo.operators.crawl import (
    NO_CAP,
    download_targets,
    fetch_pages,
    missing_targets,
    select_next_downloads,
    portal_backlog,
    visit_portals,
)
from acervo.operators.incremental import (
    extraction_candidates,
    stale_texts,
    skip_existing_outputs,
)
from acervo.operators.pages import extract_article_links, extract_article_text
from acervo.operators.relational import repartition_small_input
from acervo.plans.outcome import Outcome, finish_job
from acervo.storage import layers
from acervo.storage.scratch import Written, stage


def record_visits(
    portals: DataFrame, visits_path: str, bronze_path: str, transport: Transport
) -> Outcome:
    """Fetch each portal's index page once and append the visits to the crawl's input table.

    A failed visit is stored with its status and no page, and does not affect other portals. Returns
    this run's visits, each with its `n_items` and its `n_pending` pages still to download.
    """
    spark = portals.sparkSession
    visits_table = layers.index_pages(spark, visits_path)
    next_id = visits_table.read().agg(F.zeroifnull(F.max("index_id") + 1)).first()[0]
    visits = visits_table.append(visit_portals(portals, transport, next_id))
    return finish_job(
        "visit portals",
        portal_backlog(visits.rows, layers.bronze_layer(spark, bronze_path).read()),
        portals=visits.count,
        failed=visits.rows.where(~F.col("status").eqNullSafe(OK)).count(),
    )


def crawl_to_bronze(
    index_pages: DataFrame,
    bronze_path: str,
    transport: Transport,
    max_downloads: int = NO_CAP,
) -> Outcome:
    """Download the listed pages missing from the bronze layer, and record any failures.

    Returns each listed page's `outcome`: 'exists', 'stored', 'failed', or 'deferred' for a page
    beyond `max_downloads`, which is left for a later run. A limit of zero or less means unlimited.
    """
    spark = index_pages.sparkSession
    bronze = layers.bronze_layer(spark, bronze_path)
    existing_paths = bronze.read().select("blob_path")
    failed_visits = index_pages.where(~F.col("status").eqNullSafe(OK)).drop("html")
    links = extract_article_links(index_pages)
    targets = stage(
        download_targets(links), "targets", links=F.zeroifnull(F.sum("n_links"))
    )
    missing = stage(missing_targets(targets.rows, existing_paths), "missing")
    failures_table = layers.failed_downloads(spark, bronze_path)
    to_fetch = select_next_downloads(
        missing.rows, failures_table.read(), max_downloads
    ).select("blob_path", "url")
    attempted = stage(
        fetch_pages(to_fetch, transport), "downloads", fetched=F.count_if("fetched")
    )
    downloads = attempted.rows
    stored = Written.nothing(attempted.rows)
    failures = downloads.where(~F.col("fetched")).withColumn(
        "failed_at", F.current_timestamp()
    )
    failed = failures_table.upsert(failures)
    if attempted.metrics["fetched"]:
        stored = layers.sink_layer_blobs(
            downloads.where("fetched"), bronze, layers.HTML_TYPE
        )

    outcome = (
        F.when(F.col("exists"), "exists")
        .when(F.isnull("fetched"), "deferred")
        .when(F.col("fetched"), "stored")
        .otherwise("failed")
    )
    outcomes = (
        targets.rows.where(F.isnotnull("blob_path"))
        .join(existing_paths.withColumn("exists", F.lit(True)), "blob_path", "left")
        .join(downloads.drop("url"), "blob_path", "left")
        .withColumns({"outcome": outcome, "attempts": F.zeroifnull("attempts")})
    )
    return finish_job(
        "crawl",
        outcomes.select("blob_path", "url", "outcome", "attempts", "html"),
        bad_index_pages=layers.failed_visits(spark, bronze_path)
        .replace(failed_visits)
        .count,
        links=targets.metrics["links"],
        stored=stored.count,
        failed=failed.count,
        deferred=missing.count - attempted.count,
    )


def bronze_to_silver(
    spark: SparkSession, bronze_path: str, silver_path: str
) -> Outcome:
    """Extract the article text of every bronze page that has no silver blob yet.

    Pending pages are selected by path alone, so only those pages are parsed.
    """
    pages = layers.bronze_layer(spark, bronze_path).read()
    silver = layers.silver_layer(spark, silver_path)
    candidates = extraction_candidates(pages).select("blob_path", "source_path")
    pending = stage(
        skip_existing_outputs(candidates, silver.read(), ["source_path"]), "sources"
    )
    if pending.count:
        written = layers.sink_layer_blobs(
            _extract_silver_rows(pending.rows, pages), silver, layers.TEXT_TYPE
        )
    else:
        written = Written.nothing(silver.read())
    return finish_job(
        "extract", layers.extracted_texts(written.rows), extracted=written.count
    )


def refresh_stale_texts(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    run_ts: datetime | None = None,
) -> Outcome:
    """Re-extract the pages that are newer than their text, and upsert the texts that changed.

    Regular extraction never reprocesses a page, so this is how a refreshed page reaches the silver
    layer. `EnrichmentJob.refresh_edited` then propagates it to the warehouse.
    """
    pages = layers.bronze_layer(spark, bronze_path).read()
    silver = layers.silver_layer(spark, silver_path)
    existing = silver.read()
    texts = _extract_silver_rows(
        stage(stale_texts(pages, existing), "sources").rows, pages
    )
    joined = texts.join(
        existing.selectExpr("blob_path", "content AS old_content"), "blob_path"
    )
    changed = joined.where(~F.equal_null("content", "old_content"))
    replaced = silver.upsert(
        layers.with_blob_metadata(changed, layers.TEXT_TYPE, run_ts)
    )
    return finish_job(
        "refresh texts", layers.extracted_texts(replaced.rows), replaced=replaced.count
    )


def ingest_to_silver(
    index_pages: DataFrame,
    bronze_path: str,
    silver_path: str,
    transport: Transport,
    max_downloads: int = NO_CAP,
) -> Outcome:
    """Crawl, extract and return the new texts, with a `url` for pages fetched in this run."""
    crawled = crawl_to_bronze(index_pages, bronze_path, transport, max_downloads)
    extracted = bronze_to_silver(index_pages.sparkSession, bronze_path, silver_path)
    fetched = crawled.rows.where("outcome = 'stored'").selectExpr(
        "blob_path AS source_path", "url"
    )
    texts = extracted.rows.join(fetched, "source_path", "left")
    return Outcome(
        texts.select("blob_path", "source_path", "url", "text"),
        crawled.report | extracted.report,
    )


def refresh_changed_pages(
    urls: DataFrame,
    bronze_path: str,
    transport: Transport,
    run_ts: datetime | None = None,
) -> Outcome:
    """Refetch the stored pages listed in `urls`, and upsert those whose article text changed.

    A page is left unchanged if the fetch fails or the response has no article text.
    """
    bronze = layers.bronze_layer(urls.sparkSession, bronze_path)
    existing = bronze.read().selectExpr("blob_path", "html AS old_html")
    to_fetch = (
        urls.groupBy(paths.bronze_path("url").alias("blob_path"))
        .agg(F.min("url").alias("url"))
        .join(existing, "blob_path", "left_semi")
    )
    fetched = fetch_pages(to_fetch, transport).join(existing, "blob_path")
    with_texts = repartition_small_input(fetched, "blob_path").withColumns(
        {
            "old_text": markup.article_text("old_html"),
            "new_text": markup.article_text("html"),
        }
    )
    has_text = F.col("new_text") != ""
    is_changed = has_text & (F.col("new_text") != F.col("old_text"))
    outcomes = with_texts.select(
        "blob_path",
        "url",
        F.when(is_changed, "replaced")
        .when(has_text, "unchanged")
        .otherwise("failed")
        .alias("outcome"),
        F.when(is_changed, F.col("new_text"))
        .otherwise(F.col("old_text"))
        .alias("text"),
        F.when(is_changed, F.col("html")).alias("html"),
    )
    staged = stage(outcomes, "refetched").rows
    changed = staged.where(F.isnotnull("html"))
    replaced = bronze.upsert(
        layers.with_blob_metadata(changed, layers.HTML_TYPE, run_ts)
    )
    return finish_job("refresh pages", staged.drop("html"), replaced=replaced.count)


def _extract_silver_rows(selected: DataFrame, pages: DataFrame) -> DataFrame:
    """Build silver rows for the selected `blob_path, source_path` pairs.

    `source_updated_at` is null so that streaming writes do not overwrite them.
    """
    sources = selected.join(
        pages.selectExpr("blob_path AS source_path", "html"), "source_path"
    )
    texts = extract_article_text(sources).withColumn(
        "content", F.col("text").cast("binary")
    )
    return texts.withColumn("source_updated_at", F.lit(None).cast("timestamp"))
