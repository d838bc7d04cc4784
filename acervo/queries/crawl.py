"""Queries that discover, download and catalogue help-centre pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.backends.transports import RecordedTransport
from acervo.operators import catalog, crawl, incremental, pages
from acervo.operators.crawl import NO_CAP
from acervo.operators.numbering import rank_rows
from acervo.plans import ingest
from acervo.queries.workspace import Workspace
from acervo.storage.scratch import stage


def visit_portals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download and store each portal's index page, counting its items and pending pages."""
    ws = Workspace(spark, data_dir)
    portals = ws["index_pages"].select("url").union(ws["portal_replies"].select("url"))
    transport = RecordedTransport(ws["portal_replies"])
    visits = ingest.record_visits(
        portals, ws.seed_visits(), ws.seed_bronze(), transport
    ).rows
    return visits.selectExpr("url AS portal", "status", "html", "n_items", "n_pending")


def crawl_to_bronze(
    spark: SparkSession, data_dir: str, max_downloads: int = NO_CAP
) -> DataFrame:
    """Download listed pages missing from bronze and return one row per page with its outcome."""
    ws = Workspace(spark, data_dir)
    return ingest.crawl_to_bronze(
        ws["index_pages"], ws.seed_bronze(), ws.web(), max_downloads
    ).rows


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text from bronze pages missing from silver and return the new silver rows."""
    ws = Workspace(spark, data_dir)
    return ingest.bronze_to_silver(spark, ws.seed_bronze(), ws.seed_silver()).rows


def ingest_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl and extract in one run and return the new silver rows."""
    ws = Workspace(spark, data_dir)
    bronze_path = ws.seed_bronze()
    silver_path = ws.seed_silver()
    return ingest.ingest_to_silver(
        ws["index_pages"], bronze_path, silver_path, ws.web()
    ).rows


def refresh_changed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-download bronze pages and replace those whose article has changed."""
    ws = Workspace(spark, data_dir)
    urls = ws["fetch_replies"].select("url")
    return ingest.refresh_changed_pages(urls, ws.seed_bronze(), ws.web()).rows


def follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow links from the listed articles to discover articles that no portal lists."""
    ws = Workspace(spark, data_dir)
    seeds = pages.distinct_links(ws["index_pages"]).select(F.col("link").alias("url"))
    # Each request scans all recorded responses, so read the pages once for all crawl depths.
    known_links = stage(crawl.read_links(_distinct_urls(ws), ws.web()), "links").rows
    return crawl.follow_links(seeds, partial(crawl.look_up_links, known=known_links))


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs linked from bronze pages that fail to download, so editors can fix them."""
    ws = Workspace(spark, data_dir)
    return crawl.dead_links(incremental.html_pages(ws["bronze_blobs"]), ws.web())


def refresh_stale_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace silver texts whose bronze page is newer and has different content."""
    ws = Workspace(spark, data_dir)
    return ingest.refresh_stale_texts(spark, ws.seed_bronze(), ws.seed_silver()).rows


def extract_article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each menu item from the index pages, with its category, subcategory and title."""
    links = pages.extract_article_links(Workspace(spark, data_dir)["index_pages"])
    return links.select("index_id", "pos", "main_cat", "sub_cat", "title", "link")


def extract_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each bronze page as plain text."""
    bronze_pages = incremental.html_pages(Workspace(spark, data_dir)["bronze_blobs"])
    return pages.extract_article_text(bronze_pages.select("blob_path", "html"))


def derive_layer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the slug, bronze path and silver path for each URL."""
    return pages.derive_layer_keys(_distinct_urls(Workspace(spark, data_dir)))


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download every known URL with up to five attempts, keeping a row for each failed URL."""
    ws = Workspace(spark, data_dir)
    return crawl.fetch_pages(_distinct_urls(ws), ws.web()).drop("error")


def fetch_health_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful downloads and total requests per host."""
    return crawl.fetch_health_by_host(fetch_pages(spark, data_dir))


def limit_downloads(
    spark: SparkSession, data_dir: str, n: int = crawl.MAX_DOWNLOADS
) -> DataFrame:
    """Return the next `n` pages the crawl would download, or all of them if `n <= 0`."""
    ws = Workspace(spark, data_dir)
    targets = crawl.download_targets(pages.listed_links(ws["index_pages"]))
    missing = crawl.missing_targets(targets, ws["bronze_blobs"])
    return rank_rows(missing, pages.LINK_ORDER, n).select(
        "rank", *pages.LINK_ORDER, "url", "blob_path"
    )


def skip_existing_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages pending extraction without reading their content."""
    ws = Workspace(spark, data_dir)
    candidates = incremental.extraction_candidates(ws["bronze_blobs"]).drop("html")
    return incremental.skip_existing_outputs(
        candidates, ws["silver_blobs"], ["source_path"]
    )


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct links whose storage keys collide, meaning only one of their pages is stored."""
    return catalog.slug_collisions(Workspace(spark, data_dir)["index_pages"])


def index_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles added, removed, moved or renamed between consecutive crawls of a portal."""
    return catalog.link_changes(Workspace(spark, data_dir)["index_pages"])


def orphan_bronze_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze pages that are no longer listed on any portal."""
    ws = Workspace(spark, data_dir)
    return catalog.orphan_pages(ws["index_pages"], ws["bronze_blobs"])


def article_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently listed articles with their label and the layers that contain them."""
    ws = Workspace(spark, data_dir)
    return catalog.article_catalog(
        ws["index_pages"],
        ws["bronze_blobs"],
        ws["silver_blobs"],
        ws["control_ledger"],
        ws["warehouse_rows"],
    )


def coverage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed articles stored, extracted, loaded and labelled as legislation, per category."""
    return catalog.coverage_by_category(article_catalog(spark, data_dir))


def _distinct_urls(ws: Workspace) -> DataFrame:
    return ws["fetch_replies"].select("url").distinct()
