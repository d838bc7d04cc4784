"""Download target selection, page fetching and link crawling."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.backends.http import OK
from acervo.backends.transports import Transport
from acervo.functions import paths
from acervo.functions.markup import extract_absolute_links
from acervo.operators.numbering import number_rows
from acervo.operators.pages import LINK_ORDER, extract_article_links
from acervo.operators.relational import (
    first_per_key,
    skew_safe_join,
    repartition_small_input,
)
from acervo.storage.scratch import stage

MAX_ATTEMPTS = 5
MAX_DOWNLOADS = 10
NO_CAP = 0
LEVELS_PER_PLAN = 16


def fetch_pages(
    addresses: DataFrame, transport: Transport, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Download each row's unique `url`, adding `fetched, attempts, status, html, error`.

    Only status 200 is a success; everything else is retried. Failed rows are retained, with the
    status of the last request and null `html`.
    """
    is_success = F.col("status").eqNullSafe(OK)
    return transport.request(addresses, max_attempts).select(
        *addresses.columns,
        is_success.alias("fetched"),
        F.col("attempt").alias("attempts"),
        "status",
        F.when(is_success, F.coalesce("body", F.lit(""))).alias("html"),
        "error",
    )


def visit_portals(
    portals: DataFrame, transport: Transport, start_id: int = 0
) -> DataFrame:
    """Request each portal's `url` once and return index pages numbered from `start_id`."""
    visits = fetch_pages(portals.select("url").distinct(), transport, max_attempts=1)
    pages = visits.select(
        "url", F.current_timestamp().alias("fetched_at"), "status", "html"
    )
    numbered = number_rows(stage(pages, "portals").rows, ["url"], "index_id")
    return numbered.withColumn("index_id", F.col("index_id") + start_id)


def portal_backlog(visits: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add per-visit counts of menu items (`n_items`) and pages not in `bronze` (`n_pending`)."""
    links = extract_article_links(visits.select("index_id", "status", "html"))
    targets = links.groupBy(
        "index_id", paths.bronze_path("link").alias("blob_path")
    ).count()
    stored_paths = bronze.select("blob_path", F.lit(True).alias("stored"))
    is_pending = F.isnotnull("blob_path") & F.isnull("stored")
    counts = (
        skew_safe_join(targets, stored_paths, "blob_path")
        .groupBy("index_id")
        .agg(F.sum("count").alias("n_items"), F.count_if(is_pending).alias("n_pending"))
    )
    return visits.join(counts, "index_id", "left").fillna(
        {"n_items": 0, "n_pending": 0}
    )


def download_targets(links: DataFrame) -> DataFrame:
    """Deduplicate links by bronze `blob_path`, keeping the first link as `url`.

    `n_links` counts the menu items per path. Items without a link are grouped under a null path.
    """
    candidates = links.select(
        paths.bronze_path("link").alias("blob_path"),
        F.col("link").alias("url"),
        *LINK_ORDER,
    )
    return first_per_key(candidates, ["blob_path"], LINK_ORDER, n_links=F.count("*"))


def limit_download_targets(
    targets: DataFrame,
    n: int = MAX_DOWNLOADS,
    order_by: Sequence[str] = tuple(LINK_ORDER),
) -> DataFrame:
    """Return the first `n` targets, in menu order by default, or all of them if `n <= 0`."""
    return targets.orderBy(*order_by).limit(n) if n > 0 else targets


def missing_targets(targets: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the targets with a non-null `blob_path` that is not in `bronze`."""
    valid_targets = targets.where(F.isnotnull("blob_path"))
    return valid_targets.join(bronze.select("blob_path"), "blob_path", "left_anti")


def select_next_downloads(pending: DataFrame, failures: DataFrame, n: int) -> DataFrame:
    """Select the next `n` pending targets to download, or all of them if `n <= 0`.

    Unattempted targets come first, then those that failed least recently. This prevents dead links
    from exhausting the limit on every run, so repeated runs reach every page.
    """
    if n <= NO_CAP:
        return pending
    queue = pending.join(failures.select("blob_path", "failed_at"), "blob_path", "left")
    return limit_download_targets(queue, n, ["failed_at", *LINK_ORDER]).drop(
        "failed_at"
    )


def fetch_health_by_host(downloads: DataFrame) -> DataFrame:
    """Compute URL counts, request counts and the fetch success rate for each host."""
    host_stats = downloads.groupBy(paths.host("url").alias("host")).agg(
        F.count("*").alias("n_urls"),
        F.count_if("fetched").alias("n_fetched"),
        F.count_if(F.col("fetched") & (F.col("attempts") == 1)).alias("n_first_try"),
        F.sum("attempts").alias("n_requests"),
    )
    return host_stats.withColumn("success_rate", F.col("n_fetched") / F.col("n_urls"))


def read_links(addresses: DataFrame, transport: Transport) -> DataFrame:
    """Download each `url`, adding a `fetched` flag and the absolute `links` on its page."""
    pages = repartition_small_input(fetch_pages(addresses, transport), "url")
    return pages.select(
        *addresses.columns, "fetched", extract_absolute_links("html").alias("links")
    )


def look_up_links(addresses: DataFrame, known: DataFrame) -> DataFrame:
    """Look up each `url` in stored `read_links` output. URLs not in `known` count as failed."""
    matched = known.join(addresses.select("url"), "url", "left_semi")
    return addresses.join(matched, "url", "left").fillna({"fetched": False})


def dead_links(pages: DataFrame, transport: Transport) -> DataFrame:
    """Find URLs linked from stored pages that cannot be fetched, deduplicating before fetching."""
    linked_urls = (
        repartition_small_input(pages, "blob_path")
        .select("blob_path", F.explode(extract_absolute_links("html")).alias("url"))
        .groupBy("url")
        .agg(F.count("*").alias("n_pages"), F.min("blob_path").alias("first_page"))
    )
    return (
        fetch_pages(linked_urls, transport)
        .where("NOT fetched")
        .select(*linked_urls.columns, "status")
    )


def follow_links(
    seeds: DataFrame, get_links: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Crawl breadth-first from each seed `url` until no new URLs are found.

    `get_links` is `read_links` or `look_up_links`. Returns `url, depth, parent, fetched`, where
    `parent` is the minimum referring URL in the previous level. Each level is staged, so executor
    loss never recomputes an earlier level. The few links in later levels are broadcast to avoid
    reshuffling the visited set.
    """
    frontier = (
        seeds.select("url").distinct().withColumn("parent", F.lit(None).cast("string"))
    )
    visited, depth = None, 0
    while True:
        results = get_links(
            frontier.select("url", F.lit(depth).alias("depth"), "parent")
        )
        level = stage(results, "crawl-level", links=F.sum(F.array_size("links")))
        level_urls = level.rows.drop("links")
        visited = level_urls if visited is None else visited.unionByName(level_urls)
        if not level.metrics["links"]:
            return visited
        depth += 1
        if depth % LEVELS_PER_PLAN == 0:
            visited = stage(visited, "crawl-reached").rows
        links = level.rows.select(
            F.col("url").alias("parent"), F.explode("links").alias("url")
        )
        candidates = stage(
            links.groupBy("url").agg(F.min("parent").alias("parent")), "linked"
        ).rows
        already_visited = visited.select("url").join(
            candidates.select("url"), "url", "left_semi"
        )
        frontier = candidates.join(already_visited, "url", "left_anti")
