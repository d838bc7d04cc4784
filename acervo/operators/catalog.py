"""Portal listings, link change detection, and article coverage across layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions import paths
from acervo.functions.model_io import LEGISLATION
from acervo.operators.incremental import html_pages
from acervo.operators.ledger import latest_ledger_entries
from acervo.operators.numbering import pair_with_previous
from acervo.operators.pages import LINK_ORDER, listed_links, successful_visits
from acervo.operators.relational import first_per_key, skew_safe_join
from acervo.storage.scratch import stage


def latest_successful_visits(index_pages: DataFrame) -> DataFrame:
    """Return the `index_id` of each portal's latest successful visit."""
    latest_id = F.max_by("index_id", F.struct("fetched_at", "index_id")).alias(
        "index_id"
    )
    return (
        successful_visits(index_pages).groupBy("url").agg(latest_id).select("index_id")
    )


def slug_collisions(index_pages: DataFrame) -> DataFrame:
    """Find links that share a slug. Only the link flagged `kept` ever has its page stored."""
    listings = listed_links(index_pages).select("link", *LINK_ORDER)
    first_listings = first_per_key(listings, ["link"], LINK_ORDER).withColumn(
        "slug", paths.slug("link")
    )
    links = stage(first_listings, "links").rows
    slug_stats = links.groupBy("slug").agg(
        F.count("*").alias("n_links"), F.min(F.struct(*LINK_ORDER)).alias("first_place")
    )
    is_first = F.struct(*LINK_ORDER) == F.col("first_place")
    collisions = skew_safe_join(links, slug_stats.where("n_links > 1"), "slug", "inner")
    return collisions.select("link", "slug", "n_links", is_first.alias("kept"))


def link_changes(index_pages: DataFrame) -> DataFrame:
    """Detect links added, removed, moved or renamed between consecutive visits to a portal.

    Each page is parsed once and its links are used in two comparisons: as the `after` snapshot
    for their own visit and as the `before` snapshot for the next one.
    """
    visits = successful_visits(index_pages).select("url", "fetched_at", "index_id")
    snapshots = pair_with_previous(visits, ["url"], ["fetched_at", "index_id"]).select(
        "index_id",
        F.col("url").alias("portal"),
        F.explode(F.array("previous.index_id", "index_id")).alias("page_id"),
    )
    links = listed_links(index_pages).select(
        F.col("index_id").alias("page_id"),
        "link",
        F.struct(
            "pos", F.struct("main_cat", "sub_cat").alias("section"), "title"
        ).alias("entry"),
    )
    is_after = F.col("page_id") == F.col("index_id")
    comparisons = (
        links.join(snapshots, "page_id")
        .groupBy("index_id", "link", "portal")
        .agg(
            F.min(F.when(~is_after, F.col("entry"))).alias("before"),
            F.min(F.when(is_after, F.col("entry"))).alias("after"),
        )
    )
    change_type = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("after"), "removed")
        .when(~F.equal_null("before.section", "after.section"), "moved")
        .when(~F.equal_null("before.title", "after.title"), "renamed")
    )
    changes = comparisons.select(
        "index_id", "link", "portal", change_type.alias("change")
    )
    return changes.where(F.isnotnull("change"))


def orphan_pages(index_pages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Find stored pages that no portal currently lists, with the time each was last listed."""
    latest_visits = latest_successful_visits(index_pages).withColumn(
        "is_current", F.lit(True)
    )
    listings = (
        listed_links(index_pages)
        .join(latest_visits, "index_id", "left")
        .groupBy(paths.bronze_path("link").alias("blob_path"))
        .agg(
            F.max("fetched_at").alias("last_listed_at"),
            F.max("is_current").alias("is_current"),
        )
    )
    pages = html_pages(bronze).join(listings, "blob_path", "left")
    return pages.where(F.isnull("is_current")).select(
        "blob_path", "updated_at", "last_listed_at"
    )


def article_catalog(
    index_pages: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
    ledger: DataFrame,
    warehouse: DataFrame,
) -> DataFrame:
    """Return one row per portal and current link, with its label and per-layer presence flags."""
    latest_pages = index_pages.join(
        latest_successful_visits(index_pages), "index_id", "left_semi"
    )
    links = listed_links(latest_pages).select(
        F.col("url").alias("portal"), "link", "pos", "main_cat", "sub_cat", "title"
    )
    articles = first_per_key(links, ["portal", "link"], ["pos"]).drop("pos")
    progress = _progress_by_slug(bronze, silver, ledger, warehouse)
    flags = ("in_bronze", "in_silver", "in_warehouse")
    return skew_safe_join(
        articles.withColumn("slug", paths.slug("link")), progress, "slug"
    ).select(
        *articles.columns,
        *(F.coalesce(flag, F.lit(False)).alias(flag) for flag in flags),
        "classification",
    )


def coverage_by_category(catalog: DataFrame) -> DataFrame:
    """Count catalog rows by subcategory, by category and overall."""
    conditions = {
        "n_articles": F.lit(True),
        "n_bronze": F.col("in_bronze"),
        "n_silver": F.col("in_silver"),
        "n_warehouse": F.col("in_warehouse"),
        "n_legislacao": F.col("classification") == LEGISLATION,
    }
    level = F.get(F.lit(["sub", "main", "all"]), F.bit_count(F.grouping_id()))
    counts = catalog.rollup("main_cat", "sub_cat").agg(
        level.alias("level"),
        *(F.count_if(cond).alias(name) for name, cond in conditions.items()),
    )
    # A rollup of empty input has no grand total row, so union in a placeholder.
    placeholder = catalog.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("level")
    )
    return (
        counts.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("level", "main_cat", "sub_cat")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in conditions))
    )


def _progress_by_slug(
    bronze: DataFrame, silver: DataFrame, ledger: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Aggregate layer flags and labels by each path's slug, so one join covers all four tables."""

    def extract_slugs(
        df: DataFrame, path_col: str, pattern: str, layer: str, *extra_cols: str
    ) -> DataFrame:
        anchored = rf"\A{pattern}\z"
        slug = F.regexp_extract(path_col, anchored, 1).alias("slug")
        return df.where(F.col(path_col).rlike(anchored)).select(
            slug, F.lit(layer).alias("layer"), *extra_cols
        )

    stored_slugs = (
        extract_slugs(bronze, "blob_path", r"bronze/([^/]*)/\1\.html", "bronze")
        .union(extract_slugs(silver, "blob_path", r"silver/([^/]*)\.txt", "silver"))
        .union(
            extract_slugs(warehouse, "blob_path", r"silver/([^/]*)\.txt", "warehouse")
        )
    )
    labels = extract_slugs(
        latest_ledger_entries(ledger),
        "file_name",
        r"([^/]*)\.txt",
        "ledger",
        "classification",
    )
    layers = ("bronze", "silver", "warehouse")
    flags = [
        F.bool_or(F.col("layer") == layer).alias(f"in_{layer}") for layer in layers
    ]
    return (
        stored_slugs.unionByName(labels, allowMissingColumns=True)
        .groupBy("slug")
        .agg(*flags, F.max("classification").alias("classification"))
    )
