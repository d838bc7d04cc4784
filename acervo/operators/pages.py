"""Link and article text extraction from DataFrames of HTML pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.backends.http import OK
from acervo.functions import markup, paths
from acervo.functions.markup import Selector
from acervo.operators.relational import repartition_small_input

LINK_ORDER = ["index_id", "pos"]


def successful_visits(index_pages: DataFrame) -> DataFrame:
    """Filter to visits with status 200. Error pages are excluded even if they contain a menu."""
    return index_pages.where(F.col("status") == OK)


def extract_article_links(
    index_pages: DataFrame, selector: Selector = markup.MENU_ITEM
) -> DataFrame:
    """Extract `pos, main_cat, sub_cat, title, link`, one row per menu item and successful visit.

    The visit's columns are kept, except for `html`. Nothing is trimmed, resolved or deduplicated.
    """
    pages = repartition_small_input(successful_visits(index_pages))
    items = pages.select(
        "*",
        F.posexplode(markup.extract_menu_items("html", selector)).alias("pos", "_item"),
    )
    return items.select(*pages.drop("html").columns, "pos", "_item.*")


def listed_links(index_pages: DataFrame) -> DataFrame:
    """Return the menu items with a non-null link."""
    return extract_article_links(index_pages).where(F.isnotnull("link"))


def distinct_links(index_pages: DataFrame) -> DataFrame:
    """Return one row per visit and `link`, deduplicating before the explode to avoid a shuffle."""
    links = F.array_distinct(F.array_compact(markup.extract_menu_items("html")["link"]))
    return (
        repartition_small_input(successful_visits(index_pages))
        .withColumn("link", F.explode(links))
        .drop("html")
    )


def extract_article_text(
    pages: DataFrame,
    container: Selector = markup.ARTICLE,
    exclude: Selector = markup.RATING_BOX,
) -> DataFrame:
    """Replace `html` with the article's `text`, which is empty if the page has no article."""
    text = markup.article_text("html", container, exclude)
    return repartition_small_input(pages).withColumn("text", text).drop("html")


def derive_layer_keys(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the `slug`, `bronze_path` and `silver_path` derived from each URL."""
    return df.withColumns(
        {
            "slug": paths.slug(url_col),
            "bronze_path": paths.bronze_path(url_col),
            "silver_path": paths.silver_path(url_col),
        }
    )
