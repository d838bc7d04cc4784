"""Column expressions for parsing URLs and building bronze and silver storage paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from acervo.functions.columns import ColumnOrName, column

HTML_SUFFIX = ".html"
TEXT_SUFFIX = ".txt"


def slug(url: ColumnOrName) -> Column:
    """Reduce a URL to its letters, numbers, hyphens and underscores. Slugs may collide."""
    return F.regexp_replace(url, r"[^\p{L}\p{N}_-]+", "")


def bronze_path(url: ColumnOrName) -> Column:
    """Return the bronze path for a URL's raw HTML."""
    url_slug = slug(url)
    return F.concat(
        F.lit("bronze/"), url_slug, F.lit("/"), url_slug, F.lit(HTML_SUFFIX)
    )


def silver_path(url: ColumnOrName) -> Column:
    """Return the silver path for a URL's extracted text."""
    return F.concat(F.lit("silver/"), slug(url), F.lit(TEXT_SUFFIX))


def silver_target_path(page_path: ColumnOrName) -> Column:
    """Return a stored page's silver path. Identical file names in different folders collide."""
    name = file_name(page_path)
    stem = F.left(name, F.length(name) - len(HTML_SUFFIX))
    return F.concat(F.lit("silver/"), stem, F.lit(TEXT_SUFFIX))


def file_name(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", -1)


def has_suffix(path: ColumnOrName, suffix: str) -> Column:
    """Check whether the path ends with `suffix`, ignoring case."""
    return F.substring(path, -len(suffix), len(suffix)).rlike(
        f"(?i){re.escape(suffix)}"
    )


def host(url: ColumnOrName) -> Column:
    """Extract the lowercased hostname without the port; null if the URL has no scheme."""
    hostname = F.lower(F.regexp_extract(url, "://([^/?#:]*)", 1))
    return F.when(column(url).contains("://"), hostname)
