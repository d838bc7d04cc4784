"""Classify web captures against the blocklist and allowlist as of each capture's fetch time.

A list is a changelog of `pattern, action, listed_at, expires_at` entries. A pattern is a domain
with an optional path, such as `example.com/shop`, and also matches subdomains and subpaths.
The actions are `block`, `allow` and `remove`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions.columns import let
from acervo.llm.corpus import stage_with_shuffle_cleanup
from acervo.llm.expressions import bucket_index, quantile_bounds
from acervo.operators.numbering import number_rows
from acervo.operators.relational import last_per_key

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]
# Scheme and userinfo are optional. The capture groups are the host and the path.
_URL = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's half-open validity interval as `pattern, action, valid_from, valid_to`.

    An entry is valid until it expires or is superseded by the next entry for its pattern, so a
    pattern's intervals never overlap. `valid_to` is exclusive, and null if open-ended. Entries
    without a host, a known action or `listed_at` are ignored, and the rest are deduplicated.
    """
    host, path = _parse_host_and_path(F.col("pattern"))
    normalised_entries = entries.where(F.size(host) > 0).select(
        _build_pattern(host, path).alias("pattern"),
        F.lower(F.trim("action")).alias("action"),
        F.col("listed_at").alias("valid_from"),
        "expires_at",
    )
    valid_entries = normalised_entries.where(
        F.col("action").isin(ACTIONS) & F.col("valid_from").isNotNull()
    )
    precedence = F.array_position(F.lit(ACTIONS), F.col("action"))
    event_key = ["pattern", "valid_from"]
    events = last_per_key(
        valid_entries, event_key, [precedence, F.isnull("expires_at"), "expires_at"]
    )
    numbered_events = number_rows(events, event_key, "number")
    next_events = numbered_events.select(
        (F.col("number") - 1).alias("number"),
        "pattern",
        F.col("valid_from").alias("replaced_at"),
    )
    valid_to = F.least("expires_at", "replaced_at")
    return (
        numbered_events.join(next_events, ["number", "pattern"], "left")
        .where(F.col("action") != "remove")
        .where(valid_to.isNull() | (valid_to > F.col("valid_from")))
        .select("pattern", "action", "valid_from", valid_to.alias("valid_to"))
    )


def classify_captures(
    captures: DataFrame,
    entries: DataFrame,
    id_column: str = "page_id",
    n_epochs: int = 16,
) -> DataFrame:
    """Return `blocked` and the matching entry per distinct capture (`id_column, url, fetched_at`).

    The most specific entry valid at `fetched_at` applies (longest domain, then longest path), and
    its `pattern, action, valid_from, valid_to` are appended. If nothing matches, or `url` or
    `fetched_at` is null, these are null and the capture is not blocked. Other columns are not read.

    The as-of join is an equi-join on pattern and epoch, with the list's history bucketed into
    `n_epochs` periods of roughly equal entry count. Each capture joins only the intervals in its
    epoch, no host is sorted in a single task, and adaptive query execution can split skewed hosts.
    """
    host, path = _parse_host_and_path(F.col("pattern"))
    intervals = stage_with_shuffle_cleanup(
        validity_intervals(entries).withColumns(
            {"labels": F.size(host), "segments": F.size(path)}
        ),
        "intervals",
        min_labels=F.nvl(F.min("labels"), F.lit(1)),
        max_labels=F.nvl(F.max("labels"), F.lit(1)),
        max_segments=F.nvl(F.max("segments"), F.lit(0)),
    )
    epoch_bounds = quantile_bounds(
        intervals.rows, F.unix_micros("valid_from"), n_epochs
    )
    first_epoch = bucket_index(epoch_bounds, F.unix_micros("valid_from"))
    last_epoch = bucket_index(
        epoch_bounds, F.nvl(F.unix_micros("valid_to") - 1, F.lit(2**63 - 1))
    )
    epoch_intervals = intervals.rows.withColumn(
        "listed_epoch", F.explode(F.sequence(first_epoch, last_epoch))
    )

    capture_key = ["capture_id", "url", "fetched_at"]
    epoch = bucket_index(epoch_bounds, F.unix_micros("fetched_at")).alias("epoch")
    epoch_captures = captures.select(
        F.col(id_column).alias("capture_id"), "url", "fetched_at", epoch
    )
    candidates = _candidate_patterns(F.col("url"), intervals.metrics)
    join_conditions = [
        F.col("covering") == F.col("pattern"),
        F.col("epoch") == F.col("listed_epoch"),
        F.col("valid_from") <= F.col("fetched_at"),
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")),
    ]
    matches = epoch_captures.withColumn("covering", F.explode_outer(candidates)).join(
        epoch_intervals, join_conditions, "left"
    )
    entry_columns = ["pattern", "action", "valid_from", "valid_to"]
    specificity_columns = ["labels", "segments"]
    return last_per_key(
        matches.select(*capture_key, *entry_columns, *specificity_columns),
        capture_key,
        specificity_columns,
    ).select(
        F.col("capture_id").alias(id_column),
        "url",
        "fetched_at",
        F.col("action").eqNullSafe("block").alias("blocked"),
        *entry_columns,
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and case-preserved path segments."""
    labels = F.split(F.lower(F.regexp_extract(url, _URL, 1)), r"\.")
    segments = F.split(F.regexp_extract(url, _URL, 2), "/")
    return F.array_remove(labels, ""), F.array_remove(segments, "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _candidate_patterns(url: Column, depth_limits: dict[str, int]) -> Column:
    """Return every pattern that would match `url`, within the list's host and path depth limits."""
    label_count_range = F.sequence(
        F.lit(depth_limits["min_labels"]), F.lit(depth_limits["max_labels"])
    )

    def expand_patterns(url_parts: Column) -> Column:
        labels, segments = url_parts[0], url_parts[1]
        label_counts = F.filter(label_count_range, lambda n: n <= F.size(labels))
        path_depths = F.sequence(
            F.lit(0), F.least(F.size(segments), F.lit(depth_limits["max_segments"]))
        )

        def build_domain_patterns(n_labels: Column) -> Column:
            domain = F.slice(labels, -n_labels, n_labels)
            return F.transform(
                path_depths,
                lambda depth: _build_pattern(domain, F.slice(segments, 1, depth)),
            )

        return F.flatten(F.transform(label_counts, build_domain_patterns))

    return let(F.array(*_parse_host_and_path(F.nvl(url, F.lit("")))), expand_patterns)
